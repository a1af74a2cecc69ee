"""The prefix trie against one built from dictionaries. All chat turns are made up for the test."""

import random

import pytest

from roadpulse.llm.conversation_trie import conversation_paths, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, path int, spine string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ending = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ending.setdefault(tuple(turns), []).append(conv)
    below = {}
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)

    def subtree(node):
        yield node
        for child in below.get(node, []):
            yield from subtree(child)

    return sorted((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(below.get(node, [])), sum(n not in below for n in subtree(node)),
                   sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree(node) if n),
                   min(ending.get(node, [None]), default=None)) for node in members)


@pytest.mark.parametrize("shard", [1, 7, 1 << 19])
def test_nodes_equal_a_plain_trie(spark, shard):
    rng = random.Random(5)
    said = [("user", "hi"), ("user", "hé"), ("bot", "hello"), ("", ""), ("user", "")]
    conversations = {i: rng.choices(said[:2 + i % 4], k=rng.randrange(7)) for i in range(120)}
    conversations |= {i: said[:3] for i in range(200, 240)} | {300: [said[1]] * 60, 301: [said[1]] * 59}
    rows = [(conv, None if turn == 0 else turn, role or None, text or None, 1, "x")
            for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several partitions in spite of few rows
    try:
        nodes = prefix_trie(conversation_paths(spark.createDataFrame(rows, TURNS), ids), shard).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert sorted(map(tuple, nodes)) == expected_nodes(conversations)


def test_rows_without_conversation_and_empty_table(spark):
    rows = [(None, 1, "user", "lost", 0, None), (4, 2, "user", "b", 0, None), (4, 2, "user", "b", 0, None)]
    nodes = prefix_trie(conversation_paths(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted((n.conv_id, n.depth, n.n_convs) for n in nodes) == [(4, 0, 1), (4, 1, 1), (4, 2, 1)]
    assert prefix_trie(conversation_paths(spark.createDataFrame([], TURNS))).collect() == []
