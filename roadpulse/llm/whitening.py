"""Whitening of embeddings: projection on the leading components, each with variance one.

Spark adds up the mean, then the covariance of the centred vectors. The covariance
is reduced to a tridiagonal matrix by Householder reflections. Counting the negative
pivots below a shift tells how many eigenvalues are less than it, and halving
intervals by that count finds the leading ones. Inverse iteration finds a component
for each, kept at right angles to those of close eigenvalues. All vectors are then
projected on the components, which every task receives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLOSE = 1e-3      # eigenvalues closer than this part of the largest form a cluster
NOTHING = 1e-10   # components with less than this part of all variance are left out


@dataclass
class Moments:
    """Count, sums and covariance (divisor n) of the vectors of one length."""
    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """What vectors of one length are whitened by; a row of `components` for each eigenvalue."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    components: np.ndarray


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all of its entries are finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def _matrices(batch: pa.RecordBatch):
    """The vectors of each length in a batch: length, row numbers, matrix."""
    kinds = np.asarray(batch["kind"])
    vectors = batch["vector"]
    for kind in np.unique(kinds):
        rows = np.flatnonzero(kinds == kind)
        yield int(kind), rows, np.asarray(vectors.take(pa.array(rows)).flatten()).reshape(len(rows), -1)


def _summed(df: DataFrame) -> DataFrame:
    """Add up the arrays `total` and the counts `n` of each (kind, line), a partition at a time."""
    def run(batches):
        found = {}
        for batch in batches:
            for kind, line, n, total in zip(*(batch[c].to_pylist() for c in ("kind", "line", "n")), batch["total"]):
                before = found.get((kind, line), (0, 0.0))
                found[kind, line] = before[0] + n, before[1] + np.asarray(total.values)
        yield _lines([(*key, *value) for key, value in found.items()])

    return df.repartition("kind", "line").mapInArrow(run, LINES)


LINES = "kind int, line int, n bigint, total array<double>"


def _lines(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64()))
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)],
                                      ["kind", "line", "n", "total"])


def moments(vectors: DataFrame) -> dict[int, Moments]:
    """Moments of the column `vector` for each value of `kind`; vectors of one kind have one length.

    The vectors are read twice: for the mean, and centred for the covariance. The
    driver receives one square matrix for each kind.
    """
    def add(batches):
        found = {}
        for batch in batches:
            for kind, rows, matrix in _matrices(batch):
                n, total = found.get(kind, (0, 0.0))
                found[kind] = n + len(rows), total + matrix.sum(axis=0)
        yield _lines([(kind, 0, n, total) for kind, (n, total) in found.items()])

    first = {r.kind: (r.n, np.array(r.total)) for r in _summed(vectors.mapInArrow(add, LINES)).collect()}
    means = vectors.sparkSession.sparkContext.broadcast({kind: total / n for kind, (n, total) in first.items()})

    def spread(batches):
        found = {}
        for batch in batches:
            for kind, _, matrix in _matrices(batch):
                centred = matrix - means.value[kind]
                found[kind] = found.get(kind, 0.0) + centred.T @ centred
        for kind, square in found.items():
            yield _lines([(kind, i, 0, line) for i, line in enumerate(square)])

    squares = {kind: np.zeros((len(total), len(total))) for kind, (_, total) in first.items()}
    for row in _summed(vectors.mapInArrow(spread, LINES)).toLocalIterator():
        squares[row.kind][row.line] = row.total
    return {kind: Moments(n, total, squares[kind] / n) for kind, (n, total) in first.items()}


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a symmetric matrix after reflections, and the reflections."""
    a, mirrors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        mirrors.append(v)
        rest = a[k + 1:, k + 1:]
        half = rest @ v
        w = 2 * (half - (v @ half) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_values(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling."""
    n = len(diagonal)
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    tiny = np.finfo(float).eps * max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny)
    low, high, least = low - tiny, high + tiny, max(tiny * tiny, 1e-290)
    wanted = n - 1 - np.arange(k)  # eigenvalues below the one sought
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        below, pivot = np.zeros(k, int), np.ones(k)
        for i in range(n):
            pivot = diagonal[i] - middle - (side[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below <= wanted, middle, low), np.where(below <= wanted, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - shift) x = right, with exchange of neighbouring rows."""
    n = len(diagonal)
    main, upper, second = diagonal - shift, np.append(side, 0.0), np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        below = side[i]
        if abs(below) > abs(main[i]):
            main[i], upper[i], second[i], main[i + 1], upper[i + 1], below = (
                below, main[i + 1], upper[i + 1], upper[i], 0.0, main[i])
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below / (main[i] if main[i] else tiny)
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            x[i] -= upper[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= second[i] * x[i + 2]
        x[i] /= main[i] if abs(main[i]) > tiny else tiny
    return x / np.linalg.norm(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and a unit eigenvector for each."""
    diagonal, side, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, side, min(k, len(matrix)))
    largest = max(np.abs(values).max(initial=0), 1e-100)
    random, found = np.random.default_rng(0), []
    for i, value in enumerate(values):
        cluster = [found[j] for j in range(i) if values[j] - value <= CLOSE * largest]
        x = random.normal(size=len(matrix))
        for _ in range(5):
            for _ in range(2):
                for other in cluster:
                    x = x - (x @ other) * other
            x = _solve(diagonal, side, value, x / np.linalg.norm(x), np.finfo(float).eps * largest)
        for _ in range(2):
            for other in cluster:
                x -= (x @ other) * other
        found.append(x / np.linalg.norm(x))
    components = np.array(found).reshape(len(values), len(matrix))
    for start in range(len(mirrors) - 1, -1, -1):
        v = mirrors[start]
        components[:, start + 1:] -= 2 * np.outer(components[:, start + 1:] @ v, v)
    return values, components


def _kinds(vectors: DataFrame, column: str, *others: Column) -> DataFrame:
    return vectors.select(*others, F.size(column).alias("kind"), F.col(column).cast("array<double>").alias("vector"))


def learn_whitening(vectors: DataFrame, column: str = "embedding", k: int = 8) -> dict[int, Whitening]:
    """For each vector length: mean and the k leading components of all usable vectors.

    Vectors that are null, empty, or hold null or non-finite entries are left out.
    Components without variance are left out too, so there may be fewer than k.
    Sums of whole numbers are exact up to 2^53.
    """
    found = {}
    for length, m in moments(_kinds(vectors.where(usable(column) & (F.size(column) > 0)), column)).items():
        total = np.trace(m.covariance)
        values, components = leading_components(m.covariance, k)
        kept = values > NOTHING * total
        found[length] = Whitening(m.n, m.sums, values[kept], values[kept] / (total or 1.0), components[kept])
    return found


def whiten(vectors: DataFrame, learned: dict[int, Whitening], column: str = "embedding",
           keep: list[str] | None = None) -> DataFrame:
    """Every usable vector of a learned length: the columns `keep` (vec_id), `kind` (its length), `whitened`."""
    shared = vectors.sparkSession.sparkContext.broadcast(learned)

    def run(batches):
        for batch in batches:
            for kind, rows, matrix in _matrices(batch):
                w = shared.value[kind]
                projected = (matrix - w.sums / w.n) @ w.components.T / np.sqrt(w.values)
                ends = pa.array(np.arange(len(rows) + 1) * len(w.values), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["kept"].take(pa.array(rows)), pa.array(np.full(len(rows), kind), pa.int32()),
                     pa.ListArray.from_arrays(ends, pa.array(projected.ravel()))], ["kept", "kind", "whitened"])

    # The kept columns travel as one, so that their names cannot clash.
    kept = F.struct(*[F.col(f"`{c}`") for c in keep or ["vec_id"]]).alias("kept")
    rows = _kinds(vectors.where(usable(column) & F.size(column).isin(list(learned))), column, kept)
    schema = T.StructType([rows.schema["kept"], rows.schema["kind"],
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema).select("kept.*", "kind", "whitened")


def identity_errors(whitened: DataFrame) -> dict[int, float]:
    """For each length: the largest entry by which the covariance of `whitened` differs from the identity."""
    found = moments(whitened.where(F.size("whitened") > 0).select("kind", F.col("whitened").alias("vector")))
    return {kind: float(np.abs(m.covariance - np.eye(len(m.covariance))).max()) for kind, m in found.items()}
