"""Column functions against plain-Python definitions of the same rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import (folded_location_key, hour_as_written, infer_alert_type,
                                 parse_iso_timestamp, round_half_up, speed_level, speed_status,
                                 title_case)


# Street and district names, and the part of the key that each must give.
KEY_PARTS = {
    "Quận 1": "1", "Đường Lê Lợi": "đuong le loi", "Duong Le Loi": "le loi", "Quang Trung": "g trung",
    "  quận   BÌNH thạnh ": "binh thanh", "Huyện Cát Nhã": "huyen cat nha", "Ngọc Phước": "ngoc phuoc",
    "Đường An Lạc": "đuong an lac", "": "", None: "", "Phố Hàng Bạc": "pho hang bac",
    "Nguyễn Thị Minh Khai": "nguyen thi minh khai", "\u00e9": "e", "e\u0301": "e"}


def test_folded_location_key(spark):
    rows = [(d, r) for d in KEY_PARTS for r in KEY_PARTS]
    df = spark.createDataFrame(rows, "district string, road string")
    got = [r[0] for r in df.select(folded_location_key("district", "road")).collect()]
    assert got == [f"{KEY_PARTS[d]}:{KEY_PARTS[r]}" for d, r in rows]


def test_location_key_examples(spark):
    df = spark.createDataFrame([("Quận 1", "Đường Lê Lợi"), ("Quận 1", "Duong Le Loi"), ("Quận 1", "Quang Trung")],
                               "d string, r string")
    got = [r[0] for r in df.select(folded_location_key("d", "r")).collect()]
    assert got == ["1:đuong le loi", "1:le loi", "1:g trung"]


@pytest.mark.parametrize("text", ["hard_brake", "LOW FUEL", "accident nearby", "a1b", "x-ray", "đèn đỏ", "it's"])
def test_title_case_matches_python(spark, text):
    got = spark.range(1).select(title_case(F.lit(text))).first()[0]
    assert got == text.title()


def test_alert_typing(spark):
    # made-up alert texts for the test
    cases = [("Speeding", "Low fuel", "LowFuel"), (" Speeding ", None, "Speeding"), ("overspeed", "", "Speeding"),
             ("LOW_FUEL", None, "LowFuel"), ("fuel", None, "LowFuel"), ("hard_brake", None, "Hard_Brake"),
             (None, None, "Unknown"), ("  ", "", "Unknown"), (None, "Mức nhiên liệu thấp", "LowFuel"),
             ("Accident", "Vuot toc do cho phep", "Speeding"), ("x", "Hết xăng", "LowFuel")]
    df = spark.createDataFrame(cases, "t string, d string, want string")
    got = df.select(infer_alert_type(F.col("t"), F.col("d")).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


def test_round_half_up(spark):
    values = [0.125, 2.675, -1.005, 19.995, 0.0, None, 1e-9, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_up("v", 2)).collect()]
    want = [None if v is None else math.floor(v * 100 + 0.5) / 100 for v in values]
    assert got == want


def test_speed_classes(spark):
    df = spark.createDataFrame([(19.99,), (20.0,), (39.99,), (40.0,)], "s double")
    got = [(r[0], r[1]) for r in df.select(speed_status("s"), speed_level("s")).collect()]
    assert got == [("congested", "High"), ("slow", "Moderate"), ("slow", "Moderate"), ("normal", "Low")]


def test_iso_parsing(spark):
    cases = {
        "2024-03-01T08:15:00": dt.datetime(2024, 3, 1, 8, 15),
        "2024-03-01T08:15:00Z": dt.datetime(2024, 3, 1, 8, 15),
        "2024-03-01T15:15:00+07:00": dt.datetime(2024, 3, 1, 8, 15),
        "2024-03-01 08:15:00.250": dt.datetime(2024, 3, 1, 8, 15, 0, 250000),
        "2024-03-01T08:15": dt.datetime(2024, 3, 1, 8, 15),
        "not-a-timestamp": None, "": None, "2024": None, "31/03/2024 08:15": None,
        "2024-13-45T99:00:00": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert got == list(cases.values())


def test_iso_parsing_in_source_zone(spark):
    df = spark.createDataFrame([("2024-03-01T15:15:00",), ("2024-03-01T15:15:00Z",)], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s", "Asia/Ho_Chi_Minh")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 8, 15), dt.datetime(2024, 3, 1, 15, 15)]


def test_hour_as_written_ignores_offset(spark):
    df = spark.createDataFrame([("2024-03-01T15:02:58+07:00",), ("2024-03-01 03:00:00",), ("2024",)], "s string")
    assert [r[0] for r in df.select(hour_as_written("s")).collect()] == [15, 3, None]


def test_iso_utc_text(spark):
    from roadpulse.functions import iso_utc_text
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 5, 59, 15, 250000),), (dt.datetime(2024, 3, 1, 0, 6, 17),)],
                               "t timestamp")
    got = [r[0] for r in df.select(iso_utc_text("t")).collect()]
    assert got == ["2024-03-01T05:59:15.250000Z", "2024-03-01T00:06:17Z"]
