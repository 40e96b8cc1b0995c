"""Calendar, text and arithmetic helpers on hand-computed cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from clientele.functions import columns as C


def test_title_case_capitalises_after_any_non_letter(spark):
    df = spark.createDataFrame(
        [("o'neil-smith",), ("  JEAN luc ",), ("3rd street",), ("émile zola",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(C.title_case("s")).collect()]
    assert got == ["O'Neil-Smith", "Jean Luc", "3Rd Street", "Émile Zola", None]


def test_hour_and_second_boundaries(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 1, 1, 10, 59, 59), datetime(2025, 1, 1, 11, 0, 1)),
         (datetime(2025, 1, 1, 11, 0, 1), datetime(2025, 1, 1, 10, 59, 59)),
         (datetime(2025, 1, 1, 10, 0, 0, 900000), datetime(2025, 1, 1, 10, 0, 1, 100000)),
         (datetime(2025, 1, 1, 10, 0, 0), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(C.hour_boundaries("a", "b"), C.second_boundaries("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 2), (-1, -2), (0, 1), (None, None)]


def test_day_of_week_starts_on_sunday(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 1, 5, 23, 0),), (datetime(2025, 1, 4, 1, 0),), (datetime(2025, 1, 6, 12, 0),)],
        "t timestamp_ntz",
    )
    assert [r[0] for r in df.select(C.day_of_week_sun0("t")).collect()] == [0, 6, 1]


def test_safe_divide_and_min_max(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 2), (1, 4)], "n int, d int")
    assert [r[0] for r in df.select(C.safe_divide("n", "d")).collect()] == [0.0, 0.0, None, 0.25]
    m = spark.createDataFrame([(5.0, 5.0, 5.0), (2.0, 0.0, 4.0)], "x double, lo double, hi double")
    got = m.select(C.min_max_norm("x", "lo", "hi"), C.min_max_norm("x", "lo", "hi", invert=True)).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0), (0.5, 0.5)]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(C.round_half_away(F.col("x"), 2), C.round_half_away("x", 0)).collect()]
    assert got == [1.01, 2.5, -2.5]
    assert [r[0] for r in df.select(C.round_half_away("x", 0)).collect()] == [1.0, 3.0, -3.0]
