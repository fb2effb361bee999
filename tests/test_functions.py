import random

import pytest
from pyspark.sql import functions as F

from lapsewatch.functions.text import first_clause, format_fixed, round_exact, signed_fixed
from lapsewatch.functions.timestamps import parse_strict_timestamp, whole_days


def test_format_fixed_matches_python_formatting(spark):
    rng = random.Random(7)
    values = [-0.0001, 0.0005, 25.05, 2.675, 0.125, 2.5, -2.5, 1e-20, 0.0, -0.0, 1234567.891, 0.15]
    values += [round(rng.uniform(0, 500), 2) for _ in range(3000)]
    values += [rng.uniform(-5, 5) for _ in range(3000)]
    values += [rng.randint(0, 100000) / rng.choice([4, 8, 3, 7, 20, 40]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for d in (0, 1, 2, 3):
        rows = df.select("x", format_fixed(F.col("x"), d).alias("f")).collect()
        bad = [(r.x, r.f) for r in rows if r.f != f"{r.x:.{d}f}"]
        assert bad == [], bad[:5]


def test_round_exact_and_signed_text(spark):
    df = spark.createDataFrame([(25.05,), (0.0005,), (-0.0004,), (None,)], "x double")
    rows = df.select(round_exact("x", 1).alias("r1"), round_exact("x", 3).alias("r3"),
                     signed_fixed("x", 3).alias("s"), format_fixed("x", 1, "nan").alias("n")).collect()
    assert [r.r1 for r in rows] == [25.1, 0.0, -0.0, None]
    assert [r.r3 for r in rows][:2] == [25.05, 0.001]
    assert [r.s for r in rows] == ["+25.050", "+0.001", "-0.000", None]
    assert rows[3].n == "nan"


@pytest.mark.parametrize("text,ok", [
    ("2023-02-28 23:59:59", True), ("2023-02-30 10:00:00", False), ("2023-02-28 24:00:00", False),
    ("2023-02-28T10:00:00", False), (" 2023-02-28 10:00:00", False), ("2023-02-28 10:00:00\n", False),
    ("2023-02-28", False), ("28/02/2023 10:00", False), ("not-a-date", False), ("", False), (None, False),
])
def test_strict_timestamp_parsing(spark, text, ok):
    row = spark.createDataFrame([(text,)], "s string").select(parse_strict_timestamp("s").alias("t")).first()
    assert (row.t is not None) == ok


def test_whole_days_floor_elapsed_time(spark):
    df = spark.createDataFrame([("2018-01-01 23:00:00", "2018-01-03 01:00:00"),
                                ("2018-01-01 00:00:00", "2018-01-01 23:59:59")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r.d for r in df.select(whole_days("a", "b").alias("d")).collect()] == [1, 0]


def test_first_clause(spark):
    df = spark.createDataFrame([("  a=1 (+0.1); b=2 (0.000)",), ("c=3 (-1.000)",), (None,)], "s string")
    assert [r.d for r in df.select(first_clause("s").alias("d")).collect()] == ["a=1 (+0.1)", "c=3 (-1.000)", None]
