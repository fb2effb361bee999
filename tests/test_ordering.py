from pyspark.sql import functions as F

from lapsewatch.operators import splits
from lapsewatch.operators.ordering import asc, desc, global_rank, running_totals
from lapsewatch.operators.quantiles import exact_quantiles, grouped_exact_quantiles, approx_quantiles


def test_running_totals_across_buckets(spark):
    # A hot value (a third of the rows share v = 0) must still be ordered by the tie-breaker.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") * 7919 % 1000)
                                     .cast("double").alias("v"), F.col("id"), F.lit(1).alias("one"))
    out = running_totals(df.repartition(5), [asc("v"), asc("id")], {"cum": F.col("one")},
                         partitions=6).collect()
    ordered = sorted(out, key=lambda r: (r.v, r.id))
    assert [r.row_number for r in ordered] == list(range(1, 3001))
    assert [r.cum for r in ordered] == list(range(1, 3001))


def test_global_rank_descending_is_partition_independent(spark):
    df = spark.range(0, 500).select((F.col("id") % 17).alias("s"), F.col("id").cast("string").alias("k"))
    a = {r.k: r.rank for r in global_rank(df.repartition(3), [desc("s"), asc("k")], partitions=4).collect()}
    b = {r.k: r.rank for r in global_rank(df.repartition(7), [desc("s"), asc("k")], partitions=5).collect()}
    assert a == b
    expected = sorted(df.collect(), key=lambda r: (-r.s, r.k))
    assert [a[r.k] for r in expected] == list(range(1, 501))


def test_splits_take_the_smallest_hashes_of_each_class(spark):
    df = spark.range(5_003).select("id", F.when(F.col("id") % 11 == 0, 1).when(F.col("id") % 500 != 3, 0).alias("y"))
    got = splits.stratified_split(df, "id", "y", 0.2, seed=5)
    rows = got.withColumn("h", F.xxhash64(F.lit(5), F.col("id"))).collect()
    by_class = {c: sorted((r.h, r.side) for r in rows if r.y == c) for c in (0, 1, None)}
    sizes = {c: sum(s == "test" for _, s in own) for c, own in by_class.items()}
    assert sum(sizes.values()) == 1001 and all(abs(sizes[c] - 0.2 * len(by_class[c])) <= 1 for c in sizes)
    assert all([s for _, s in own] == ["test"] * sizes[c] + ["train"] * (len(own) - sizes[c]) for c, own in by_class.items())


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=997)) + [None] * 5
    df = spark.createDataFrame([(float(v) if v is not None else None, i % 3) for i, v in enumerate(vals)],
                               "x double, g int")
    row = exact_quantiles(df, "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, count_alias="n").first()
    arr = np.array([v for v in vals if v is not None])
    assert row.n == 997
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        assert abs(getattr(row, name) - np.quantile(arr, p)) < 1e-12
    grouped = {r.g: r.q for r in grouped_exact_quantiles(df, ["g"], "x", {"q": 0.3}).collect()}
    for g in range(3):
        sub = np.array([v for i, v in enumerate(vals) if v is not None and i % 3 == g])
        assert abs(grouped[g] - np.quantile(sub, 0.3)) < 1e-12


def test_quantiles_of_no_values_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = exact_quantiles(df, "x", {"m": 0.5}, count_alias="n").first()
    assert row.m is None and row.n == 0


def test_approx_quantiles_rank_error(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20000).cast("double").alias("x"))
    row = approx_quantiles(df, "x", {"m": 0.5}, rank_error=0.01).first()
    assert abs(row.m - 0.5 * 19999) <= 0.01 * 20000


from hypothesis import given, settings, strategies as st


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 5)), min_size=0, max_size=60))
def test_running_totals_property(spark, rows):
    # Many repeated keys: the order is completed by a unique row id.
    data = [(i, k, w) for i, (k, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "i int, k int, w int") if data else spark.createDataFrame([], "i int, k int, w int")
    expected, total = {}, 0
    for pos, (i, k, w) in enumerate(sorted(data, key=lambda t: (-t[1], t[0])), start=1):
        total += w
        expected[i] = (pos, total)
    out = {r.i: (r.row_number, r.cum) for r in
           running_totals(df, [desc("k"), asc("i")], {"cum": F.col("w")}, partitions=3).collect()}
    assert out == expected
