import datetime

import pytest

from lapsewatch.operators import cleaning, features, orders
from lapsewatch.plans import feature_jobs
from lapsewatch.streaming import incremental, streams

from fixtures import HAND_FEATURES, hand_tables

COLS = ["recency_days", "frequency", "monetary", "avg_order_value", "avg_review_score", "tenure_days",
        "avg_items_per_order", "avg_freight", "repeat_purchase"]


def _check(feats):
    got = {r.customer_unique_id: tuple(r[c] for c in COLS) for r in feats.collect()}
    assert got == HAND_FEATURES


def test_hand_tables_to_features(spark):
    t = hand_tables(spark)
    med = cleaning.median_of(t["order_reviews"], "review_score").first()[0]
    assert med == 4.5
    master = orders.build_order_master(t)
    assert master.count() == 7
    assert features.snapshot_time(master).first().snapshot == datetime.datetime(2018, 3, 13, 1, 0)
    _check(features.build_customer_features(master))


def test_incremental_merge_in_any_order_equals_rebuild(spark, tmp_path):
    t = hand_tables(spark)
    store = str(tmp_path / "store")
    # Children first, the orders in two batches, one merged twice, and the persons last.
    for i, name in enumerate(["order_reviews", "order_lines", "order_payments"]):
        incremental.merge_batch(spark, store, {name: t[name]}, i)
    early = t["purchases"].where("order_id in ('o1', 'o2', 'o3')")
    late = t["purchases"].where("order_id not in ('o1', 'o2', 'o3')")
    incremental.merge_batch(spark, store, {"purchases": late}, 3)
    incremental.merge_batch(spark, store, {"purchases": early}, 4)
    incremental.merge_batch(spark, store, {"purchases": early}, 4)
    incremental.merge_batch(spark, store, {"shoppers": t["shoppers"]}, 5)
    _check(incremental.read_features(spark, store))
    assert incremental.read_master(spark, store).count() == 7


def test_merge_stopped_after_any_write_ends_right_when_retried(spark, tmp_path, monkeypatch):
    t = hand_tables(spark)
    write, left = incremental.OrderStore.write, [0]

    def stopping(*args):
        write(*args)
        left[0] -= 1
        if left[0] == 0:
            raise InterruptedError

    monkeypatch.setattr(incremental.OrderStore, "write", stopping)
    store = str(tmp_path / "store")
    incremental.merge_batch(spark, store, {name: t[name] for name in t if name in incremental.ORDER_TABLES and name != "purchases"}, 0)
    # A merge of orders writes raw rows, orders by customer, touched orders, master rows and changes of persons.
    for stop in range(1, 6):
        batch = {"purchases": t["purchases"].where(f"pmod(hash(order_id), 5) = {stop - 1}")}
        before = incremental.read_master(spark, store).count()
        left[0] = stop
        with pytest.raises(InterruptedError):
            incremental.merge_batch(spark, store, batch, stop)
        if stop < 5:
            assert incremental.read_master(spark, store).count() == before
        incremental.merge_batch(spark, store, batch, stop)
    _check(incremental.read_features(spark, store))


def test_a_small_batch_reads_only_its_own_splits(spark, tmp_path):
    store = incremental.OrderStore(spark, str(tmp_path / "store"))
    t = hand_tables(spark)
    incremental.merge_batch(spark, store.path, {name: t[name] for name in incremental.ORDER_TABLES}, 0)
    one = spark.createDataFrame([("o1",)], "order_id string")
    rows = store.read_keys("raw/purchases", t["purchases"].schema, 0, one)
    assert {r.order_id for r in rows.collect()} == {"o1"}
    split = one.select(store.bucket("order_id")).first()[0]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert f"= {split})" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_orders_count_once_for_each_status_they_had(spark, tmp_path):
    for i, rows in enumerate([[("a", "shipped"), ("b", "shipped")], [("a", "delivered")], [("a", "shipped"), (None, "shipped")]]):
        spark.createDataFrame(rows, "order_id string, order_status string").write.parquet(f"{tmp_path}/in/{i}/purchases.parquet")
    store = str(tmp_path / "store")
    streams.maintain_status_counts(spark, f"{tmp_path}/in", store, f"{store}/progress")
    got = {r.order_status: (r.orders, r["rows"]) for r in streams.read_status_counts(spark, store).collect()}
    assert got == {"shipped": (2, 4), "delivered": (1, 1)}


def test_features_follow_new_orders_in_one_session(spark, tmp_path):
    t = hand_tables(spark)
    for name, table in t.items():
        rows = table.where("order_id in ('o1', 'o2', 'o3')") if name == "purchases" else table
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    before = feature_jobs.load_features(spark, str(tmp_path)).count()
    t["purchases"].where("order_id not in ('o1', 'o2', 'o3')").write.mode("append").parquet(f"{tmp_path}/purchases.parquet")
    _check(feature_jobs.load_features(spark, str(tmp_path)))
    assert before < len(HAND_FEATURES)


def test_features_read_the_master_once(spark, sf0001):
    master = feature_jobs.load_master(spark, sf0001)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    features.build_customer_features(master.mapInArrow(count, master.schema)).collect()
    assert seen.value == master.count()
