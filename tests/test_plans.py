"""Physical-plan properties of the core jobs: pushdown, pruning, no row-at-a-time Python."""

from pyspark.sql import functions as F

from lapsewatch.operators import metrics, splits
from lapsewatch.plans import feature_jobs, order_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(order_jobs.order_master(spark, sf001))
    assert "EqualTo(order_status,delivered)" in plan
    # Reviews and accounts are read with only the columns the master needs.
    assert "ReadSchema: struct<order_id:string,review_score:double>" in plan
    assert "ReadSchema: struct<customer_id:string,customer_unique_id:string,customer_zip_code_prefix" in plan


def test_core_jobs_stay_in_the_jvm(spark, sf001):
    feats = feature_jobs.build_features(spark, sf001)
    scored = feats.withColumn("p", F.col("avg_review_score") / 5)
    jobs = [feats, order_jobs.order_status_counts(spark, sf001),
            metrics.precision_at_k(scored, "customer_unique_id", "repeat_purchase", "p"),
            metrics.roc_auc(scored, "repeat_purchase", "p"),
            splits.stratified_split(feats, "customer_unique_id", "repeat_purchase")]
    for df in jobs:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
