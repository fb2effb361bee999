"""Batch jobs write their tables and return their reports."""

import os

from lapsewatch.plans import feature_jobs, model_jobs, order_jobs
from lapsewatch.sources.schemas import CUSTOMER_FEATURES


def test_order_master_job_reports_and_writes(spark, sf0001, tmp_path):
    out = str(tmp_path / "master")
    reports = order_jobs.run_order_master_job(spark, sf0001, out)
    assert {"table_profile", "numeric_describe", "categorical_describe", "duplicate_rows", "null_counts",
            "purchase_times", "dedup_counts", "order_status_counts"} <= set(reports)
    assert {r["table_name"] for r in reports["duplicate_rows"]} == {
        "purchases", "shoppers", "order_lines", "order_payments", "order_reviews", "catalog"}
    assert spark.read.parquet(out).count() == order_jobs.order_master(spark, sf0001).count()


def test_feature_job_reports_and_writes(spark, sf0001, tmp_path):
    out = str(tmp_path / "features")
    reports = feature_jobs.run_customer_features_job(spark, sf0001, out)
    balance = reports["label_balance"]
    assert abs(sum(r["share"] for r in balance) - 1.0) < 1e-12
    assert [r["column_name"] for r in reports["feature_null_counts"]] == CUSTOMER_FEATURES.fieldNames()
    assert spark.read.parquet(out).count() == sum(r["persons"] for r in balance)


def test_model_jobs_report_and_save(spark, sf0001):
    rep = model_jobs.run_repeat_model_job(spark, sf0001, trees=5)
    sides = {r["side"]: r["rows"] for r in rep["split"]}
    assert set(sides) == {"train", "test"}
    assert [r["row"] for r in rep["classification_report"]] == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    assert len(rep["confusion_matrix"]) == 4 and len(rep["precision_at_top"]) == 3
    assert os.path.isdir(rep["model_path"].replace("file:", "") + "/model")
    clv = model_jobs.run_clv_model_job(spark, sf0001, trees=5)
    assert len(clv["sample"]) == 10 and all(r["predicted_clv"] >= 0 for r in clv["sample"])


def test_retention_batch_run_writes_every_output(spark, sf0001, tmp_path):
    from lapsewatch.plans.batch_run import run_retention_batch
    out = str(tmp_path / "run")
    reports = run_retention_batch(spark, sf0001, out, trees=4)
    assert {"order_master", "customer_features", "repeat_model", "clv_model", "explanations",
            "campaign"} <= set(reports)
    for name in ("order_master", "customer_features", "explanations", "scored_customers", "campaign/campaign"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    assert len(reports["campaign"]["preview"]) <= 3
