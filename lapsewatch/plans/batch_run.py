"""The whole retention flow as one scheduled batch run.

Cleans the raw tables into the order master, builds the feature table, fits the
repeat classifier and the spend regressor, explains every repeat score, scores every
person and drafts the campaign, writing each output under ``out_dir`` and returning
the reports. The two model fits are independent and each keeps few cores busy
(boosting is level-by-level), so they run concurrently from two threads; Spark
schedules jobs from different threads side by side.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from lapsewatch.plans import explain_jobs, feature_jobs, model_jobs, order_jobs

log = logging.getLogger(__name__)


def run_retention_batch(spark: SparkSession, data_dir: str, out_dir: str,
                        trees: int = model_jobs.TREES, generator=None) -> dict:
    """Run every stage, write each output under ``out_dir`` and return the reports."""
    out = out_dir.rstrip("/")
    reports = {"order_master": order_jobs.run_order_master_job(spark, data_dir, f"{out}/order_master"),
               "customer_features": feature_jobs.run_customer_features_job(
                   spark, data_dir, f"{out}/customer_features")}
    with ThreadPoolExecutor(max_workers=2) as pool:
        repeat = pool.submit(model_jobs.run_repeat_model_job, spark, data_dir, trees)
        spend = pool.submit(model_jobs.run_clv_model_job, spark, data_dir, trees)
        reports["repeat_model"], reports["clv_model"] = repeat.result(), spend.result()
    reports["explanations"] = explain_jobs.run_repeat_explanations_job(
        spark, data_dir, f"{out}/explanations", trees)
    (explain_jobs.scored_customers(spark, data_dir, trees)
     .write.mode("overwrite").parquet(f"{out}/scored_customers"))
    reports["campaign"] = explain_jobs.run_retention_campaign_job(
        spark, data_dir, f"{out}/campaign", generator, trees)
    log.info("retention batch written to %s", out)
    return reports
