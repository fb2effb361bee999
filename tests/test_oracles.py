"""Library jobs against DuckDB SQL of their expected results, on sf0.01 and on the odd tables."""

import pytest

from lapsewatch.plans import category_jobs as catj
from lapsewatch.plans import cohort_jobs as cj
from lapsewatch.plans import feature_jobs as fj
from lapsewatch.plans import forecast_jobs as fcj
from lapsewatch.plans import model_jobs as mj
from lapsewatch.plans import offer_jobs as offj
from lapsewatch.plans import order_jobs as oj
from lapsewatch.plans import profile_jobs as pj
from lapsewatch.plans import quarantine_jobs as qj
from lapsewatch.plans import review_jobs as rj
from lapsewatch.plans import stream_jobs as sj

from conftest import assert_same_rows, duck_for

CASES = [
    (oj.parsed_orders, oj.PARSED_ORDERS_SQL), (oj.review_score_fill, oj.REVIEW_SCORE_FILL_SQL),
    (oj.catalog_category_fill, oj.CATALOG_CATEGORY_FILL_SQL), (oj.dedup_counts, oj.DEDUP_COUNTS_SQL),
    (oj.delivered_orders, oj.DELIVERED_ORDERS_SQL), (oj.orders_with_persons, oj.ORDERS_WITH_PERSONS_SQL),
    (oj.order_item_totals, oj.ORDER_ITEM_TOTALS_SQL), (oj.order_payment_totals, oj.ORDER_PAYMENT_TOTALS_SQL),
    (oj.order_review_rows, oj.ORDER_REVIEW_ROWS_SQL), (oj.order_master, oj.ORDER_MASTER_SQL),
    (oj.order_status_counts, oj.ORDER_STATUS_COUNTS_SQL),
    (pj.table_profile, pj.TABLE_PROFILE_SQL), (pj.numeric_describe, pj.NUMERIC_DESCRIBE_SQL),
    (pj.categorical_describe, pj.CATEGORICAL_DESCRIBE_SQL), (pj.duplicate_rows, pj.DUPLICATE_ROWS_SQL),
    (pj.null_counts, pj.NULL_COUNTS_SQL),
    (fj.snapshot_time, fj.SNAPSHOT_TIME_SQL), (fj.rfm_values, fj.RFM_VALUES_SQL),
    (fj.purchase_profile, fj.PURCHASE_PROFILE_SQL), (fj.customer_tenure, fj.CUSTOMER_TENURE_SQL),
    (fj.basket_behaviour, fj.BASKET_BEHAVIOUR_SQL), (fj.customer_features, fj.CUSTOMER_FEATURES_SQL),
    (fj.label_balance, fj.LABEL_BALANCE_SQL), (fj.feature_describe, fj.FEATURE_DESCRIBE_SQL),
    (fj.feature_null_counts, fj.FEATURE_NULL_COUNTS_SQL), (fj.clv_log_target, fj.CLV_LOG_TARGET_SQL),
    (fj.model_feature_matrix, fj.MODEL_FEATURE_MATRIX_SQL), (mj.class_weights, mj.CLASS_WEIGHTS_SQL),
    (sj.streaming_status_counts, sj.STREAMING_STATUS_COUNTS_SQL),
    (cj.monthly_cohort_retention, cj.MONTHLY_COHORT_RETENTION_SQL),
    (fcj.forecast_training_set, fcj.FORECAST_TRAINING_SET_SQL), (catj.category_repeat_rates, catj.CATEGORY_REPEAT_RATES_SQL),
    (qj.raw_record_quarantine, qj.RAW_RECORD_QUARANTINE_SQL), (rj.review_complaint_words, rj.REVIEW_COMPLAINT_WORDS_SQL),
    (offj.next_category_offers, offj.NEXT_CATEGORY_OFFERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), duck_for(path), sql)
