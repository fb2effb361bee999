"""Laws of the model-backed jobs on the sf0.01 tables, with the full 300-tree models."""

import math
import re

import numpy as np
import pytest

from lapsewatch.plans import approx_jobs, explain_jobs, feature_jobs, model_jobs


@pytest.fixture(scope="module")
def feats(spark, sf001):
    return {r.customer_unique_id: r for r in feature_jobs.customer_features(spark, sf001).collect()}


def test_repeat_holdout(spark, sf001, feats):
    rows = model_jobs.repeat_model_training(spark, sf001).collect()
    n = len(feats)
    assert len(rows) == math.ceil(0.2 * n)
    assert all(0.0 <= r.predicted_proba <= 1.0 for r in rows)
    for label in (0, 1):
        n_c = sum(1 for f in feats.values() if f.repeat_purchase == label)
        t_c = sum(1 for r in rows if r.actual == label)
        assert t_c in (math.floor(0.2 * n_c), math.ceil(0.2 * n_c))
    assert all(r.actual == feats[r.customer_unique_id].repeat_purchase for r in rows)


def test_scores_attributions_and_scored_table(spark, sf001, feats):
    scores = {r.customer_unique_id: r for r in model_jobs.repeat_scores(spark, sf001).collect()}
    assert set(scores) == set(feats)
    assert all(r.proba is not None and r.predicted == int(r.proba > 0.5) for r in scores.values())
    shap = explain_jobs.tree_shap_values(spark, sf001).collect()
    total = {}
    for r in shap:
        total.setdefault(r.customer_unique_id, [r.base_value, r.log_odds])[0] += r.shap_value
    for pid, (summed, log_odds) in total.items():
        assert abs(summed - log_odds) < 1e-6
        p = scores[pid].proba
        if 1e-12 < p < 1 - 1e-12:
            assert abs(math.log(p / (1 - p)) - log_odds) < 1e-6
    scored = {r.customer_unique_id: r for r in explain_jobs.scored_customers(spark, sf001).collect()}
    for pid, r in scored.items():
        assert tuple(r)[:13] == tuple(feats[pid])
        assert r.repeat_purchase_proba == scores[pid].proba


def test_reasons_and_importance(spark, sf001, feats):
    reasons = explain_jobs.repeat_explanations(spark, sf001).collect()
    assert len(reasons) == len(feats)
    pattern = re.compile(r"^[a-z_]+=(nan|-?\d+\.\d) \(\+?-?\d+\.\d{3}\)$")
    for r in reasons:
        parts = r.churn_reason.split("; ")
        assert len(parts) == 3 and all(pattern.match(p) for p in parts)
    imp = explain_jobs.global_importance(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in imp] == [1, 2, 3, 4, 5]
    assert all(a.mean_abs_shap >= b.mean_abs_shap >= 0 for a, b in zip(imp, imp[1:]))


def test_spend_model_laws(spark, sf001, feats):
    hold = model_jobs.clv_model_training(spark, sf001).collect()
    assert len(hold) == math.ceil(0.2 * len(feats))
    assert all(r.predicted_clv is not None and r.predicted_clv >= 0 for r in hold)
    corr = np.corrcoef([math.log1p(r.predicted_clv) for r in hold], [math.log1p(r.actual_clv) for r in hold])[0, 1]
    assert corr > 0.3
    preds = model_jobs.clv_predictions(spark, sf001).collect()
    mean_pred = np.mean([r.predicted_clv for r in preds])
    mean_true = np.mean([r.clv_target for r in preds])
    assert mean_true / 3 <= mean_pred <= mean_true * 3


def test_targeting_and_campaign(spark, sf001):
    top = explain_jobs.at_risk_top(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) <= 20
    assert all((a.clv_target, b.customer_unique_id) >= (b.clv_target, a.customer_unique_id) or
               a.clv_target > b.clv_target for a, b in zip(top, top[1:]))
    dash = explain_jobs.risk_dashboard(spark, sf001).collect()
    for r in dash:
        assert r.spend_label == f"R${r.spend:.2f}" and r.probability_label == f"{r.repeat_probability_pct:.1f}%"
    camp = explain_jobs.retention_campaign(spark, sf001).collect()
    assert {r.customer_unique_id for r in camp} == {r.customer_unique_id for r in top}
    for r in camp:
        assert 1 <= len(r.retention_email.split()) < 120
        assert not re.search(r"score|probability|shap", r.retention_email, re.IGNORECASE)
    look = {r.customer_unique_id: r for r in explain_jobs.customer_lookup(spark, sf001).collect()}
    assert look["no-such-person"].found is False and look["no-such-person"].clv_prediction is None


def _rank_ok(values, v, p, err=0.01):
    arr = np.sort(np.array(values))
    lo, hi = np.searchsorted(arr, v, "left"), np.searchsorted(arr, v, "right") - 1
    target = p * (len(arr) - 1)
    return lo - err * len(arr) <= target <= hi + err * len(arr)


def test_approximate_quartiles_within_rank_error(spark, sf001, feats):
    for r in approx_jobs.approx_feature_quartiles(spark, sf001).collect():
        vals = [float(getattr(f, r.column_name)) for f in feats.values() if getattr(f, r.column_name) is not None]
        assert r["count"] == len(vals)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, p)
    med = approx_jobs.approx_review_median(spark, sf001).first()
    scores = [r.review_score for r in spark.read.parquet(f"{sf001}/order_reviews.parquet").collect()
              if r.review_score is not None]
    assert med["count"] == len(scores) and _rank_ok(scores, med.median, 0.5)


def test_approximate_distinct_counts(spark, sf001):
    for r in approx_jobs.approx_distinct_counts(spark, sf001).collect():
        exact = spark.read.parquet(f"{sf001}/{r.table_name}.parquet").select(r.column_name).dropna().distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
