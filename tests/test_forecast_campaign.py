"""Point-in-time features, drift, campaign effect and serving on small tables made up for these tests."""

import math
import os
import subprocess
import sys
import threading
from datetime import datetime, timedelta
from decimal import Decimal

import lapsewatch
import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import campaigns, forecast
from lapsewatch.plans import explain_jobs, forecast_jobs, serving_jobs

ORDERS = ("order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz, payment_value decimal(18,2), "
          "n_items long, total_freight decimal(18,2)")
REVIEWS = "order_id string, review_score double, review_answer_timestamp timestamp_ntz"
CUT = datetime(2022, 1, 1)


def order_table(spark, rows):
    money = [None if v is None else Decimal(v) for r in rows for v in (r[3], r[5])]
    return spark.createDataFrame([(*r[:3], paid, r[4], freight) for r, paid, freight in zip(rows, money[::2], money[1::2])], ORDERS)


def test_later_orders_and_answers_change_only_the_label(spark):
    day = timedelta(days=1)
    orders = [("a", "p", CUT - 10 * day, 5, 2, None), ("b", "p", CUT - timedelta(seconds=1), None, None, None), ("c", "q", CUT, 7, 1, 1)]
    reviews = [("a", 4.0, CUT - day), ("a", None, CUT - day), ("a", 1.0, CUT), ("b", 2.0, None)]

    def state(more_orders, more_reviews):
        rows = forecast.point_in_time_features(order_table(spark, orders + more_orders),
                                               spark.createDataFrame(reviews + more_reviews, REVIEWS), [CUT])
        return [tuple(r) for r in rows.collect()]

    assert state([], []) == [(CUT, "p", 2, 5.0, 5.0, 4.0, 0, 10, 2.0, None, 0)]
    later = [("d", "p", CUT + 180 * day - timedelta(seconds=1), 100, 9, 9)], [("a", 1.0, CUT + day), ("d", 1.0, CUT + day)]
    assert state(*later) == [(CUT, "p", 2, 5.0, 5.0, 4.0, 0, 10, 2.0, None, 1)]
    assert state([("d", "p", CUT + 180 * day, 100, 9, 9)], [])[0][-1] == 0


def test_drift_equals_a_plain_count(spark):
    rng = np.random.default_rng(2)
    values = {k: [None if rng.random() < 0.1 else float(v) for v in rng.integers(0, 9 + 5 * k, 400)] for k in range(3)}
    rows = [(k, v, None) for k, own in values.items() for v in own]
    got = {(r.day, r.feature): r for r in forecast.feature_drift(
        spark.createDataFrame(rows, "day int, x double, empty double"), ["x", "empty"], "day").collect()}
    base = sorted(v for v in values[0] if v is not None)
    bounds = [base[math.ceil(k * len(base) / 10) - 1] for k in range(1, 10)]

    def shares(own):
        bins = [10 if v is None else sum(b < v for b in bounds) for v in own]
        return np.maximum(np.bincount(bins, minlength=11) / len(own), 0.0001)

    for k, own in values.items():
        s, b = shares(own), shares(values[0])
        assert got[k, "x"].psi == pytest.approx(float(((s - b) * np.log(s / b)).sum()), abs=1e-12)
        assert got[k, "x"].nulls == own.count(None) and got[k, "empty"].psi == 0 and got[k, "empty"].mean is None
    assert got[0, "x"].psi == 0 and got[2, "x"].psi > got[1, "x"].psi > 0


def test_campaign_effect_by_hand(spark):
    groups = [(f"e{i}", "email") for i in range(4)] + [(f"c{i}", "control") for i in range(5)]
    orders = [("1", "e0", CUT, 10, 1, 1), ("2", "e0", CUT + timedelta(days=89), None, 1, 1), ("3", "e1", CUT + timedelta(days=1), 5, 1, 1),
              ("4", "e2", CUT + timedelta(days=90), 5, 1, 1), ("5", "c0", CUT, 3, 1, 1), ("6", "other", CUT, 9, 1, 1), ("7", None, CUT, 9, 1, 1)]
    schema = "customer_unique_id string, group_name string"
    orders = order_table(spark, orders)
    got = {r.group_name: r for r in campaigns.campaign_effect(spark.createDataFrame(groups, schema), orders, CUT).collect()}
    assert [(got[g].persons, got[g].buyers, float(got[g].revenue)) for g in ("email", "control")] == [(4, 2, 15.0), (5, 1, 3.0)]
    z = (2 / 4 - 1 / 5) / math.sqrt(3 / 9 * 6 / 9 * (1 / 4 + 1 / 5))
    assert all(r.uplift == pytest.approx(0.3) and r.z_score == pytest.approx(z) for r in got.values())
    alone = {r.group_name: r for r in campaigns.campaign_effect(spark.createDataFrame(groups[:4], schema), orders, CUT).collect()}
    assert alone["control"].persons == 0 and alone["control"].buy_rate is None and alone["email"].z_score is None


def test_a_second_application_serves_from_saved_files_alone(spark, sf0001, tmp_path):
    out = str(tmp_path / "saved")
    serving_jobs.save_outputs(spark, sf0001, out, trees=3)
    here = {r[0]: r for r in serving_jobs.serve_outputs(spark, out).collect()}
    code = ("import sys; from pyspark.sql import SparkSession; from lapsewatch.plans import serving_jobs\n"
            "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '2')"
            ".config('spark.sql.session.timeZone', 'UTC').getOrCreate()\n"
            "serving_jobs.serve_outputs(spark, sys.argv[1]).write.parquet(sys.argv[2])")
    root = os.path.dirname(os.path.dirname(lapsewatch.__file__))
    subprocess.run([sys.executable, "-c", code, out, str(tmp_path / "served")], check=True, timeout=300,
                   env={**os.environ, "PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"})
    there = {r[0]: r for r in spark.read.parquet(str(tmp_path / "served")).collect()}
    assert there == here and all(r.repeat_purchase_proba is not None and r.predicted_clv >= 0 for r in here.values())
    with pytest.raises(FileNotFoundError):
        serving_jobs.serve_outputs(spark, str(tmp_path / "nothing"))


def test_both_models_are_fitted_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    both_started = threading.Barrier(2, timeout=120)

    def meeting(fit):
        def run(*args):
            both_started.wait()
            return fit(*args)
        return run

    for name in ("repeat_model", "clv_model"):
        monkeypatch.setattr(serving_jobs, name, meeting(getattr(serving_jobs, name)))
    serving_jobs.save_outputs(spark, sf0001, str(tmp_path / "saved"), trees=3)
    assert serving_jobs.serve_outputs(spark, str(tmp_path / "saved")).count() > 0


def test_requested_explanations_do_not_depend_on_the_others(spark, sf0001):
    ids = [r[0] for r in explain_jobs.load_features(spark, sf0001).select("customer_unique_id").limit(3).collect()]

    def explained(wanted):
        table = spark.createDataFrame([(i,) for i in wanted], "id string")
        return {(r[0], r.rank): r for r in explain_jobs.explain_requested(spark, sf0001, table, trees=3).collect()}

    alone, all_of_them = explained(ids[:1]), explained([*ids, ids[0], "nobody"])
    assert len(alone) == 5 and len(all_of_them) == 16 and alone.items() <= all_of_them.items()
    assert not all_of_them["nobody", None].found
    base = {i: math.log(r.repeat_purchase_proba / (1 - r.repeat_purchase_proba)) - sum(all_of_them[i, k].shap_value for k in range(1, 6))
            for (i, rank), r in all_of_them.items() if rank == 1}
    assert max(base.values()) - min(base.values()) < 1e-6


def test_forecast_ranks_buyers_above_others(spark, sf001):
    reports = forecast_jobs.run_repeat_forecast_job(spark, sf001, trees=5)
    assert len(reports["cutoffs"]) == 5 and reports["roc_auc"][0]["roc_auc"] > 0.5


def test_probabilities_are_the_best_rising_function_of_the_scores(spark, sf0001):
    rows = forecast_jobs.calibrated_repeat_forecast(spark, sf0001, trees=5).collect()
    fitted = sorted((r.score, r.actual, r.probability) for r in rows if r.cutoff == datetime(2023, 1, 1))
    scores = sorted({s for s, _, _ in fitted})
    # Shares of neighbouring scores are merged until none is below the one before it.
    blocks = []
    for score in scores:
        blocks.append([[score], [a for s, a, _ in fitted if s == score]])
        while len(blocks) > 1 and np.mean(blocks[-2][1]) >= np.mean(blocks[-1][1]):
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1]]
    level = {score: np.mean(actual) for own, actual in blocks for score in own}
    assert all(p == pytest.approx(level[s], abs=1e-12) for s, _, p in fitted)
    later = [r for r in rows if r.cutoff == datetime(2023, 7, 1)]
    assert later and all(r.probability == pytest.approx(np.interp(r.score, scores, [level[s] for s in scores]), abs=1e-9) for r in later)
    assert set(forecast_jobs.run_calibrated_forecast_job(spark, sf0001, trees=5)) == {"mean_probability", "actual_share", "model_path"}


def test_spend_forecast_adds_up_over_the_fitted_rows(spark, sf0001):
    rows = forecast_jobs.spend_forecast_training(spark, sf0001, trees=5)
    assert dict(rows.dtypes)["actual_spend"] == "decimal(28,2)"
    sums = rows.where("cutoff < '2023-07-01'").agg(F.sum("actual_spend"), F.sum("predicted_spend")).first()
    assert sums[0] > 0 and sums[1] == pytest.approx(float(sums[0]), rel=1e-6)
    assert rows.where("predicted_spend is null or predicted_spend < 0 or actual_spend < 0").isEmpty()
    bought = forecast_jobs.forecast_training_set(spark, sf0001).where("bought_again = 0").join(rows, ["cutoff", "customer_unique_id"])
    assert bought.where("actual_spend != 0").isEmpty()
    assert forecast_jobs.run_spend_forecast_job(spark, sf0001, trees=5)["rows"] > 0


def test_score_bands_equal_a_plain_count(spark, sf0001):
    days = {1: [0.1] * 5 + [0.2] * 6 + [0.9], 2: [0.05, 0.2, 0.95, 0.95]}
    got = forecast.score_bands(spark.createDataFrame([(d, s) for d, own in days.items() for s in own], "day int, score double"), "score", "day").collect()
    first = sorted(days[1])
    bounds = [first[math.ceil(k * len(first) / 10) - 1] for k in range(1, 10)]
    for day, own in days.items():
        counts = np.bincount([sum(b < s for b in bounds) for s in own], minlength=10)
        bands = sorted((r for r in got if r.day == day), key=lambda r: r.band)
        assert [r.persons for r in bands] == counts.tolist()
        s, b = (np.maximum(np.bincount([sum(b < v for b in bounds) for v in o], minlength=10) / len(o), 0.0001) for o in (own, days[1]))
        assert all(r.psi == pytest.approx(float(((s - b) * np.log(s / b)).sum()), abs=1e-12) for r in bands)
    monthly = forecast_jobs.prediction_drift(spark, sf0001, trees=5).collect()
    assert len(monthly) == 70 and all(r.psi == 0 for r in monthly if r.scored_at == datetime(2023, 7, 1))
