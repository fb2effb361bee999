import re

import pytest

from lapsewatch.operators import explain, outreach, targeting


@pytest.fixture()
def scored(spark):
    rows = [("u1", 210.0, 0.9, 3.5, 70, "avg_review_score=3.5 (-0.500)"),
            ("u2", 430.0, 0.1, 2.5, 30, "avg_freight=15.0 (+1.000); tenure_days=30.0 (-0.2)"),
            ("u3", 0.0, 0.5, 3.5, 2, None), ("u4", 48.0, 0.3, 4.5, 56, "tenure_days=56.0 (-0.100)")]
    return spark.createDataFrame(rows, "customer_unique_id string, clv_target double, proba double, "
                                       "avg_review_score double, tenure_days bigint, churn_reason string")


def test_thresholds_segment_and_top(scored):
    t = targeting.risk_thresholds(scored, "clv_target", "proba").first()
    assert (t.clv_threshold, round(t.proba_threshold, 12), t.persons) == (265.0, 0.28, 4)
    seg = targeting.at_risk_segment(scored, targeting.risk_thresholds(scored)).collect()
    assert [(r.rank, r.customer_unique_id, r.segment_size) for r in seg] == [(1, "u2", 1)]
    top = targeting.top_at_risk(scored, targeting.risk_thresholds(scored), 0)
    assert top.count() == 0 and "rank" in top.columns
    with pytest.raises(ValueError):
        targeting.top_at_risk(scored, targeting.risk_thresholds(scored), -1)


def test_lookup_flags_unknown(spark, scored):
    ids = spark.createDataFrame([("u1",), ("u5",), ("u1",), ("U1",)], "customer_unique_id string")
    got = {r.customer_unique_id: (r.found, r.clv_target) for r in targeting.customer_profiles(scored, ids).collect()}
    assert got == {"u1": (True, 210.0), "u5": (False, None), "U1": (False, None)}


def test_angles_prompts_and_templates(spark, scored, tmp_path):
    rows = explain.dominant_reason(scored.withColumn("avg_order_value", scored.clv_target))
    angled = outreach.retention_angle(rows)
    angles = {r.customer_unique_id: r.angle for r in angled.collect()}
    assert angles == {"u1": "apology", "u2": "shipping", "u3": "generic", "u4": "loyalty"}
    prompts = outreach.retention_prompts(angled).collect()
    for p in prompts:
        for field in ("spend_text", "order_value_text", "review_text", "tenure_text", "probability_text"):
            assert p[field] in p.prompt
        assert p.angle in p.prompt
    path = str(tmp_path / "drafts")
    first = outreach.draft_once(outreach.retention_prompts(angled), path).collect()
    again = outreach.draft_once(outreach.retention_prompts(angled), path).collect()
    assert sorted(first) == sorted(again) and len(first) == 4
    emails = {r.customer_unique_id: r.email for r in first}
    for pid, text in emails.items():
        words = len(text.split())
        assert 1 <= words <= 120
        assert not re.search(r"score|probability|shap", text, re.IGNORECASE)
        assert not re.search(r"\d", text)
    assert "sorry" in emails["u1"].lower() and "shipping" in emails["u2"].lower()


def test_caller_generator_per_task_with_capped_parallelism(spark):
    # Made-up stand-in for a hosted text service: echoes the angle.
    def make():
        return lambda batch: "Hello, this is a " + batch["angle"] + " note."
    rows = spark.createDataFrame([(f"p{i}", ["apology", "shipping"][i % 2], "prompt") for i in range(50)],
                                 "customer_unique_id string, angle string, prompt string")
    out = outreach.generate_messages(rows, make_generator=make, source_kind="service", max_parallel_calls=2)
    assert out.rdd.getNumPartitions() <= 2
    got = {r.customer_unique_id: (r.source_kind, r.email) for r in out.collect()}
    assert len(got) == 50 and got["p1"] == ("service", "Hello, this is a shipping note.")


def test_two_prompts_for_one_person_keep_their_own_drafts(spark, tmp_path):
    # Made-up stand-in for a hosted text service: repeats the prompt.
    rows = spark.createDataFrame([("p1", "apology", "first"), ("p1", "shipping", "second"), ("p1", "shipping", "second")],
                                 "customer_unique_id string, angle string, prompt string")
    path = str(tmp_path / "drafts")
    drafts = outreach.draft_once(rows, path, lambda batch: "on " + batch["prompt"], "service")
    assert sorted((r.source_kind, r.email) for r in drafts.collect()) == [("service", "on first"), ("service", "on second")]
    again = outreach.draft_once(rows, path, lambda batch: batch["prompt"] + " drafted again", "service")
    assert sorted(r.email for r in again.collect()) == ["on first", "on second"]
