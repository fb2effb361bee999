"""Explanation, scoring and targeting jobs on the trained repeat classifier."""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import explain, models, outreach, targeting, treeshap
from lapsewatch.plans.feature_jobs import load_features
from lapsewatch.plans.model_jobs import KEY, TREES, repeat_model
from lapsewatch.plans.stages import materialised
from lapsewatch.session import checkpoint_root
from lapsewatch.sources.schemas import FEATURE_COLUMNS, REPEAT_MODEL_FEATURES
from lapsewatch.sources.tables import read_table

log = logging.getLogger(__name__)

_TABLES: dict[str, treeshap.LeafTables] = {}


def leaf_tables(spark: SparkSession, data_dir: str, trees: int = TREES) -> treeshap.LeafTables:
    """Shapley tables of the trained classifier (log-odds units), built once per model."""
    trained = repeat_model(spark, data_dir, trees)
    if trained.path not in _TABLES:
        nodes = treeshap.gbt_trees(spark, models.tree_stage(trained.model), scale=2.0)
        _TABLES[trained.path] = treeshap.build_leaf_tables(nodes, len(trained.features))
    return _TABLES[trained.path]


def with_log_odds(model, df: DataFrame) -> DataFrame:
    """The classifier's log-odds for each row: twice its margin."""
    out = model.transform(df).withColumn("log_odds", 2.0 * vector_to_array(F.col("rawPrediction"))[1])
    return out.select(*df.columns, "log_odds")


def shap_wide(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Attributions of every person, one wide row each, checkpointed once per session."""
    def build():
        trained = repeat_model(spark, data_dir, trees)
        scored = with_log_odds(trained.model, load_features(spark, data_dir))
        return treeshap.shap_values(scored, KEY, trained.features, leaf_tables(spark, data_dir, trees),
                                    models.MISSING_VALUE, passthrough=["log_odds"])
    return materialised(spark, data_dir, f"repeat_shap_{trees}", build)


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and feature: value, attribution, base value and log-odds."""
    long = treeshap.to_long(shap_wide(spark, data_dir), KEY, REPEAT_MODEL_FEATURES)
    return long.select(KEY, "feature", "value", "shap_value", "base_value", "log_odds")


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature, ranked."""
    return explain.global_importance(tree_shap_values(spark, data_dir), REPEAT_MODEL_FEATURES)


def shap_summary_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution spread per feature and equal-width value bin."""
    return explain.shap_summary(tree_shap_values(spark, data_dir), bins=10)


def repeat_explanations(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Top-three reason string per person, with the base value and the log-odds."""
    wide = explain.reason_codes(shap_wide(spark, data_dir, trees), KEY, REPEAT_MODEL_FEATURES)
    return wide.select(KEY, "churn_reason", "base_value", "log_odds")


def explain_requested(spark: SparkSession, data_dir: str, ids: DataFrame, trees: int = TREES) -> DataFrame:
    """Why the trained classifier scores the requested persons as it does, strongest feature first.

    ``ids`` holds the wanted ids in its first column; an id asked for twice counts once. A known person gives a row
    per feature, an unknown id one row with ``found`` false.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias(KEY)).distinct()
    scores = scored_customers(spark, data_dir, trees).select(KEY, "repeat_purchase_proba")
    known = shap_wide(spark, data_dir, trees).join(scores, KEY).select(
        KEY, "repeat_purchase_proba", explain.attribution_array(REPEAT_MODEL_FEATURES).alias("reasons"))
    rows = wanted.join(known, KEY, "left").select(KEY, "repeat_purchase_proba", F.posexplode_outer("reasons").alias("at", "r"))
    return rows.select(KEY, F.col("r").isNotNull().alias("found"), (F.col("at") + 1).cast("int").alias("rank"),
                       "r.feature", "r.value", "r.shap_value", "repeat_purchase_proba")


def requested_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explanations requested for every person id in the customer table plus one unknown id."""
    unknown = spark.createDataFrame([("no-such-person",)], f"{KEY} string")
    return explain_requested(spark, data_dir, read_table(spark, data_dir, "shoppers").select(KEY).unionByName(unknown))


def run_repeat_explanations_job(spark: SparkSession, data_dir: str, out_path: str,
                                 trees: int = TREES) -> dict:
    """Write the explanation table and report mean absolute attribution per feature."""
    repeat_explanations(spark, data_dir, trees).write.mode("overwrite").parquet(out_path)
    long = treeshap.to_long(shap_wide(spark, data_dir, trees), KEY, REPEAT_MODEL_FEATURES)
    importance = [r.asDict() for r in explain.global_importance(long, REPEAT_MODEL_FEATURES).collect()]
    log.info("global importance: %s", importance)
    return {"global_importance": importance, "path": out_path}


def scored_customers(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Every person's features, the saved classifier's score and the reason string.

    The classifier is loaded from its saved files, as a separate scoring job would,
    and the table is checkpointed once so later lookups read it directly.
    """
    def build():
        trained = repeat_model(spark, data_dir, trees)
        loaded, _ = models.load_model(spark, trained.path)
        feats = load_features(spark, data_dir)
        scored = models.score_repeat(loaded, feats, "repeat_purchase_proba", None)
        reasons = repeat_explanations(spark, data_dir, trees).select(KEY, "churn_reason")
        return scored.join(reasons, KEY, "left").select(*FEATURE_COLUMNS, "repeat_purchase_proba",
                                                         "churn_reason")
    return materialised(spark, data_dir, f"scored_customers_{trees}", build)


def _thresholds(scored: DataFrame) -> DataFrame:
    return targeting.risk_thresholds(scored, "clv_target", "repeat_purchase_proba")


def at_risk_top(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The first ``top_n`` valuable at-risk persons with the API's list columns."""
    scored = scored_customers(spark, data_dir)
    top = targeting.top_at_risk(scored, _thresholds(scored), top_n, "clv_target", "repeat_purchase_proba")
    return top.select("rank", KEY, "clv_target", "repeat_purchase_proba", "avg_review_score",
                      "tenure_days", "churn_reason")


def risk_dashboard(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The at-risk list formatted for display."""
    return targeting.risk_report(at_risk_top(spark, data_dir, top_n))


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of every person id in the customer table plus one unknown id."""
    shoppers = read_table(spark, data_dir, "shoppers").select(KEY)
    unknown = spark.createDataFrame([("no-such-person",)], f"{KEY} string")
    ids = shoppers.unionByName(unknown)
    return lookup(scored_customers(spark, data_dir), ids)


def lookup(scored: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested ids with a found flag and the served profile columns."""
    prof = targeting.customer_profiles(scored, ids)
    return prof.select(KEY, "found", F.col("clv_target").alias("clv_prediction"),
                       F.col("repeat_purchase_proba").alias("repeat_purchase_probability"),
                       "avg_review_score", F.col("tenure_days").cast("double").alias("tenure_days"),
                       "churn_reason")


def _outreach_rows(rows: DataFrame) -> DataFrame:
    with_reason = explain.dominant_reason(rows, "churn_reason")
    angled = outreach.retention_angle(with_reason, "dominant_feature")
    return outreach.retention_prompts(angled, "repeat_purchase_proba")


def _drafts_path(spark: SparkSession, *campaign: object) -> str:
    """The folder of a campaign's drafts: the same for the same ``campaign``, so that a stopped one resumes."""
    name = hashlib.sha256(repr(campaign).encode()).hexdigest()[:32]
    return f"{checkpoint_root(spark)}/drafts/{name}"


def retention_campaign(spark: SparkSession, data_dir: str, top_n: int = 20, generator=None,
                       out_path: str | None = None, trees: int = TREES,
                       source_kind: str = "template") -> DataFrame:
    """Emails for the ``top_n`` highest-spending at-risk persons, each drafted once.

    Drafts are appended to ``out_path`` (by default one folder for each data folder and
    ``source_kind`` under the checkpoint root); a further run drafts only what is missing there.
    """
    scored = scored_customers(spark, data_dir, trees)
    top = targeting.top_at_risk(scored, _thresholds(scored), top_n, "clv_target", "repeat_purchase_proba")
    prompts = _outreach_rows(top)
    path = out_path or _drafts_path(spark, "campaign", data_dir, source_kind)
    drafted = outreach.draft_once(prompts, path, generator, source_kind, "retention_email")
    return (top.join(drafted, KEY)
            .select(KEY, "clv_target", "repeat_purchase_proba", "churn_reason", "retention_email"))


def run_retention_campaign_job(spark: SparkSession, data_dir: str, out_path: str, generator=None,
                               trees: int = TREES, source_kind: str | None = None) -> dict:
    """Draft, preview three and write the campaign table.

    Drafts are marked with ``source_kind``: by default ``template``, or ``generator`` where one is given.
    """
    kind = source_kind or ("generator" if generator else "template")
    campaign = retention_campaign(spark, data_dir, 20, generator, f"{out_path}/drafts", trees, kind)
    campaign.write.mode("overwrite").parquet(f"{out_path}/campaign")
    written = spark.read.parquet(f"{out_path}/campaign")
    preview = [r.asDict() for r in written.orderBy(F.col("clv_target").desc(), KEY).limit(3).collect()]
    for row in preview:
        log.info("preview: %s", row)
    return {"preview": preview, "path": f"{out_path}/campaign"}


def customer_retention_email(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                             generator=None, source_kind: str = "template") -> DataFrame:
    """A draft for any known person, at risk or not; unknown ids give no row.

    Without ``ids`` every known person is drafted, which shows the batch path; a
    service would pass the requested ids.
    """
    scored = scored_customers(spark, data_dir)
    rows = scored if ids is None else scored.join(ids.select(KEY).distinct(), KEY, "left_semi")
    drafted = outreach.draft_once(_outreach_rows(rows), _drafts_path(spark, "emails", data_dir, source_kind), generator, source_kind, "retention_email")
    return drafted.select(KEY, "source_kind", "retention_email")
