"""Outreach: the angle to approach a person with, the email-writing prompt, and drafts.

Drafting is batch inference: ``generate_messages`` runs a caller-supplied generator
over Arrow batches with ``mapInPandas``. The default generator is an offline
template per angle; its output is labelled ``template`` and is not model text.
Because Spark may retry or re-run tasks, a job that calls a paid or rate-limited
service should write each draft once and skip finished rows on restart
(see ``draft_once``).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.functions.text import format_fixed
from lapsewatch.session import checkpoint_root, path_exists, ship_package

KEY = "customer_unique_id"

# Feature named by the strongest factor -> outreach angle.
ANGLE_BY_FEATURE = {
    "avg_review_score": "apology",
    "avg_freight": "shipping",
    "tenure_days": "loyalty",
    "avg_order_value": "loyalty",
}
FALLBACK_ANGLE = "generic"

# What the email should be about, by angle.
ANGLE_BRIEF = {
    "apology": "Something went wrong on an earlier order. Own it in the first line and say what happens next.",
    "shipping": "Delivery fees put this shopper off. Open with an order that ships free.",
    "loyalty": "This shopper has been around for long or spends well. Make them feel recognised with a members' extra.",
    "generic": "Nothing stands out. Suggest one reason to look at the shop again this week.",
}

# Offline drafts per angle. They name no number, score or model output.
TEMPLATES = {
    "apology": ("Dear customer, we are truly sorry that your last experience with us fell short. "
                "We have looked into it and want to make it right: your next order comes with "
                "priority support and a personal discount. We hope to welcome you back soon."),
    "shipping": ("Dear customer, we know shipping costs matter. On your next order, shipping is on "
                 "us, with no minimum spend. Your favourite products are waiting, and delivery "
                 "is free. We look forward to seeing you again."),
    "loyalty": ("Dear customer, thank you for choosing us. As a valued customer you have earned an "
                "exclusive appreciation reward on your next purchase. We are grateful for your "
                "trust and look forward to serving you again."),
    "generic": ("Dear customer, it has been a while and we miss you. We have new products and a "
                "special offer picked for you on your next order. We would love to see you back."),
}


def retention_angle(df: DataFrame, feature_col: str = "dominant_feature", out: str = "angle") -> DataFrame:
    """Angle from the strongest factor's feature name; exact name match, else generic."""
    expr = F.lit(FALLBACK_ANGLE)
    for feature, angle in reversed(list(ANGLE_BY_FEATURE.items())):
        expr = F.when(F.col(feature_col) == F.lit(feature), F.lit(angle)).otherwise(expr)
    return df.withColumn(out, expr)


def prompt_fields(df: DataFrame, proba_col: str = "proba") -> DataFrame:
    """Profile fields as text, correctly rounded, ties to even, no separators."""
    return df.withColumns({
        "spend_text": format_fixed(F.col("clv_target"), 2),
        "order_value_text": format_fixed(F.col("avg_order_value"), 2),
        "review_text": format_fixed(F.col("avg_review_score"), 1),
        "tenure_text": format_fixed(F.col("tenure_days").cast("double"), 0),
        "probability_text": format_fixed(F.col(proba_col) * 100, 1),
        "top_reason": F.col("dominant_reason"),
    })


def retention_prompts(df: DataFrame, proba_col: str = "proba") -> DataFrame:
    """The email-writing prompt per person: profile fields, the strongest factor, the
    angle to take and the writing rules."""
    fields = prompt_fields(df, proba_col)
    brief = F.lit(ANGLE_BRIEF[FALLBACK_ANGLE])
    for angle, text in ANGLE_BRIEF.items():
        brief = F.when(F.col("angle") == angle, F.lit(text)).otherwise(brief)
    facts = F.to_json(F.struct(
        F.col("top_reason").alias("main_driver"), F.col("tenure_text").alias("days_since_first_order"),
        F.col("review_text").alias("stars_given"), F.col("probability_text").alias("return_chance_percent"),
        F.col("order_value_text").alias("typical_basket_brl"), F.col("spend_text").alias("lifetime_brl")))
    prompt = F.concat(F.lit("Theme: "), F.col("angle"), F.lit("\n"), brief,
                      F.lit("\n\nBackground for you alone, never to be quoted: "), facts,
                      F.lit("\n\nReply with the body of one email to this shopper, under 120 words. "
                            "It must not name any internal metric."))
    return fields.withColumn("prompt", prompt)


def template_generator(batch: pd.DataFrame) -> pd.Series:
    """Offline stand-in for a hosted text generator: one fixed template per angle."""
    return batch["angle"].map(lambda a: TEMPLATES.get(a, TEMPLATES[FALLBACK_ANGLE]))


def generate_messages(df: DataFrame, generator: Callable[[pd.DataFrame], pd.Series] | None = None,
                      source_kind: str = "template", out: str = "email",
                      inputs: tuple[str, ...] = ("angle", "prompt"),
                      make_generator: Callable[[], Callable[[pd.DataFrame], pd.Series]] | None = None,
                      max_parallel_calls: int | None = None) -> DataFrame:
    """One draft per row from a generator (a function of a pandas batch), run per Arrow
    batch on the executors. The default is ``template_generator``.

    A ``prompt_id`` column is kept, so that drafts of several prompts for one person stay apart.
    ``make_generator`` builds the generator once per task instead (for a client that
    holds a connection), and ``max_parallel_calls`` caps how many tasks call it at once
    by spreading the rows over at most that many partitions.
    """
    default = generator or template_generator
    ship_package()
    keys = [KEY, *(["prompt_id"] if "prompt_id" in df.columns else [])]
    cols = [*keys, *[c for c in inputs if c in df.columns]]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*keys, "source_kind", out)])

    def draft(batches):
        gen = make_generator() if make_generator else default
        for pdf in batches:
            texts = gen(pdf) if len(pdf) else pd.Series([], dtype=object)
            yield pd.DataFrame({**{c: pdf[c].to_numpy() for c in keys}, "source_kind": source_kind,
                                out: pd.Series(texts).astype(object).to_numpy()})

    rows = df.select(*cols)
    if max_parallel_calls:
        rows = rows.repartition(int(max_parallel_calls))
    return rows.mapInPandas(draft, schema)


def draft_once(df: DataFrame, out_path: str, generator=None, source_kind: str = "template",
               out: str = "email", groups: int = 10) -> DataFrame:
    """Draft the prompts not yet answered in ``out_path`` and append them there.

    A draft belongs to a person and a prompt, so a changed profile or angle gives a new one. Drafts are
    committed in ``groups`` writes; after a stop, only the unfinished groups are drafted again. Returns
    one draft per row of ``df``.
    """
    spark, key = df.sparkSession, [KEY, "prompt_id"]
    checkpoint_root(spark)
    schema = f"{KEY} string, prompt_id string, source_kind string, {out} string"
    asked = df.withColumn("prompt_id", F.md5("prompt"))
    done = spark.read.schema(schema).parquet(out_path) if path_exists(spark, out_path) else spark.createDataFrame([], schema)
    todo = asked.join(done.select(key), key, "left_anti").dropDuplicates(key).withColumn("part", F.pmod(F.xxhash64(KEY), F.lit(groups))).checkpoint()
    for (part,) in sorted(todo.select("part").distinct().collect()):
        drafts = generate_messages(todo.where(F.col("part") == part), generator, source_kind, out)
        drafts.select(*key, "source_kind", out).write.mode("append").parquet(out_path)
    drafted = spark.read.schema(schema).parquet(out_path)
    return drafted.join(asked.select(key), key, "left_semi").dropDuplicates(key).drop("prompt_id")
