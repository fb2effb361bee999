"""Explanations built from per-feature attributions, all as JVM array expressions.

Attributions arrive wide: per feature ``f`` a value column ``value_<f>`` (null kept)
and an attribution column ``shap_<f>``. Ranking a person's features needs no
shuffle: the five (feature, value, attribution) structs are sorted inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import first_clause, format_fixed, round_exact, signed_fixed


def attribution_array(features: list[str]) -> Column:
    """Array of structs ordered by strength: |attribution| rounded to 3 decimals,
    descending, ties by the feature's position in ``features``."""
    items = [F.struct(
        (-F.abs(round_exact(F.col(f"shap_{f}"), 3))).alias("neg_strength"),
        F.lit(i).alias("position"), F.lit(f).alias("feature"),
        F.col(f"value_{f}").alias("value"), F.col(f"shap_{f}").alias("shap_value"))
        for i, f in enumerate(features)]
    return F.sort_array(F.array(*items))


def ranked_attributions(wide: DataFrame, key: str, features: list[str]) -> DataFrame:
    """One row per person and feature with rank 1..n by strength."""
    return (wide.select(key, F.posexplode(attribution_array(features)).alias("_pos", "_a"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("rank"), "_a.feature", "_a.value",
                    "_a.shap_value"))


def reason_text(item: Column) -> Column:
    """``name=value (attribution)``: value with 1 decimal or ``nan``; attribution with 3
    decimals and a ``+`` only when above 0."""
    return F.concat(item["feature"], F.lit("="), format_fixed(item["value"], 1, "nan"),
                    F.lit(" ("), signed_fixed(item["shap_value"], 3), F.lit(")"))


def reason_codes(wide: DataFrame, key: str, features: list[str], k: int = 3,
                 out: str = "churn_reason") -> DataFrame:
    """The ``k`` strongest attributions of each person joined by ``'; '``."""
    top = F.slice(attribution_array(features), 1, k)
    return wide.withColumn(out, F.array_join(F.transform(top, reason_text), "; "))


def dominant_reason(df: DataFrame, reason: str = "churn_reason") -> DataFrame:
    """The strongest factor of a reason string and its feature name."""
    dom = first_clause(reason, ";")
    return df.withColumns({"dominant_reason": dom,
                           "dominant_feature": F.substring_index(dom, "=", 1)})


def global_importance(long: DataFrame, features: list[str]) -> DataFrame:
    """Mean absolute attribution per feature, ranked (ties by feature position)."""
    position = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    agg = long.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    # One row per feature: this window spans a handful of rows.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), position)
    return agg.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_shap")


def shap_summary(long: DataFrame, bins: int = 10) -> DataFrame:
    """Per feature and equal-width value bin (1..bins from the feature's minimum to its
    maximum; bin 0 for nulls): rows and mean, minimum and maximum attribution."""
    ranges = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((F.col("value") - F.col("_lo")) / width).cast("int") + 1
    bucket = (F.when(F.col("value").isNull(), F.lit(0))
              .when(F.col("_hi") == F.col("_lo"), F.lit(1))
              .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))))
    # One row per feature: bounded by the model's inputs, so it is broadcast.
    return (long.join(F.broadcast(ranges), "feature")
            .groupBy("feature", bucket.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("shap_value").alias("mean_shap"),
                 F.min("shap_value").alias("min_shap"), F.max("shap_value").alias("max_shap")))
