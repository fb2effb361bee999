"""Boosted-tree models of repeat purchase and lifetime value, as MLlib pipelines.

A pipeline holds its own feature handling, so a saved model reads its inputs by name
and extra or reordered columns change nothing:

1. ``SQLTransformer`` casts each feature to double and maps a missing value to -1
   (real values are never negative; MLlib trees reject NaN, and nulls would drop rows);
2. ``VectorAssembler`` packs them in the stored order;
3. the model of a ``GBTClassifier`` / ``GBTRegressor``, whose trees ``boosting`` fits if there are many rows.

Training input is hash-partitioned by person and sorted inside each partition
first, so the fitted trees do not depend on how the caller's frame was partitioned.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import boosting
from lapsewatch.session import checkpoint_root

MISSING_VALUE = -1.0
FEATURES_VECTOR = "features"
KEY = "customer_unique_id"
# Each of a fit's many passes over the rows is short, so they are spread over tasks early. As a task has a
# fixed cost, there are no more tasks than cores until they would hold too many rows.
ROWS_PER_TRAINING_PARTITION = 150_000
MOST_ROWS_PER_TRAINING_PARTITION = 1_500_000


def select_features(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """Model inputs in fixed order, as doubles; nulls stay null."""
    return df.select(*(keep or []), *[F.col(c).cast("double").alias(c) for c in features])


def log_target(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, F.log1p(F.col(col)))


def inverse_log_target(df: DataFrame, col: str, out: str) -> DataFrame:
    """``exp(x) - 1``, set to 0 when below 0."""
    back = F.expm1(F.col(col))
    return df.withColumn(out, F.when(back < 0, F.lit(0.0)).otherwise(back))


def class_weights(train: DataFrame, label: str = "repeat_purchase") -> DataFrame:
    """Rows per class and a weight: 1 for class 0, negatives / positives for class 1.

    A single-class set has no meaningful weight; the result then raises when used.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    neg = counts.agg(F.sum(F.when(F.col(label) == 0, F.col("rows")))).scalar()
    pos = counts.agg(F.sum(F.when(F.col(label) == 1, F.col("rows")))).scalar()
    both = neg.isNotNull() & pos.isNotNull()
    weight = (F.when(~both, F.raise_error(F.lit("class weights need both classes in the training set")))
              .when(F.col(label) == 1, neg / pos)
              .otherwise(F.lit(1.0)))
    return counts.select(F.col(label).cast("int").alias(label), "rows", weight.cast("double").alias("weight"))


def with_class_weights(train: DataFrame, label: str = "repeat_purchase",
                       weight_col: str = "weight") -> DataFrame:
    w = class_weights(train, label).select(label, F.col("weight").alias(weight_col))
    return train.join(w, label)


def _prep_stages(features: list[str]) -> list:
    cols = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_VALUE}) AS `__in_{c}`" for c in features)
    prep = SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"__in_{c}" for c in features], outputCol=FEATURES_VECTOR)
    return [prep, assemble]


def _partitions(df: DataFrame) -> int:
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    turns = math.ceil(rows / (cores * MOST_ROWS_PER_TRAINING_PARTITION))
    return max(1, min(math.ceil(rows / ROWS_PER_TRAINING_PARTITION), cores * turns))


def _stable_layout(df: DataFrame, partitions: int | None, order: list[str]) -> DataFrame:
    return df.repartition(partitions or _partitions(df), KEY).sortWithinPartitions(KEY, *order)


def _fit(train: DataFrame, features: list[str], gbt: GBTClassifier | GBTRegressor, weight_col: str | None,
         partitions: int | None) -> PipelineModel:
    """The pipeline with the trees that ``gbt`` describes; for rows of one partition it fits them itself, which starts faster."""
    spark, label, partitions = train.sparkSession, gbt.getLabelCol(), partitions or _partitions(train)
    checkpoint_root(spark)
    data = _stable_layout(train, partitions, [*features, label])
    prep, assemble = _prep_stages(features)
    if partitions == 1:
        return Pipeline(stages=[prep, assemble, gbt]).fit(data)
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    inputs = assemble.getInputCols()
    rows = prep.transform(data).select(*inputs, F.col(label).cast("double").alias("y"), weight.alias("w"))
    logistic, rate = isinstance(gbt, GBTClassifier), gbt.getStepSize()
    trees, cuts = boosting.boost(rows, inputs, "y", "w", gbt.getMaxIter(), gbt.getMaxDepth(), rate, gbt.getMaxBins(), gbt.getSeed(), logistic)
    kind = GBTClassificationModel if logistic else GBTRegressionModel
    return PipelineModel([prep, assemble, boosting.as_model(spark, gbt, kind, trees, cuts, rate)])


def train_repeat_model(train: DataFrame, features: list[str], label: str = "repeat_purchase",
                       weight_col: str | None = "weight", max_iter: int = 300, max_depth: int = 4,
                       step_size: float = 0.05, seed: int = 42, max_bins: int = 256,
                       partitions: int | None = None) -> PipelineModel:
    """Class-weighted logistic boosted trees (300 trees, depth 4, rate 0.05, seed 42)."""
    gbt = GBTClassifier(featuresCol=FEATURES_VECTOR, labelCol="_label", maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step_size, seed=seed, maxBins=max_bins)
    if weight_col:
        gbt.setWeightCol(weight_col)
    return _fit(train.withColumn("_label", F.col(label).cast("double")), features, gbt, weight_col, partitions)


def train_clv_model(train: DataFrame, features: list[str], target: str = "log_target",
                    max_iter: int = 300, max_depth: int = 4, step_size: float = 0.05,
                    seed: int = 42, max_bins: int = 256, partitions: int | None = None) -> PipelineModel:
    """Squared-error boosted trees on log spend, no weights."""
    gbt = GBTRegressor(featuresCol=FEATURES_VECTOR, labelCol=target, lossType="squared",
                       maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed,
                       maxBins=max_bins)
    return _fit(train, features, gbt, None, partitions)


def _drop_model_columns(df: DataFrame, original: list[str]) -> DataFrame:
    return df.select(*[c for c in df.columns if c in original or not
                       (c.startswith("__in_") or c in (FEATURES_VECTOR, "rawPrediction", "probability",
                                                       "prediction"))])


def score_repeat(model: PipelineModel, df: DataFrame, proba: str = "proba",
                 predicted: str | None = "predicted") -> DataFrame:
    """Class-1 probability and a hard label at 0.5, computed in the JVM."""
    scored = model.transform(df).withColumn(proba, vector_to_array(F.col("probability"))[1])
    if predicted:
        scored = scored.withColumn(predicted, (F.col(proba) > 0.5).cast("int"))
    return _drop_model_columns(scored, df.columns + [proba] + ([predicted] if predicted else []))


def score_clv(model: PipelineModel, df: DataFrame, out: str = "predicted_clv") -> DataFrame:
    """Predicted spend in currency units: ``exp(prediction) - 1``, clipped below at 0."""
    scored = inverse_log_target(model.transform(df), "prediction", out)
    return _drop_model_columns(scored, df.columns + [out])


def save_model(model: PipelineModel, features: list[str], path: str,
               spark: SparkSession | None = None) -> None:
    """Persist the pipeline and its ordered feature list side by side."""
    model.write().overwrite().save(f"{path}/model")
    # The active session is per thread; fall back to the process's session.
    spark = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    (spark.createDataFrame([(json.dumps(features),)], "features string")
     .coalesce(1).write.mode("overwrite").text(f"{path}/features"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(f"{path}/model")
    features = json.loads(spark.read.text(f"{path}/features").first()[0])
    return model, features


def tree_stage(model: PipelineModel):
    return model.stages[-1]
