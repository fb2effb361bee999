"""Which words mark unhappy reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.tables import read_table

# A letter of any script, and the letters and combining marks right after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def scored_words(reviews: DataFrame) -> DataFrame:
    """Reviews with a score from 1 to 5 and at least one word: their score and distinct lower-case ``words``.

    Copies of a review share order and review id. Texts are cut to their distinct words before copies are removed.
    """
    def words(col: str):
        return F.coalesce(F.regexp_extract_all(col, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))

    both = F.concat(words("review_comment_title"), words("review_comment_message"))
    cut = reviews.where("review_score between 1 and 5").select(
        "order_id", "review_id", "review_score", F.array_distinct(F.transform(both, F.lower)).alias("words"))
    return cut.where(F.size("words") > 0).dropDuplicates(["order_id", "review_id"])


def complaint_words(scored: DataFrame) -> DataFrame:
    """Per word, its reviews, their mean score, and how far that lies from the mean of all reviews in standard errors."""
    whole = scored.agg(F.struct(F.avg("review_score").alias("mean"), F.stddev_pop("review_score").alias("deviation"))).scalar()
    per_word = scored.select("review_score", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.avg("review_score").alias("mean_score"))
    off = (F.col("mean_score") - F.col("whole.mean")) * F.sqrt("reviews")
    return per_word.withColumn("whole", whole).select(
        "word", "reviews", "mean_score", F.try_divide(off, F.col("whole.deviation")).alias("z_score"))


def review_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the reviews; the lower its ``z_score``, the more it marks complaints."""
    return complaint_words(scored_words(read_table(spark, data_dir, "order_reviews")))


REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
w AS (SELECT review_id, order_id, review_score, list_distinct(list_transform(
        regexp_extract_all(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''), '\p{L}[\p{L}\p{M}]*'),
        lambda x: lower(x))) AS words FROM r),
k AS (SELECT * FROM w WHERE len(words) > 0),
a AS (SELECT avg(review_score) AS m, stddev_pop(review_score) AS s FROM k)
SELECT word, count(*) AS reviews, avg(review_score) AS mean_score,
       (avg(review_score) - any_value(m)) * sqrt(count(*)) / nullif(any_value(s), 0) AS z_score
FROM (SELECT unnest(words) AS word, review_score FROM k), a GROUP BY word
"""
