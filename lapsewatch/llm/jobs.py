"""Jobs over the corpus tables: each takes ``(spark, data_dir)`` and returns a DataFrame of plain columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import (collocations, decontamination, fingerprints, jaccard_join, language, line_dedup, near_dedup,
                            packing, quality, sharding, toxicity, whitening)
from lapsewatch.llm.storage import fold, read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, by a model of two thirds of them; ``held_out`` marks the last third."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(fold("doc_id", 3) != 1))
    found = language.detect(docs, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", F.map_keys("mixture").alias("languages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of how many items."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), size=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h[1] - h[0])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model of two thirds of the labels; ``held_out`` marks the last third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(fold("doc_id", 3) != 1))
    return quality.score(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and the one of each group to keep."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=80)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts that keep equal texts together."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model of four fifths of the labels; ``held_out`` marks the last fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("sentences").alias("toxic_sentences"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, beside those of an edited version and of the next document."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without runs of lines that earlier documents have: ``doc_id``, ``text``, ``n_chars``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return line_dedup.drop_repeated_lines(docs, min_words=50)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    found = collocations.collocations(read_table(spark, data_dir, "documents"), min_count=10, max_words=3, percent=50, top=2000)
    return found.select("lang", "rank", "phrase", F.col("count").alias("a"), F.col("left").alias("l"), F.col("right").alias("r"), "n", "score")


def jaccard_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document over exact links of 85% of four-word shingles."""
    return jaccard_join.jaccard_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened coordinates of every embedding, a row each, with figures of the fit.

    ``deviation`` is null where it leaves 64 bits; ``exact_deviation`` has it all the same.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double, exact_deviation decimal(38,0)")
    rows = whitening.transform(vectors, model, components=8)
    error = whitening.identity_error(rows, min(8, len(model.axes)))
    shares = F.array(*(F.lit(float(v / model.total) if model.total else 0.0) for v in model.variances[:8]))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"), F.col("deviation").alias("exact_deviation"))
