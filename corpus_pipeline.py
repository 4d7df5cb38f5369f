"""Prepares a corpus for training: good, distinct, uncontaminated documents without personal data, as token ids.

``run(spark, folder)`` applies the stages in order to the folder's ``documents``
table. Each stage takes (spark, documents, folder) and returns what it keeps; the
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import bpe, contamination, near_duplicates, personal_data, quality
from wayfarer.llm.queries import LEAST_SCORE, table, tokenizer_json
from wayfarer.sources.sinks import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the labelled ones among them."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.with_quality(docs, model, score_col="quality_score").where(F.col("quality_score") >= LEAST_SCORE).drop("quality_score")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return contamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data and credentials by their kind and sets n_chars anew."""
    hidden = personal_data.redact(docs, personal_data.fit_span_classifier(docs))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, packed as little-endian unsigned 32-bit integers."""
    encoded = bpe.with_token_ids(docs, tokenizer_json())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
