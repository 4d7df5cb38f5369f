"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, limit: int, text_col: str = "text") -> DataFrame:
    """At most ``limit`` documents with a 0/1 label for which ``usable`` holds: doc_id, label, text.

    The sample is the ``limit`` labelled ids with the smallest hash, so it is
    the same in every run. Only this bounded list of ids is broadcast; the
    texts are read by a scan of ``docs``. Of a repeated id any label counts.
    """
    chosen = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
