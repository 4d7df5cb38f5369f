"""Ready-made queries over a folder of tables: documents, labels, benchmark, embeddings and pages.

Each takes (spark, folder), applies one operator to its whole table and returns one
row per document, page or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import scratch_dir
from . import bpe, contamination, main_text, near_duplicates, periodic_runs, permutation_index, personal_data, prefix_trie, quality, shards, token_counts, toxicity, warc
from .labelled import remainder

TOKENIZER = "byte_bpe_50k.json"
LEAST_SCORE = 0.3  # from this score on a document counts as labelled 1
TOKEN_LIMIT = 512  # tokens that fit into a model's context


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, so that no shard's text is over the byte limit."""
    return shards.with_shards(table(spark, folder, "documents"), ["doc_id"], F.octet_length("text"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind, a digest of the certain spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = personal_data.with_personal_spans(docs, personal_data.fit_span_classifier(docs)).select("doc_id", "spans")
    certain = list(personal_data.PATTERNS)
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in certain],
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    decoded = bpe.with_token_ids(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_json(), decoded_col="decoded")
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a lexicon that a quarter of the labels took no part in."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 4) == 2
    lexicon = toxicity.learn_lexicon(docs, table(spark, folder, "labels"), ~held_out)
    return _predictions(toxicity.with_toxicity(docs, lexicon), held_out)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a classifier that a fifth of the labels took no part in."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    return _predictions(quality.with_quality(docs, quality.fit_quality(docs, table(spark, folder, "labels"), ~held_out)), held_out)


def document_token_counts(spark: SparkSession, folder: str, cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``cache_path`` keeps counts for later runs (by default for this one only)."""
    counts = token_counts.with_token_counts(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_json(), cache_path or scratch_dir(spark, "token-cache"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    archives = scratch_dir(spark, "warc")
    warc.write_warc(table(spark, folder, "pages"), archives)
    page = lambda urn: F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    records = warc.read_warc(spark, archives).where("gap is null")
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.when(F.col("record_type") == "revisit", F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_text.with_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the most repetitive one, and digests of all runs and of the text without repetitions.

    Of runs with equally many periods the first one counts.
    """
    # lengths and periods are whole, so ratios are compared by cross-multiplication
    more = lambda r, best: (r["length"] * best["period"] > best["length"] * r["period"]) | best["period"].isNull()
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    found = periodic_runs.with_periodic_runs(docs.select("doc_id", "text"))
    best = F.aggregate("runs", none, lambda best, r: F.when(more(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[part].cast("string") for part in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct beginnings of conversations, with one token counted per byte of text saved."""
    return prefix_trie.prefix_trie(turns, conversations).withColumnRenamed("saved_bytes", "saved_tokens")
