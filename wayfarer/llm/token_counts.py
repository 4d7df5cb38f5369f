"""Token counts through a stored cache of digests.

A text's digest and the digest of the tokenizer identify its count. Counts that the
cache holds are joined; of the other texts each distinct one is encoded once and
its count is appended, so that later runs over the same or grown tables encode
only what is new.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..sources.sinks import cut_lineage
from .bpe import WORD_PATTERN, vocabulary

# The fast encoder gives up on about a million characters of white space in a row
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def counting_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file.

    Its ids must be in the order of the merges, which is what the encoder goes by.
    """
    bpe = vocabulary(tokenizer_json)
    if (bpe.merged[1:] <= bpe.merged[:-1]).any():
        raise ValueError("token ids are not in the order of the merges")
    ranks = {token: i for i, token in enumerate(bpe.token_bytes) if token and i not in bpe.special.values()}
    return tiktoken.Encoding("counting", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=bpe.special)


def token_counter(tokenizer_json: str) -> Callable[[str], int]:
    """A function that counts a text's tokens; strings of special tokens count as these tokens."""
    encoding, bpe = counting_encoding(tokenizer_json), vocabulary(tokenizer_json)

    def count(text: str) -> int:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return len(bpe.encode(text)) // 4
        return len(encoding.encode(text, allowed_special="all"))

    return count


def _stored(spark: SparkSession, cache_path: str, tokenizer: str) -> DataFrame:
    """The cache's counts for one tokenizer; empty if nothing is stored yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # a run that was repeated after a failure may have appended a count twice
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))


def with_token_counts(docs: DataFrame, tokenizer_json: str, cache_path: str, text_col: str = "text") -> DataFrame:
    """``docs``, without its text, with ``n_bytes`` and ``n_tokens`` of every whole text; null counts as empty.

    Texts are the same if their bytes are. Appends the counts of texts that
    ``cache_path`` lacks before it returns.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_tokens = token_counter(shared.value)
        for batch in batches:
            counts = [n_tokens(text) for text in batch["text"]]
            yield pd.DataFrame({"digest": batch["digest"], "tokenizer": tokenizer, "n_tokens": counts})

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    missing = (
        docs.select(digest.alias("digest"), text.alias("text"))
        .groupBy("digest")
        .agg(F.first("text").alias("text"))
        .join(_stored(spark, cache_path, tokenizer).select("digest"), "digest", "left_anti")
    )
    missing.mapInPandas(count, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    kept = [c for c in docs.columns if c != text_col and c not in ("digest", "n_tokens", "n_bytes")]
    keyed = docs.select(*kept, F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    # a written table, so that Spark can split a digest that very many rows share
    counts = cut_lineage(spark, _stored(spark, cache_path, tokenizer), "token-counts")
    return keyed.join(counts, "digest").select(*kept, "n_bytes", "n_tokens")
