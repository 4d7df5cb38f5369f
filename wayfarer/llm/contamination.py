"""Benchmark contamination of training documents by winnowing.

Texts are compared as sequences of words. Of every window of SPAN words the
fingerprint is the smallest hash of a few consecutive words in it, so any shared
span of SPAN words or more shares a fingerprint. Fingerprints of documents and
benchmark items are joined, and each hit is extended word by word to the left and
right; it counts if at least SPAN words in a row are the same. An item with fewer
words counts where all of them occur in a row.

Everything is DataFrame functions. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

SPAN = 13
GRAM = 6  # words under one fingerprint
POSITION_BITS = 28
BLOCK_FINGERPRINTS = 500_000  # benchmark fingerprints that are broadcast at once, about 100 MB

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """A hash per word: runs of digits, small letters and non-ASCII characters after A-Z were made small."""
    words = F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), _CAPITALS, _CAPITALS.lower()), _BETWEEN_WORDS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _range(first: Column | int, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; none if it is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column, span: int) -> Column:
    """Winnowed fingerprints of an array of word hashes: array of span, print, at, before, after.

    ``at`` is the place of the first word. ``before`` holds the words before it,
    the nearest first, and ``after`` those from it on, as many as a span of
    ``span`` words around the fingerprint can hold.
    """
    gram = min(GRAM, span)
    window = span - gram + 1
    keep = (1 << POSITION_BITS) - 1

    def winnow(words: Column) -> Column:
        # hash and place in one number, so that the smallest is the leftmost of equal hashes
        packed = F.transform(
            _range(1, F.size(words) - gram + 1),
            lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.slice(words, i, gram)), POSITION_BITS + 1), POSITION_BITS).bitwiseOR(i.cast("long")),
        )
        least = let(packed, lambda p: F.array_distinct(F.transform(_range(1, F.size(p) - window + 1), lambda i: F.array_min(F.slice(p, i, window)))))
        return F.transform(
            least,
            lambda p: let(
                p.bitwiseAND(F.lit(keep)).cast("int"),
                lambda at: F.struct(
                    F.lit(span).alias("span"),
                    F.shiftright(p, POSITION_BITS).alias("print"),
                    at.alias("at"),
                    F.reverse(F.slice(words, F.greatest(at - (span - gram), F.lit(1)), F.least(at - 1, F.lit(span - gram)))).alias("before"),
                    F.slice(words, at, span).alias("after"),
                ),
            ),
        )

    return let(words, winnow)


def _common_start(a: Column, b: Column) -> Column:
    """How many words two arrays share from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)).cast("int") - 1


def benchmark_fingerprints(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item_id and fingerprints of every item; an item shorter than SPAN is one span. Items without words have none."""
    words = benchmark.select(F.col(id_col).cast("string").alias("item_id"), word_hashes(F.col(text_col)).alias("words")).where("item_id is not null and size(words) > 0")
    words = cut_lineage(benchmark.sparkSession, words.withColumn("span", F.least(F.size("words"), F.lit(SPAN))), "benchmark-words")
    spans = [r.span for r in words.select("span").distinct().collect()]
    prints = F.array().cast("array<struct<span:int,print:bigint,at:int,before:array<bigint>,after:array<bigint>>>")
    for span in sorted(spans):
        prints = F.when(F.col("span") == span, fingerprints(F.col("words"), span)).otherwise(prints)
    return words.select("item_id", F.inline(prints))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, n_words, n_hit (words inside shared spans) and items (ids as sorted text).

    Null texts have no words. Items with a null id take no part. Rows that
    repeat an id each have a row. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = cut_lineage(spark, benchmark_fingerprints(benchmark, item_col, item_text_col).drop("at").distinct(), "benchmark-fingerprints")
    spans = sorted({SPAN, *(r.span for r in items.select("span").distinct().collect())})
    # beyond the size that may be broadcast, the benchmark is joined block by block; a passage that
    # very many items share is dealt out over the blocks, so that none outgrows its size
    blocks = max(1, -(-items.count() // BLOCK_FINGERPRINTS))

    def entries(words: Column) -> Column:
        # the first entry stands for the document itself, so that one without a hit keeps its row
        itself = F.array(F.struct(F.lit(None).cast("int").alias("span"), F.lit(None).cast("long").alias("print"), F.size(words).alias("at"),
                                  F.array().cast("array<bigint>").alias("before"), F.array().cast("array<bigint>").alias("after")))
        return F.concat(itself, *[fingerprints(words, span) for span in spans])

    found = None
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("row", "id", F.inline(let(word_hashes(F.col("text")), entries)))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block).select(
            "item_id", "span", "print", F.col("before").alias("item_before"), F.col("after").alias("item_after")
        )
        left, right = _common_start(F.col("before"), F.col("item_before")), _common_start(F.col("after"), F.col("item_after"))
        joined = (
            rows.join(F.broadcast(part), ["span", "print"], "left")
            .where("span is null or item_id is not null")
            .select("row", "id", "span", "at", "item_id", left.alias("left"), right.alias("right"))
            .where("span is null or left + right >= span")
        )
        found = joined if found is None else found.unionByName(joined)
    hit = F.when(F.col("span").isNotNull(), F.struct((F.col("at") - F.col("left")).alias("begin"), (F.col("at") + F.col("right")).alias("end")))
    # how many words the hits cover together: go through them by their begin and count what lies beyond the last end
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    add = lambda so_far, x: F.struct(
        F.greatest(so_far["upto"], x["end"]).alias("upto"), (so_far["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(so_far["upto"], x["begin"]))).alias("n")
    )
    return (
        found.groupBy("row")
        .agg(F.first("id").alias("id"), F.max(F.when(F.col("span").isNull(), F.col("at"))).alias("n_words"), F.collect_set(hit).alias("hits"), F.collect_set("item_id").alias("items"))
        .select(F.col("id").alias(id_col), F.col("n_words").cast("long"), F.aggregate(F.array_sort("hits"), start, add, lambda x: x["n"]).alias("n_hit"), F.array_sort("items").alias("items"))
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A document is contaminated if benchmark text makes up a twentieth of its words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated rows; rows with a null or repeated id are judged each by its own text.

    Only the ids and text digests of what has to go are joined back, so the texts stay
    where they are read if these are few.
    """
    row = F.struct(docs[id_col].alias("id"), F.sha2(docs[text_col].cast("string"), 256).alias("digest"))
    found = contamination(docs.select(row.alias("contaminated_row"), docs[text_col].alias("text")), benchmark, "contaminated_row")
    gone = found.where(is_contaminated(F.col("n_words"), F.col("n_hit"))).select("contaminated_row").distinct()
    # inside structs nulls are equal
    return docs.join(gone, row == gone["contaminated_row"], "left_anti")
