"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding undoes common disguises before anything is compared: case, accents,
letters of other scripts that look Latin, and digits or signs put for letters.
``1``, ``l`` and ``i`` can stand for each other, so they fold to one letter.

The lexicon holds beginnings of words with a weight, the log odds of seeing
them in toxic texts, learned from a bounded sample of labelled documents.
Exception phrases are word pairs in which an entry is harmless; they are learned
from the same sample, and an entry inside one doesn't count. A document's
score sums its matches' weights and is normalised by its length.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .labelled import labelled_sample

TRAINING_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 8  # toxic documents that must hold an entry before it is believed
LEAST_SHARE = 0.97  # of the documents with an entry, how many must be toxic
ENTRY_LETTERS = (4, 12)

# letters of other scripts and signs that pass for Latin letters
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "н": "h", "о": "o", "р": "p",
    "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ø": "o", "ł": "l",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


@lru_cache(maxsize=1)
def _folding() -> dict[int, str | None]:
    """Code point to folded letter; a space for what can't be part of a word, None for what is left out."""
    table: dict[int, str | None] = {}
    for point in (*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x2000), *range(0xFF01, 0xFF5F)):
        letter = chr(point).lower()[:1]
        letter = LOOKALIKES.get(letter) or unicodedata.normalize("NFKD", letter)[:1].lower()
        letter = LOOKALIKES.get(letter, letter)
        table[point] = "i" if letter == "l" else letter if letter.isalpha() else " "
    # soft hyphen, zero-width characters and combining accents
    table |= dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)))
    return table


def fold(text: str) -> str:
    """``text`` in folded letters, words apart by spaces, with a space at either end."""
    return f" {text.translate(_folding())} "


@dataclass(frozen=True)
class ToxicityLexicon:
    """Folded word beginnings with weights, and folded two-word phrases in which they are harmless."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()


@lru_cache(maxsize=2)
def _automaton(entries: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry in entries:
        automaton.add_word(f" {entry}", entry)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _phrases(folded: str, start: int) -> tuple[str, str]:
    """The word that begins at ``start`` with the word before it, and with the one after it."""
    end = folded.index(" ", start)
    word = folded[start:end]
    before = folded[max(0, start - 60) : start].split()[-1:]
    after = folded[end : end + 60].split()[:1]
    return " ".join([*before, word]), " ".join([word, *after])


def matches(folded: str, lexicon: ToxicityLexicon) -> Iterator[tuple[int, str]]:
    """Start and entry of each match in a folded text, the longest at each word, without harmless phrases."""
    automaton = _automaton(tuple(lexicon.weights))
    if not len(automaton):
        return
    found: dict[int, str] = {}
    for end, entry in automaton.iter(folded):
        start = end - len(entry) + 1
        found[start] = max(found.get(start, ""), entry, key=len)
    for start, entry in found.items():
        if not lexicon.exceptions or not lexicon.exceptions.intersection(_phrases(folded, start)):
            yield start, entry


def toxicity_score(text: str, lexicon: ToxicityLexicon) -> float:
    """0 without a match, towards 1 with the matches' weight; long texts need more, by the log of their length."""
    folded = fold(text)
    total = sum(lexicon.weights[entry] for _, entry in matches(folded, lexicon))
    return 1 - float(np.exp(-total / (1 + np.log1p(len(folded) / 4000)))) if total else 0.0


def _count_terms(sample: DataFrame, terms_of: Callable[[str], set[tuple[str, str]]]) -> DataFrame:
    """Per term and phrase, in how many toxic and clean documents of the sample they occur."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(batch["label"], batch["text"], strict=True):
                counts[label].update(terms_of(fold(text)))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame(
                {"term": [t for t, _ in terms], "phrase": [p for _, p in terms], "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]}
            )

    counted = sample.mapInPandas(count, "term string, phrase string, toxic long, clean long")
    return counted.groupBy("term", "phrase").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _beginnings(folded: str) -> set[tuple[str, str]]:
    low, high = ENTRY_LETTERS
    return {(word[:n], "") for word in set(folded.split()) for n in range(low, min(high, len(word)) + 1)}


def learn_lexicon(docs: DataFrame, labels: DataFrame, usable: Column | None = None, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityLexicon:
    """A lexicon from at most ``training_documents`` labelled rows for which ``usable`` holds.

    An entry is the shortest word beginning that nearly only toxic documents
    hold, made longer as long as that loses none of them. It must stand next to
    several different words, for a rare word in copies of one toxic document
    stands next to the same ones. Without toxic rows the lexicon is empty and
    every score is 0.
    """
    spark = docs.sparkSession
    sample = cut_lineage(spark, labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, training_documents), "toxicity-sample")
    sizes = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    toxic, clean = sizes.toxic or 0, sizes.clean or 0
    least = min(LEAST_DOCUMENTS, max(2, toxic // 8))
    share = F.col("toxic") + F.col("clean")
    # both tables that reach the driver are at most as large as the bounded sample's vocabulary
    rows = _count_terms(sample, _beginnings).where((F.col("toxic") >= least) & (F.col("toxic") >= LEAST_SHARE * share)).collect()
    counts = {r.term: (r.toxic, r.clean) for r in rows}
    longer: dict[str, list[str]] = {}
    for term in counts:
        longer.setdefault(term[:-1], []).append(term)
    weights = {}
    for term in sorted(counts):
        if term[:-1] not in counts:
            while same := [t for t in longer.get(term, []) if counts[t][0] == counts[term][0]]:
                term = same[0]
            with_toxic, with_clean = counts[term]
            weights[term] = float(np.log((with_toxic + 0.5) / (toxic + 1)) - np.log((with_clean + 0.5) / (clean + 1)))
    proposed = ToxicityLexicon(weights)

    def phrases(folded: str) -> set[tuple[str, str]]:
        return {(entry, phrase) for start, entry in matches(folded, proposed) for phrase in _phrases(folded, start)}

    uses = cut_lineage(spark, _count_terms(sample, phrases), "toxicity-phrases")
    varied = uses.where("toxic > 0").groupBy("term").count().where(F.col("count") >= 2 * least).collect()
    harmless = uses.where((F.col("clean") >= 3) & (F.col("clean") >= LEAST_SHARE * share)).collect()
    return ToxicityLexicon({t: weights[t] for t in sorted(r.term for r in varied)}, frozenset(r.phrase for r in harmless))


def with_toxicity(docs: DataFrame, lexicon: ToxicityLexicon, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: 0 to 1, the higher the likelier a whole text is toxic. Null counts as empty and scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity_score(text or "", shared.value) for text in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
