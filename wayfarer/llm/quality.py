"""Quality classifier on learned subword embeddings.

A document is the average of the learned vectors of its features: hashed words
and hashed character n-grams (bytes of the UTF-8 text, punctuation and capitals
included); a word that repeats the one before it counts as one common "repeat"
word. A softmax layer on the average gives the class. Vectors and
layer are trained together by stochastic gradient descent in NumPy on a bounded
sample of labelled documents.

The layer is linear, so a document's score needs only one number per feature:
the product of its vector with the layer. Scoring is one scan with a small
table, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .text_hash import text_buffer, word_hashes

BUCKET_BITS = 16
CHAR_NGRAMS = (2, 3, 4)
TRAINING_DOCUMENTS = 4096
REPEAT = np.uint64(0x5EED << 48)  # stands for any word that repeats the one before it


@dataclass(frozen=True)
class SubwordModel:
    """``advantage[f]``: what feature f adds to class 1 over class 0; ``bias``: the same without features."""

    advantage: np.ndarray
    bias: float


def _pieces(offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes together, one row at least."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high
        low = high


def _char_features(data: np.ndarray, n: int) -> np.ndarray:
    """A bucket for each byte n-gram of ``data``."""
    gram = np.full(len(data) - n + 1, n, np.uint32)
    for i in range(n):
        gram = gram * np.uint32(0x01000193) ^ data[i : len(data) - n + 1 + i]
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def feature_groups(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature buckets by kind, each with the begin and end of every row's range in them."""
    words, bounds = word_hashes(data, offsets)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    words[repeats] = REPEAT
    yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), bounds[:-1], bounds[1:]
    for n in CHAR_NGRAMS:
        if len(data) >= n:
            # n-grams that would run into the next text lie outside every range; short texts at the end have none
            grams = _char_features(data, n)
            begin = np.minimum(offsets[:-1], len(grams))
            yield grams, begin, np.maximum(offsets[1:] - n + 1, begin)


def _feature_counts(sample: DataFrame) -> list:
    """Per document of a bounded sample: label and its features with their frequencies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            features, shares = [], []
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                total = np.zeros(1 << BUCKET_BITS, np.float32)
                for buckets, begin, end in feature_groups(data[low:high], np.array([0, high - low])):
                    total += np.bincount(buckets[begin[0] : end[0]], minlength=len(total))
                used = np.flatnonzero(total)
                features.append(used.astype(np.uint16).tobytes())
                shares.append((total[used] / max(total.sum(), 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(features, pa.binary()), pa.array(shares, pa.binary())],
                names=["doc_id", "label", "features", "shares"],
            )

    rows = sample.mapInArrow(count, "doc_id long, label int, features binary, shares binary").collect()
    return sorted(rows, key=lambda r: (r.doc_id, bytes(r.features)))


def train(sample: DataFrame, dim: int = 8, updates: int = 12_000, rate: float = 1.0, seed: int = 7) -> SubwordModel:
    """Fits vectors and softmax layer on ``sample`` (doc_id, label, text), which must be bounded.

    Documents are gone through in random order until there were ``updates``
    steps. Rare and common class weigh the same. Without rows of both classes every
    document gets the share of class 1 as its score (one half without any row).
    """
    docs = [(np.frombuffer(r.features, np.uint16), np.frombuffer(r.shares, np.float32), r.label) for r in _feature_counts(sample)]
    positive = sum(d[2] for d in docs)
    if positive in (0, len(docs)):
        share = (positive + 1) / (len(docs) + 2)
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    weight = (len(docs) / (2 * (len(docs) - positive)), len(docs) / (2 * positive))
    steps, epochs = 0, -(-updates // len(docs))
    total = epochs * len(docs)
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            features, shares, label = docs[i]
            mean = shares @ vectors[features]
            logits = mean @ layer + bias
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[label] -= 1
            step = np.float32(rate * (1 - steps / total) * min(weight[label], 4)) * chance
            back = layer @ step
            layer -= np.outer(mean, step)
            bias -= step * np.float32(0.1)
            # a document's features are distinct, so plain indexing adds each once
            vectors[features] -= shares[:, None] * back
            steps += 1
    return SubwordModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score_texts(data: np.ndarray, offsets: np.ndarray, model: SubwordModel) -> np.ndarray:
    """The chance of class 1 for each text of a buffer."""
    out = np.empty(len(offsets) - 1)
    for low, high in _pieces(offsets):
        part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        total, count = np.zeros(high - low), np.zeros(high - low)
        for buckets, begin, end in feature_groups(part, at):
            sums = np.concatenate([[0.0], np.cumsum(model.advantage[buckets], dtype=np.float64)])
            total += sums[end] - sums[begin]
            count += end - begin
        out[low:high] = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))
    return out


def with_quality(docs: DataFrame, model: SubwordModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the chance, 0 to 1, that a document is of good quality.

    A null text scores as an empty one, which has no features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(*text_buffer(pa.Array.from_pandas(texts, type=pa.string())), shared.value))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, training_documents: int = TRAINING_DOCUMENTS) -> SubwordModel:
    """A model of ``labels.quality`` from at most ``training_documents`` labelled rows for which ``usable`` holds."""
    return train(labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, training_documents))
