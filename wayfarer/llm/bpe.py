"""Byte-level BPE encoding and decoding with segment trees.

BPE merges, again and again, the adjacent pair with the lowest rank, the leftmost
of equals. Each word keeps its pairs' ranks in the leaves of a segment tree whose
nodes hold the minimum below them: the root names the next merge, and the three
pairs that a merge changes are put right on their way up, in logarithmic time.
A batch's words are merged together, one tree per word in a row of one NumPy
array, until no root has a mergeable pair left.

Token ids are kept as packed little-endian unsigned 32-bit integers in a binary
column.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level BPE vocabularies of this kind split text
CACHED_WORDS = 200_000  # per Python worker, about 40 MB
ENCODED_ROWS = 500
LONG_WORD = 4096  # bytes from which on a word is merged by itself

_POSITION_BITS = 32
_NO_PAIR = np.int64((1 << 62) - 1)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE vocabulary, from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without a normalizer is supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that strip or need word boundaries are not supported")
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.size = size
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], np.iinfo(np.int64).max)
        made = np.full(size, -1)
        made[self.merged] = np.arange(len(pairs))
        if (np.maximum(made[keys // size], made[keys % size]) >= np.arange(len(pairs))).any():
            raise ValueError("merges must come after those that make their parts")
        self.words = regex.compile(WORD_PATTERN)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # words can't contain a special token's string, so both share one cache
        self.special_ids = {t: np.uint32(i).astype("<u4").tobytes() for t, i in self.special.items()}
        self.cache = dict(self.special_ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of token ids, shifted to make room for a position; _NO_PAIR if they don't merge."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        found = self.keys[at] == key
        out = np.full(len(key), _NO_PAIR)
        out[found] = self.order[at[found]] << _POSITION_BITS
        return out

    def _merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Packed ids of words of 2 to ``leaves`` bytes; ``leaves`` is a power of two."""
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        row, start = np.repeat(np.arange(n), lengths), np.cumsum(lengths) - lengths
        column = np.arange(lengths.sum()) - np.repeat(start, lengths)
        # one column more than the longest word: what lies after a word never merges
        tokens = np.full((n, leaves + 1), -1, np.int64)
        tokens[row, column] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, leaves + 2), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        tree = np.full((n, 2 * leaves), _NO_PAIR)
        inner = column < np.repeat(lengths, lengths) - 1
        r, c = row[inner], column[inner]
        rank = self._ranks(tokens[r, c], tokens[r, c + 1])
        tree[r, leaves + c] = np.where(rank == _NO_PAIR, rank, rank | c)
        width = leaves
        while width > 1:
            tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
            width //= 2
        active = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(active):
            best = tree[active, 1]
            left = best & ((1 << _POSITION_BITS) - 1)
            right = after[active, left]
            end = after[active, right]
            token = self.merged[best >> _POSITION_BITS]
            tokens[active, left], tokens[active, right] = token, -1
            after[active, left] = end
            before[active, np.minimum(end, leaves)] = left
            # the pairs that the merged token forms with its neighbours, and the one that is gone
            previous, following = before[active, left], np.where(end <= leaves, tokens[active, np.minimum(end, leaves)], -1)
            with_next = np.full(len(active), _NO_PAIR)
            ok = following >= 0
            with_next[ok] = self._ranks(token[ok], following[ok])
            ok &= with_next != _NO_PAIR
            with_next[ok] |= left[ok]
            tree[active, leaves + left] = with_next
            tree[active, leaves + np.minimum(right, leaves - 1)] = _NO_PAIR
            ok = previous >= 0
            rows, at = active[ok], previous[ok]
            with_previous = self._ranks(tokens[rows, at], token[ok])
            tree[rows, leaves + at] = np.where(with_previous == _NO_PAIR, with_previous, with_previous | at)
            rows = np.concatenate([active, active, rows])
            node = np.concatenate([left, np.minimum(right, leaves - 1), at]) + leaves
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            active = active[tree[active, 1] != _NO_PAIR]
        kept = tokens >= 0
        packed = tokens[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _merge_long(self, word: bytes) -> bytes:
        """Packed ids of one long word.

        Every pair that a merge forms has a higher rank than the merge. So all
        pairs of the rank at the root can be merged at once, from left to right
        where they overlap, which gives the same tokens as one after another.
        """
        n = len(word)
        leaves = 1 << (n - 1).bit_length()
        tokens = np.append(self.byte_ids[np.frombuffer(word, np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        tree = np.full(2 * leaves, _NO_PAIR)
        tree[leaves : leaves + n - 1] = self._ranks(tokens[: n - 1], tokens[1:n])
        width = leaves
        while width > 1:
            tree[width // 2 : width] = np.minimum(tree[width : 2 * width : 2], tree[width + 1 : 2 * width : 2])
            width //= 2
        while tree[1] != _NO_PAIR:
            best, nodes = tree[1], np.array([1])
            while nodes[0] < leaves:
                nodes = (2 * nodes[:, None] + np.arange(2)).ravel()
                nodes = nodes[tree[nodes] == best]
            left = nodes - leaves
            # of pairs that overlap, as in a run of one letter, every other one is merged
            apart = np.append(True, left[1:] != after[left[:-1]])
            at = np.arange(len(left))
            left = left[(at - np.maximum.accumulate(np.where(apart, at, 0))) % 2 == 0]
            right = after[left]
            end = after[right]
            tokens[left], tokens[right] = self.merged[best >> _POSITION_BITS], -1
            after[left], before[end] = end, left
            changed = np.concatenate([left, before[left][before[left] >= 0]])
            following = tokens[after[changed]]
            tree[leaves + changed] = np.where(following >= 0, self._ranks(tokens[changed], following), _NO_PAIR)
            tree[leaves + right] = _NO_PAIR
            nodes = np.unique(np.concatenate([changed, right]) + leaves)
            while nodes[0] > 1:
                nodes >>= 1
                nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
        return tokens[tokens >= 0].astype("<u4").tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        """Puts the ids of new words into the cache."""
        by_leaves: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words:
            raw = word.encode("utf-8", "replace")
            group = by_leaves.setdefault(1 << (len(raw) - 1).bit_length(), ([], []))
            group[0].append(word)
            group[1].append(raw)
        for leaves, (names, raws) in by_leaves.items():
            if leaves == 1:
                self.cache.update((w, self.byte_ids[r[0]].astype("<u4").tobytes()) for w, r in zip(names, raws, strict=True))
                continue
            if leaves > LONG_WORD:
                self.cache.update((w, self._merge_long(r)) for w, r in zip(names, raws, strict=True))
                continue
            step = max(1, (1 << 18) // leaves)
            for i in range(0, len(names), step):
                self.cache.update(zip(names[i : i + step], self._merge(raws[i : i + step], leaves), strict=True))

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Packed token ids of each text; strings of special tokens become these tokens.

        New words of about a million characters of text are merged together.
        """
        group: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            words = []
            for j, part in enumerate(self.specials.split(text) if self.specials else [text]):
                words += [part] if j % 2 else self.words.findall(part)
            group.append(words)
            size += len(text)
            if size > 1_000_000 or i == len(texts) - 1:
                new = set().union(*group).difference(self.cache)
                if len(self.cache) + len(new) > CACHED_WORDS:
                    self.cache = dict(self.special_ids)
                    new = set().union(*group).difference(self.cache)
                self._learn(new)
                for words in group:
                    yield b"".join(map(self.cache.__getitem__, words))
                group, size = [], 0

    def encode(self, text: str) -> bytes:
        """Packed token ids of one text."""
        return next(self.encode_batch([text]))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included; bytes that aren't UTF-8 are replaced."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, read where the job is planned and sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> ByteBpe:
    """One vocabulary, with its cache of words, per Python worker."""
    return ByteBpe(tokenizer_json)


def with_token_ids(docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the packed token ids of every whole text in ``ids_col``; null counts as empty.

    ``decoded_col`` names a further column for the text that the ids decode to.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    added = [(ids_col, "binary"), *([(decoded_col, "string")] if decoded_col else [])]
    if text_col in (ids_col, decoded_col):
        raise ValueError("the new columns need names other than the text's")
    kept = docs.drop(*[name for name, _ in added])
    schema = T.StructType(list(kept.schema.fields))
    for name, kind in added:
        schema = schema.add(name, kind)
    names, text_at = schema.names, kept.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(shared.value)
        for batch in batches:
            # a few rows at a time, for ids take more room than their texts
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                part = batch.slice(at, ENCODED_ROWS)
                ids = list(bpe.encode_batch([text or "" for text in part.column(text_at).to_pylist()]))
                new = [pa.array(ids, pa.binary())]
                if decoded_col:
                    new.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    return kept.mapInArrow(encode, schema)


def with_decoded_text(docs: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of packed token ids in ``text_col``; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        bpe = vocabulary(shared.value)
        return pd.Series([bpe.decode(x or b"") for x in ids], dtype=object)

    return docs.withColumn(text_col, decode(F.col(ids_col)))
