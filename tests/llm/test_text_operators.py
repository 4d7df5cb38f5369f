"""Operators on document texts against plain brute-force versions, on small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import bpe, contamination, near_duplicates, personal_data, quality, shards, token_counts, toxicity
from wayfarer.llm.queries import tokenizer_json

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "zu") for b in ("lan", "mor", "pek", "sit", "vul", "dra")]
SCHEMA = "doc_id long, text string, id string, span int, score string"  # the last three clash with names used inside


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    return [(1, None), (2, ""), (3, "   \n"), (4, "!!! ???"), (5, "one"), (6, prose(rng, 9000)), (7, "a" * 5000), (8, "naïve Ünïcode 中文 😀 <|endoftext|> x")]


# personal data: addresses, numbers and keys below are invented


def expected_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".") if kind == "ip"), "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def test_certain_spans_equal_plain_patterns(spark, odd_texts):
    rng = random.Random(9)
    pieces = ["a.b@c.de", "x@y", "q%w@e.r%t@z.uk", "1.2.3.4", "10.0.0.1", "1.2.3.400", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
              "+49", "é😀", " ", "7", "-", ".", "@", "+", "0", "\n", "key"]
    texts = odd_texts + [(100 + i, "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))) for i in range(400)]
    classifier = personal_data.SpanClassifier(-1.0, {})
    rows = personal_data.with_personal_spans(table(spark, texts), classifier).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in rows} == {i: expected_spans(t) for i, t in texts}


def test_credentials_are_learned_and_redacted(spark):
    rng = random.Random(2)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [(i, f"{prose(rng, 5)} password={key(18)} {prose(rng, 4)}") for i in range(60)]
    texts += [(100 + i, f"see https://example.org/chapter{i}introduction and {prose(rng, 4)}") for i in range(60)]
    texts += [(900, "mail me@example.org now"), (901, None)]
    df = table(spark, texts)
    done = {r.doc_id: r.text for r in personal_data.redact(df, personal_data.fit_span_classifier(df)).collect()}
    assert all("password=[SECRET] " in done[i] for i in range(60))
    assert all(done[i] == t for i, t in texts if 100 <= i < 900)
    assert done[900] == "mail [EMAIL] now" and done[901] is None


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    rng = random.Random(5)
    texts = list(odd_texts)
    for family in range(25):
        base = prose(rng, 150).split()
        for copy in range(8):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append((1000 + family * 10 + copy, " ".join(words)))
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts + texts[-3:])).collect()}
    sets = {}
    for i, text in texts:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else {text or ""}
    classes = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = {i: new if c == old else c for i, c in classes.items()}
    assert found == classes
    kept = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values())) and kept.columns[0] == "doc_id"


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 20_000])
def test_edited_copies_without_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(7)
    base, texts = prose(rng, 200).split(), []
    for copy in range(300):
        words = list(base)
        for place in rng.sample(range(200), rng.randint(3, 6)):
            words[place] = f"edit{copy}x{place}"
        texts.append((copy, " ".join(words)))
    sets = [{tuple(words[j : j + 5]) for j in range(196)} for words in (t.split() for _, t in texts)]
    classes = list(range(300))
    for a in range(300):
        for b in range(a):
            if classes[a] != classes[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    assert 10 < len(set(classes)) < 290
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert found == dict(enumerate(classes))


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    ids = rng.integers(1, 1 << 32, 150).astype(np.uint64)
    sketches = near_duplicates.probability_minhash(np.concatenate([ids[:120], ids[30:]]), np.ones(240), np.array([0, 120, 240]), 2000)
    assert abs((sketches[0] == sketches[1]).mean() - 90 / 150) < 0.05


def test_token_ids_equal_the_library(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    library, source = Tokenizer.from_str(tokenizer_json()), tokenizer_json()
    encoded = bpe.with_decoded_text(bpe.with_token_ids(table(spark, odd_texts), source), source).collect()
    for row, (_, text) in zip(sorted(encoded, key=lambda r: r.doc_id), odd_texts, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")
    # twice: the second run finds every count in the cache
    for _ in range(2):
        counted = token_counts.with_token_counts(table(spark, odd_texts + odd_texts[:2]), source, str(tmp_path / "cache")).collect()
        assert Counter((r.doc_id, r.n_tokens) for r in counted) == Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_texts + odd_texts[:2])
    assert spark.read.parquet(str(tmp_path / "cache")).count() == len({t or "" for _, t in odd_texts})


@pytest.mark.parametrize("block", [contamination.BLOCK_FINGERPRINTS, 8])
def test_contamination_equals_brute_force(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_FINGERPRINTS", block)
    rng = random.Random(8)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 13, 14, 12, 5, 1, 0])] + [(50, None)]
    items += [(60 + i, items[0][1]) for i in range(5)]  # a passage that several items share
    texts = list(odd_texts)
    for i in range(80):
        words = items[rng.randrange(5)][1].split()
        begin = rng.randrange(len(words))
        texts.append((100 + i, " ".join([prose(rng, rng.randint(0, 30)), *words[begin : begin + rng.randint(1, 30)], prose(rng, rng.randint(0, 30))]).upper()))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    expected = {}
    for i, text in texts:
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            item_words = split(item_text)
            n = min(13, len(item_words))
            windows = {tuple(item_words[j : j + n]) for j in range(len(item_words) - n + 1)} if n else set()
            for j in range(len(words) - n + 1):
                if tuple(words[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found))
    got = contamination.contamination(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected


def test_only_contaminated_rows_are_dropped(spark):
    rng = random.Random(11)
    item, clean, other = (prose(rng, 40) for _ in range(3))
    docs = table(spark, [(None, item), (None, clean), (None, None), (1, item), (1, other), (2, clean)])
    kept = contamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, clean), (None, None), (1, other), (2, clean)])


def labelled(spark, rng, make, n=400):
    rows = [(i, make(i % 2), i % 2) for i in range(n)]
    docs = table(spark, [(i, t) for i, t, _ in rows] + [(9998, None), (9999, "")])
    return docs, spark.createDataFrame([(i, y, y) for i, _, y in rows], "doc_id long, quality int, toxic int")


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    docs, labels = labelled(spark, rng, lambda good: prose(rng, 60) if good else " ".join(w + rng.choice(("***", "$$$")) for w in prose(rng, 60).split()))
    model = quality.fit_quality(docs, labels, F.col("doc_id") % 5 != 0)
    held_out = quality.with_quality(docs, model, score_col="chance").where("doc_id % 5 = 0").collect()
    assert all((r.chance >= 0.5) == bool(r.doc_id % 2) for r in held_out if r.doc_id < 9000)


def test_toxicity_sees_through_disguises(spark):
    rng = random.Random(6)
    docs, labels = labelled(spark, rng, lambda toxic: prose(rng, 30) + (" blorfin " if toxic else " ") + prose(rng, 30))
    lexicon = toxicity.learn_lexicon(docs, labels, F.col("doc_id") % 4 != 2)
    assert all((r.score2 >= 0.3) == bool(r.doc_id % 2) for r in toxicity.with_toxicity(docs, lexicon, score_col="score2").collect() if r.doc_id < 9000)
    assert min(toxicity.toxicity_score(t, lexicon) for t in ("you BL0RFIN", "bIörfіn!", "the b1orfin")) >= 0.3
    phrase = toxicity.ToxicityLexicon({"biorfin": 5.0}, frozenset({"saint biorfin"}))
    assert toxicity.toxicity_score("Saint Blorfin", phrase) == 0 and toxicity.toxicity_score("a blorfin", phrase) > 0.3


def test_shards_fit_their_limit(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, 9000).when(F.col("id") % 9 > 0, F.col("id") % 50).alias("size"), F.lit(1).alias("depth"))
    # one key holds a third of all rows
    rows = rows.unionByName(spark.range(2000).select(F.lit(3).cast("long").alias("doc_id"), F.lit(40).alias("size"), F.lit(1).alias("depth")))
    out = shards.with_shards(rows, ["doc_id"], F.col("size"), 5000).toPandas()
    sums = out.groupby("shard")["n_bytes"].agg(["sum", "count"])
    assert len(out) == 6000 and (sums[sums["count"] > 1]["sum"] <= 5000).all() and (out.groupby("shard")["shard_bytes"].first() == sums["sum"]).all()
    names = sorted(sums.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_empty_tables(spark):
    none, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert contamination.contamination(none, items).count() == 0
    assert shards.with_shards(none, ["doc_id"], F.length("text")).count() == 0
    assert personal_data.redact(none, personal_data.fit_span_classifier(none)).count() == 0
    assert quality.with_quality(none, quality.fit_quality(none, labels)).count() == 0
    assert toxicity.with_toxicity(none, toxicity.learn_lexicon(none, labels)).count() == 0
