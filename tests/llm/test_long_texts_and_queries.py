"""Very long texts, rows that must not get lost, and what the ready-made queries return."""

import base64
import hashlib
import random
import time
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from wayfarer.llm import near_duplicates, personal_data, queries, shards, token_counts
from wayfarer.llm.bpe import ByteBpe

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "zu") for b in ("lan", "mor", "pek", "sit", "vul", "dra")]
SPACES, NUMBERS = " " * 2_000_000, " ".join(map(str, range(200_000)))
LETTERS = "".join(random.Random(1).choices("etaoinshrdlu", k=1_000_000))


def library():
    tokenizer = tokenizers.Tokenizer.from_str(queries.tokenizer_json())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.mark.parametrize("text", [SPACES, NUMBERS, LETTERS], ids=["spaces", "numbers", "letters"])
def test_tokens_of_very_long_texts(text):
    began = time.time()
    n = token_counts.token_counter(queries.tokenizer_json())(text)
    assert n == len(ByteBpe(queries.tokenizer_json()).encode(text)) // 4 and time.time() - began < 60


def test_long_words_equal_the_library():
    ids, bpe, rng = library(), ByteBpe(queries.tokenizer_json()), random.Random(2)
    for word in ["a" * 5000, "ab" * 3000 + "b" * 5001, "é中" * 4000, "=" * 7777, " " * 9999 + "x", "".join(rng.choices("ab", k=9000)), LETTERS[:20_000]]:
        assert np.frombuffer(bpe.encode(word), "<u4").tolist() == ids(word)


def test_personal_data_in_very_long_texts(spark):
    emails = " ".join(f"u{i}@example.org" for i in range(20_000))  # made-up addresses
    df = spark.createDataFrame([(1, SPACES), (2, NUMBERS), (3, emails), (4, LETTERS)], "doc_id long, text string")
    classifier = personal_data.SpanClassifier(-1.0, {})
    began = time.time()
    found = {r.doc_id: r for r in personal_data.with_personal_spans(df, classifier).select("doc_id", F.size("spans").alias("n"), F.element_at("spans", -1).alias("last")).where("n > 0").collect()}
    assert found[3].n == 20_000 and found[3].last.end == len(emails) and 2 not in found
    redacted = {r.doc_id: r.text for r in personal_data.redact(df, classifier).collect()}
    assert redacted[3] == " ".join(["[EMAIL]"] * 20_000) and redacted[1] == SPACES and redacted[2] == NUMBERS
    assert time.time() - began < 90


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(None, "a" * 10, 1), (None, "b" * 10, 2), (1, "c", 3), (1, "c", 4), (2, None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int")
    shards.write_shards(df, str(tmp_path / "shards"), ["doc_id"], F.length("text"), limit=12)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select(df.columns).collect())) == sorted(map(str, df.collect()))


def test_texts_under_a_repeated_id_stay(spark):
    rng = random.Random(3)
    a, b, c = (" ".join(rng.choices(WORDS, k=60)) for _ in range(3))
    df = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (4, b + " more"), (5, None)], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(df).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == [(1, a), (3, c), (4, b + " more")] and len(kept) == 4


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables of made-up documents: good prose, junk, copies, benchmark text and personal data."""
    rng = random.Random(6)
    out = tmp_path_factory.mktemp("corpus")
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    benchmark = [(f"item{i}", prose(30)) for i in range(5)]
    texts = {i: prose(80) if i % 2 else " ".join(rng.choices(["click", "now", "$$$", "free", "!!!"], k=60)) + f" {prose(2)} blorfin {prose(2)}" for i in range(300)}
    texts |= {301: benchmark[2][1] + " and " + benchmark[0][1], 303: texts[1], 305: f"{prose(80)} write to me@example.org or 10.0.0.1", 307: None, 309: ""}
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(out / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(out / "labels.parquet"))
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(str(out / "benchmark.parquet"))
    pages = [(2, "http://a.example/", "<p>x</p>"), (1, "http://a.example/", "<p>x</p>"), (3, "http://a.example/", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(out / "pages.parquet"))
    return str(out), texts, dict(benchmark)


def test_document_queries(spark, folder):
    path, texts, _ = folder
    ids = {i: library()(t) for i, t in texts.items()}
    rows = {r.doc_id: r for r in queries.document_token_ids(spark, path).collect()}
    assert {i: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for i, r in rows.items()} == {i: (len(x), sha(np.array(x, "<u4").tobytes()), sha(texts[i] or "")) for i, x in ids.items()}
    rows = queries.document_token_counts(spark, path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {i: (len((texts[i] or "").encode()), len(x), len(x) > 512) for i, x in ids.items()}
    rows = {r.doc_id: r for r in queries.document_personal_data(spark, path).collect()}
    at = texts[305].index("me@")
    base = f"email:{at}:{at + 14},ip:{at + 18}:{at + 26}"
    assert (rows[305].n_email, rows[305].n_ip, rows[305].n_card, rows[305].n_phone, rows[305].base_sha256) == (1, 1, 0, 0, sha(base))
    assert rows[305].spans.startswith(base) and rows[307].base_sha256 == sha("") and len(rows) == len(texts)


def test_scores_keep_labels_apart(spark, folder):
    path, texts, _ = folder
    for query, parts, rest in ((queries.document_toxicity, 4, 2), (queries.document_quality, 5, 0)):
        rows = query(spark, path).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == rest for i in texts}
        assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
        truth = {i: i % 2 == (query is queries.document_quality) for i in range(300)}
        held_out = [r for r in rows if r.held_out and r.doc_id in truth]
        assert sum(r.predicted == truth[r.doc_id] for r in held_out) > 0.9 * len(held_out)


def test_contamination_and_archive_queries(spark, folder):
    path, texts, benchmark = folder
    rows = {r.doc_id: r for r in queries.document_contamination(spark, path).collect()}
    assert (rows[301].n_words, rows[301].n_hit, rows[301].n_items, rows[301].contaminated) == (61, 60, 2, True)
    assert rows[301].items_sha256 == sha("item0,item2") and [i for i, r in rows.items() if r.contaminated] == [301]
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    archived = sorted(tuple(r) for r in queries.page_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())
    assert archived == [(1, 8, digest("<p>x</p>"), "response", None), (2, 8, digest("<p>x</p>"), "revisit", 1), (3, 0, digest(""), "response", None)]


def test_pipeline_keeps_what_is_good(spark, folder):
    path, texts, _ = folder
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(rows) == {i for i in range(300) if i % 2} | {305, 307}
    decoded = b"".join(ByteBpe(queries.tokenizer_json()).token_bytes[i] for i in np.frombuffer(rows[305].ids, "<u4")).decode()
    assert decoded == texts[305].replace("me@example.org", "[EMAIL]").replace("10.0.0.1", "[IP]") and rows[305].n_tokens == len(rows[305].ids) // 4
