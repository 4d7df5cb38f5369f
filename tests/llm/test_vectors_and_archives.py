"""Nearest vectors against brute force, and web archives written, damaged and read back."""

import gzip

import numpy as np

from wayfarer.llm import permutation_index, warc


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12))
    vectors[200:400] = vectors[200]  # a third of all rows are the same
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in permutation_index.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for query, ranked in found.items():
        scores = np.round(vectors @ vectors[query], 9)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        hits += len(set(best) & {i for i, _ in ranked.values()})
        assert sorted(ranked) == list(range(1, 11)) and all(abs(s - vectors[i] @ vectors[query]) < 1e-9 for i, s in ranked.values())
    assert hits >= 0.95 * 10 * len(found)
    assert permutation_index.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def record(text, kind=b"resource"):
    body = text.encode()
    return b"WARC/1.1\r\nWARC-Type: " + kind + b"\r\nContent-Length: " + str(len(body)).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def payloads(entries):
    return [e["payload"].decode() if "payload" in e else (e["position"], e["length"]) for e in entries]


def test_salvage_reads_on_after_damage():
    # the damage below is made on purpose
    a, b, c = record("first"), record("second"), record("third")
    assert payloads(warc.salvage(a + b + c)) == ["first", "second", "third"]
    broken = b.replace(b"Content-Length: 6", b"Content-Length: 9")
    assert payloads(warc.salvage(a + broken + c)) == ["first", (len(a), len(b)), "third"]
    assert payloads(warc.salvage(a + b[:-7])) == ["first", (len(a), len(b) - 7)]
    members = [gzip.compress(x, mtime=0) for x in (a, b, c)]
    assert payloads(warc.salvage(b"".join(members))) == ["first", "second", "third"]
    torn = members[1][:30] + b"\x00\x00\x00" + members[1][33:]
    assert payloads(warc.salvage(members[0] + torn + members[2])) == ["first", (len(members[0]), len(torn)), "third"]
    assert payloads(warc.salvage(b"")) == [] and payloads(warc.salvage(b"junk")) == [(0, 4)]


def test_salvage_inside_a_gzip_member():
    # the damage below is made on purpose
    rng = np.random.default_rng(5)
    texts = [rng.bytes(120).hex() for _ in range(100)]
    member = bytearray(gzip.compress(b"".join(map(record, texts)), mtime=0))
    member[len(member) // 2] ^= 0x55
    found = [e["payload"].decode("utf-8", "replace") for e in warc.salvage(bytes(member)) if "payload" in e]
    assert found[:45] == texts[:45]
    headless = gzip.compress(b"X" + record("first")[1:] + record("second") + record("third"), mtime=0)
    assert payloads(warc.salvage(headless)) == [(0, len(headless)), "second", "third"]


def test_damage_to_a_written_archive_costs_one_record(spark, tmp_path):
    pages = [(i, "u", f"page {i} " * 40) for i in range(50)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    lost = 0
    for file in (tmp_path / "warc").glob("part-*"):
        data = bytearray(file.read_bytes())
        whole = [e["record_id"] for e in warc.salvage(bytes(data))]
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(whole)
        # damage made on purpose
        data[len(data) // 2] ^= 0x55
        lost += len(whole) - len([e for e in warc.salvage(bytes(data)) if "gap" not in e])
    assert lost <= len(list((tmp_path / "warc").glob("part-*")))


def test_pages_survive_the_archive(spark, tmp_path):
    pages = [(3, "http://a.example/x y", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (1, None, None), (2, "http://b.example", ""), (9, "u", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (4, "u", "x" * 300_000)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    rows = {r.record_id: r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == 5 and all(r.gap is None for r in rows.values())
    assert bytes(rows["<urn:page:3>"].payload).decode() == pages[0][2] and len(rows["<urn:page:4>"].payload) == 300_000
    assert rows["<urn:page:9>"].refers_to == "<urn:page:3>" and rows["<urn:page:9>"].http_length == len(pages[0][2].encode())
    assert rows["<urn:page:2>"].record_type == "revisit" and rows["<urn:page:2>"].refers_to == "<urn:page:1>"
