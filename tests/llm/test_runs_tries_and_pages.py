"""Periodic runs and conversation tries against brute force, and article texts of made-up pages."""

import hashlib
import random

import numpy as np
import pytest

from wayfarer.llm import main_text, periodic_runs, prefix_trie, queries


def all_runs(words, least_words, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(3000):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.6 and words:
            a, p = rng.randrange(len(words)), rng.randint(1, 5)
            words = [w if i < a else words[min(a + (i - a) % p, len(words) - 1)] for i, w in enumerate(words)]
        least = rng.choice([(6, 4), (4, 2), (6, 3), (2, 2), (9, 4)])
        assert periodic_runs.find_runs(np.array(words, np.int64), *least) == all_runs(words, *least), (words, least)


def test_very_long_repetition():
    assert periodic_runs.find_runs(np.arange(300_000) % 7) == [(0, 300_000, 7)]


def test_collapsed_texts_and_report(spark):
    texts = [(1, "x  go on go on\ngo on go on end"), (2, None), (3, " \t"), (4, "a b a b " * 3), (None, "la " * 7), (1, "no repeats here")]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, runs string")
    rows = periodic_runs.with_periodic_runs(df).collect()
    assert [[tuple(r) for r in row.runs] for row in rows] == [[(1, 8, 2)], [], [], [(0, 6, 1)], [(0, 7, 1)], []]
    assert [row.collapsed for row in rows] == ["x go on end", "", "", "a b", "la", "no repeats here"]
    report = queries.periodic_run_report(df).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[0]) == (1, 1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x go on end"))
    assert tuple(report[1]) == (2, 0, None, None, None, None, sha(""), sha(""))
    # of two runs the one with more periods counts, of equal ones the first
    two = spark.createDataFrame([(1, "a a a a a a b c d c d c d c d c d c d c d e e e e e e e"), (2, "a a a a a a b b b b b b")], "doc_id long, text string")
    assert [(r.n_runs, r.start, r.length, r.period) for r in queries.periodic_run_report(two).collect()] == [(3, 7, 14, 2), (2, 0, 6, 1)]
    assert periodic_runs.with_periodic_runs(df.limit(0)).count() == 0


def all_nodes(conversations):
    members, children, leaves, saved = {}, {}, {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for node in sorted(members, key=len, reverse=True):
        below = children.setdefault(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        if node:
            children.setdefault(node[:-1], []).append(node)
    ends = {node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)) for node in members}
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1_000_000, 150])
def test_trie_equals_brute_force(spark, shard_turns):
    # chat turns made up for the test: a third are the same short chat, some share very many turns
    rng = random.Random(3)
    deep = [("user", f"t{i % 3}") for i in range(100)]
    conversations = {}
    for c in range(400):
        x = rng.random()
        if x < 0.33:
            conversations[c] = [("user", "hello"), ("assistant", "hi")]
        elif x < 0.4:
            conversations[c] = deep[: rng.choice([31, 32, 33, 64, 65, 100])]
        else:
            conversations[c] = [(rng.choice(("user", "")), rng.choice(["x", "", "zé"])) for _ in range(rng.randint(0, 6))]
    rows = [(c, i or None, role or None, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs nowhere", 5))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7]], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids, shard_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == all_nodes(conversations)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0


# pages below are made up

PLAIN = """<html><head><title>t</title><body><div class="q7"><a href=/>Home</a> <a href=/n>News</a></div><div class="x"><div class="z"><h1>{0}</h1>
<p>First&nbsp;of {0} &amp; <b>b</b>old<p>Second {0} {1}<div>All rights reserved</div></div></div><div class="ft">Call us</div></body></html>"""
NAMED = """<body class="has-sidebar"><header>Site</header><nav><li>Menu<li>More</nav><main><article id="post-{0}"><h1>Title {0}</h1><script>var x = "<p>no</p>";</script>
<p>Text {0}<br>goes on<!-- <p>not this --></p><ul><li>one<li>two</ul><form>Mail: <input></form><section class="comments"><article>Nice!</article></section></article>
<aside>Aside</aside></main><div class="cookie-notice">We use cookies</div><footer>&copy;</footer>"""


def test_article_texts(spark):
    pages = [(i, f"http://Plain.example/{i}", PLAIN.format(f"story{i}", "word " * (9 + i))) for i in range(6)]
    pages += [(10 + i, f"https://named.example:80/{i}?x", NAMED.format(i)) for i in range(3)]
    pages += [(20, "http://named.example/odd", "<div>Only <i>this</i> here</div>"), (21, None, None), (22, "http://named.example/", ""), (23, "x", "plain a < b &am"), (24, "x", "<p>cut <a href='")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, main_text string")
    found = {r.page_id: r.main_text for r in main_text.with_main_text(df).collect()}
    for i in range(6):
        assert found[i] == " ".join(f"story{i} First of story{i} & bold Second story{i} {'word ' * (9 + i)}".split())
    for i in range(3):
        assert found[10 + i] == f"Title {i} Text {i} goes on one two"
    assert [found[i] for i in range(20, 25)] == ["Only this here", "", "", "plain a < b &am", "cut"]
    assert main_text.with_main_text(df.limit(0)).count() == 0


def test_copies_keep_their_text():
    same = main_text.Wrapper.of_page(PLAIN.format("one", "two"))
    same.align(main_text.Wrapper.of_page(PLAIN.format("one", "two")))
    assert "Second one two" in main_text.extract(PLAIN.format("one", "two"), *main_text.find_region(same))


def test_groups_of_a_wrapper():
    wrapper = main_text.Wrapper.of_page("<h2>a</h2><p>b</p><h2>c</h2><p>d</p><hr><pre>e</pre>")
    wrapper.align(main_text.Wrapper.of_page("<h2>a</h2><p>b</p>"))
    assert wrapper.names == ["h2", "p", "pre"] and wrapper.repeated == {"h2", "p"} and wrapper.optional == {"pre"}


@pytest.mark.parametrize("piece", ["<a ", "<p>", "<div>", "<!--", "<script>", "</b>", '<a "', "&", "<li>x", "<ul><li>x"])
def test_broken_pages_take_linear_time(piece):
    html = piece * 50_000 + ">"
    main_text.extract(html, *main_text.find_region(main_text.Wrapper.of_page(html)))
