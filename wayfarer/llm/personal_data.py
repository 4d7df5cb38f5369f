"""Personal data and credentials in texts, with weak supervision where no pattern is certain.

Emails, IP addresses, payment cards and phone numbers have exact patterns. Keys,
passwords and tokens don't: any longer string of letters and digits may be one. For
these candidates three kinds of labelers vote or abstain: regular expressions on the
string, a gazetteer of words that announce credentials (or harmless ids), and the
signs right before it. Expectation maximisation estimates how reliable each labeler
is from how they agree, without any true label, and the resulting chances train a
naive Bayes classifier on the candidates' own features, which decides.

Everything that touches rows is DataFrame functions. Votes and features take few
values, so all training needs is one small table of counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .contamination import let

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive quantifiers and lookbehinds leave the matches as they are but keep the time linear in the text.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{12,}+"
CREDENTIAL_WORDS = "password|passwd|pwd|passwort|kennwort|mot de passe|contrase|secret|token|api.?key|access.?key|private.?key|auth|bearer|credential"
HARMLESS_WORDS = "isbn|issn|doi|sha1|sha256|md5|checksum|commit|revision|version|uuid|serial|model|part no|https?|www"
BEFORE = 24  # characters before a candidate that labelers see

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _chunked(items: Column) -> Column:
    """``items`` in order as an array of arrays, about as many as each is long.

    What is put together chunk by chunk is copied once per chunk, not once per item.
    """

    def cut(all_items: Column) -> Column:
        n = F.size(all_items)
        length = F.greatest(F.ceil(F.sqrt(n)).cast("int"), F.lit(64))
        return F.when(n <= 64, F.array(all_items)).otherwise(
            F.transform(F.sequence(F.lit(1), n, length), lambda first: F.slice(all_items, first, length))
        )

    return let(items, cut)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern from left to right: array of value, before, start, end.

    ``before`` is the text between the last match and this one.
    """
    none = F.array().cast("array<struct<value:string,before:string,start:int,end:int>>")

    def place(values: Column) -> Column:
        between = F.split(text, pattern, -1)

        def one(so_far: Column, x: Column) -> Column:
            start = so_far["at"] + F.length(x["between"])
            end = start + F.length(x["value"])
            found = F.struct(x["value"].alias("value"), x["between"].alias("before"), start.alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(found)).alias("found"))

        def chunk(so_far: Column, xs: Column) -> Column:
            inner = F.aggregate(xs, F.struct(so_far["at"].alias("at"), none.alias("found")), one)
            return let(inner, lambda i: F.struct(i["at"].alias("at"), F.concat(so_far["found"], i["found"]).alias("found")))

        pairs = F.filter(F.arrays_zip(values.alias("value"), between.alias("between")), lambda x: x["value"].isNotNull())
        empty = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.when(F.size(values) > 0, F.aggregate(_chunked(pairs), empty, chunk, lambda x: x["found"]))

    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place), none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(F.filter(doubled, lambda d: d.isNotNull()), F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda value: let(_digits(value), lambda d: F.length(d).between(16, 19) & _passes_luhn(d)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def _as_spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def certain_spans(text: Column) -> Column:
    """Spans of emails, IP addresses, cards and phone numbers, by kind and then place."""
    parts = []
    for kind, pattern in PATTERNS.items():
        valid = VALID[kind]
        spans = _as_spans(kind, F.filter(matches(text, pattern), lambda m: valid(m["value"])))
        possible = text.contains(NEEDS[kind]) if NEEDS[kind] else F.lit(True)
        if kind != "email":
            possible &= text.rlike("[0-9]")
        parts.append(F.when(possible, spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*parts)


def _vote(yes: Column, no: Column) -> Column:
    """1 for yes, 0 for no, -1 to abstain."""
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _ends(before: Column) -> Column:
    return F.lower(F.right(before, F.lit(BEFORE)))


LABELERS: dict[str, Callable[[Column], Column]] = {
    "key_shape": lambda c: _vote(c["value"].rlike(r"^(?:AKIA|ASIA)[0-9A-Z]{16}$|^(?=.*[0-9].*[0-9].*[0-9])[0-9a-f]{16,}$"), c["value"].rlike("[a-z]{7}|[A-Z][a-z]{4}")),
    "mixture": lambda c: _vote(c["value"].rlike("(?:[0-9]+[A-Za-z]+){3}"), ~c["value"].rlike("[0-9][A-Za-z]+[0-9]")),
    "gazetteer": lambda c: _vote(_ends(c["before"]).rlike(CREDENTIAL_WORDS), _ends(c["before"]).rlike(HARMLESS_WORDS)),
    "context": lambda c: _vote(_ends(c["before"]).rlike(r"[=:]\s*[\"']?$"), _ends(c["before"]).rlike(r"[./#?&]$")),
}
FEATURES: dict[str, Callable[[Column], Column]] = {
    "length": lambda c: F.when(F.length(c["value"]) < 16, 0).when(F.length(c["value"]) < 24, 1).otherwise(2),
    "letters": lambda c: F.when(c["value"].rlike("^[0-9A-Z]+$"), 0).when(c["value"].rlike("^[0-9a-f]+$"), 1).when(c["value"].rlike("[+/_-]"), 2).otherwise(3),
    "digits": lambda c: F.least(F.floor(6 * F.length(_digits(c["value"])) / F.length(c["value"])).cast("int"), F.lit(4)),
    "before": lambda c: F.when(_ends(c["before"]).rlike(r"[=:]\s*[\"']?$"), 0).when(_ends(c["before"]).rlike(r"(?:^|\s)$"), 1).otherwise(2),
    "announced": lambda c: F.when(_ends(c["before"]).rlike(CREDENTIAL_WORDS), 1).otherwise(0),
}


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes: log odds without features, and what each feature's value adds."""

    bias: float
    weights: dict[str, dict[int, float]]

    def accepts(self, candidate: Column) -> Column:
        total = F.lit(self.bias)
        for name, by_value in self.weights.items():
            added = F.lit(0.0)
            value = FEATURES[name](candidate)
            for key, weight in by_value.items():
                added = F.when(value == key, weight).otherwise(added)
            total = total + added
        return total > 0


def estimate_chances(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance that candidates with given votes are credentials, by expectation maximisation.

    Labelers are taken as independent given the truth; each has a rate of every
    vote for credentials and for the rest. Starts from the majority of votes.
    """
    chance = {v: (v.count(1) + 0.5) / (v.count(1) + v.count(0) + 1) for v in votes}
    width = len(next(iter(votes), ()))
    for _ in range(rounds):
        weight = [sum(n * (chance[v] if truth else 1 - chance[v]) for v, n in votes.items()) for truth in (0, 1)]
        rates = [
            [{vote: (1 + sum(n * (chance[v] if truth else 1 - chance[v]) for v, n in votes.items() if v[i] == vote) + (4 if vote == truth else 0)) / (weight[truth] + 7) for vote in (-1, 0, 1)} for i in range(width)]
            for truth in (0, 1)
        ]
        prior = log((weight[1] + 1) / (weight[0] + 1))
        chance = {v: 1 / (1 + exp(-max(-60.0, min(60.0, prior + sum(log(rates[1][i][x] / rates[0][i][x]) for i, x in enumerate(v)))))) for v in votes}
    return chance


def fit_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Trains on all candidates in ``docs``; without any the classifier accepts none."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    candidates = docs.select(text.alias("text")).where(F.col("text").rlike("[0-9]")).select(F.explode(matches(F.col("text"), CANDIDATE)).alias("c"))
    columns = [f(F.col("c")).alias(name) for name, f in (LABELERS | FEATURES).items()]
    # at most a few thousand combinations, whatever the size of the table
    rows = candidates.select(*columns).groupBy(*LABELERS, *FEATURES).count().collect()
    votes: dict[tuple[int, ...], int] = {}
    for r in rows:
        key = tuple(r[name] for name in LABELERS)
        votes[key] = votes.get(key, 0) + r["count"]
    chance = estimate_chances(votes)
    totals = [1.0, 1.0]
    sums: dict[str, dict[int, list[float]]] = {name: {} for name in FEATURES}
    for r in rows:
        p = chance[tuple(r[name] for name in LABELERS)]
        for truth, share in ((0, 1 - p), (1, p)):
            totals[truth] += r["count"] * share
            for name in FEATURES:
                sums[name].setdefault(r[name], [1.0, 1.0])[truth] += r["count"] * share
    weights = {name: {v: log(s[1] / totals[1]) - log(s[0] / totals[0]) for v, s in by_value.items()} for name, by_value in sums.items()}
    return SpanClassifier(log(totals[1] / totals[0]) if rows else -1.0, weights)


def with_personal_spans(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with ``spans_col``: kind, start and end (exclusive) in characters, by kind and then place.

    Kinds are email, ip, card, phone and secret; a secret never overlaps another
    span. A null text counts as empty and has none.
    """

    def spans(text: Column) -> Column:
        def all_kinds(certain: Column) -> Column:
            secrets = F.filter(
                matches(text, CANDIDATE),
                lambda c: classifier.accepts(c) & ~F.exists(certain, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])),
            )
            return F.concat(certain, _as_spans("secret", secrets))

        return let(certain_spans(text), lambda certain: F.when(text.rlike("[0-9]"), all_kinds(certain)).otherwise(certain))

    return docs.withColumn(spans_col, let(F.coalesce(F.col(text_col).cast("string"), F.lit("")), spans))


def redact(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in brackets, as in ``[EMAIL]``."""

    def replace(text: Column, spans: Column) -> Column:
        def chunk(so_far: Column, some: Column) -> Column:
            # the stretch of text up to the chunk's last end, so that no span is looked for from the text's beginning
            stretch = F.substring(text, so_far["at"] + 1, F.array_max(F.transform(some, lambda s: s["end"])) - so_far["at"])

            def within(piece: Column) -> Column:
                def one(inner: Column, s: Column) -> Column:
                    # of overlapping spans only the first leaves its kind
                    kept = F.substring(piece, inner["at"] - so_far["at"] + 1, s["start"] - inner["at"])
                    done = F.when(s["start"] >= inner["at"], F.concat(inner["done"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(inner["done"])
                    return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), done.alias("done"))

                return F.aggregate(some, F.struct(so_far["at"].alias("at"), F.lit("").alias("done")), one)

            return let(let(stretch, within), lambda i: F.struct(i["at"].alias("at"), F.concat(so_far["done"], F.array(i["done"])).alias("done")))

        by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
        rest = lambda x: F.concat(F.array_join(x["done"], ""), F.substring(text, x["at"] + 1, F.length(text)))
        return F.aggregate(_chunked(by_place), start, chunk, rest)

    found = "personal_spans_of_this_text"
    text = F.col(text_col).cast("string")
    return with_personal_spans(docs, classifier, text_col, found).withColumn(text_col, F.when(F.size(found) > 0, replace(text, F.col(found))).otherwise(text)).drop(found)
