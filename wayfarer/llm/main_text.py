"""The main text of web pages, by wrappers learned for each host.

A host's pages come from few templates. Its wrapper is a regular expression without
alternatives over tags and text slots, nested as elements are. Pages are aligned with
it one after another, child by child: a child that one side lacks becomes optional, a
child that comes back after others closes a repeated group, and texts that differ
become slots. Wrappers are aligned with each other in the same way, so every task
folds its own pages and only small wrappers are shuffled.

The wrapper shows where a host keeps its articles: in an element that says so or else
in the one that holds most of the text that changes from page to page. Elements that
are named for something else (menus, adverts, comments and so on) are left out.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

DEPTH = 48  # elements nested deeper count as part of the one at this depth
FOLDED_PARTS = 256  # groups that a host's wrappers are folded in before the last one

# Elements whose text is never shown or never part of an article
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas textarea select button datalist dialog".split())
FURNITURE = frozenset("nav footer aside form menu".split())
# Words in class, id or role that name something other than the article
FURNITURE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
    disqus footer gdpr hidden login masthead menu menus modal nav navbar navigation newsletter notice notices overlay pagination pager
    paywall popup privacy promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip social
    sponsor sponsored subscribe subscription toolbar widget widgets""".split()
)
CONTAINERS = frozenset("html body div section center table tbody tr td".split())  # elements that can hold a whole article
IN_HEAD = frozenset("title base link meta".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text: they don't part it and are no part of the wrapper
INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub
    sup time tt u var wbr""".split()
)
# What an opening tag ends: elements whose closing tag may be left out, and how far up they are looked for
ENDS = {
    **dict.fromkeys("li".split(), ("li", "ul ol menu")),
    **dict.fromkeys("dt dd".split(), ("dt dd", "dl")),
    **dict.fromkeys("tr".split(), ("tr td th", "table")),
    **dict.fromkeys("td th".split(), ("td th", "tr table")),
    **dict.fromkeys("thead tbody tfoot".split(), ("thead tbody tfoot tr td th", "table")),
    **dict.fromkeys("option optgroup".split(), ("option", "select")),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(limit.split())) for tag, (ended, limit) in ENDS.items()}
ENDS_PARAGRAPH = frozenset(
    """address article aside blockquote center details dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main
    menu nav ol p pre section summary table ul""".split()
)

TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<raw>script|style|textarea|noscript|iframe|template)(?=[\s/>])[^>]*+>(?:.*?</(?P=raw)(?=[\s/>])[^>]*+>|.*)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BESIDES = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+")  # says what an element has beside it, not what it is
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

Path = tuple[str, ...]


def _signature(tag: str, attributes: str) -> str:
    """What an element is called in wrappers: its tag and the words that name it, without numbers."""
    if "=" not in attributes:
        return tag
    words = []
    for name, *values in NAMES.findall(attributes):
        value = "".join(values)
        words += [w.lower() for w in WORD.findall(BESIDES.sub("", value))] if name.lower() != "itemprop" else [value.lower()]
    return " ".join([tag, *dict.fromkeys(words)])


def blocks(html: str) -> Iterator[tuple[Path, str]]:
    """Every block of text in page order with the elements around it, outermost first.

    Character references are decoded and white space is single. Tags that were
    never closed, closed twice or closed in the wrong order are tolerated.
    """
    stack: list[tuple[str, Path]] = [("", ())]
    opened: Counter[str] = Counter()
    text: list[str] = []
    at = 0

    def pop() -> None:
        opened[stack.pop()[0]] -= 1

    def flush() -> Iterator[tuple[Path, str]]:
        # an incomplete reference before a tag must not run into the text after it
        line = " ".join("".join(map(unescape, text)).split())
        text.clear()
        if line:
            yield stack[-1][1], line

    end = html.rfind(">") + 1  # what follows may begin a tag that was cut off
    for token in TOKEN.finditer(html, 0, end):
        text.append(html[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        yield from flush()
        if token["close"]:
            if opened[tag] > 0:
                while stack[-1][0] != tag:
                    pop()
                pop()
            continue
        if tag in VOID:
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            pop()
        if tag in ENDS_PARAGRAPH and opened["p"] > 0 and stack[-1][0] == "p":
            pop()
        if tag in ENDS:
            ended, limit = ENDS[tag]
            while len(stack) > 1 and any(opened[e] > 0 for e in ended) and stack[-1][0] not in limit and stack[-1][0] in ended | {"p"}:
                pop()
        above = stack[-1][1]
        stack.append((tag, (*above, _signature(tag, token["attributes"])) if len(above) < DEPTH else above))
        opened[tag] += 1
    rest = html[at:]
    cut = re.search(r"<[a-zA-Z/!?]", rest)
    text.append(rest[: cut.start()] if cut else rest)
    yield from flush()


class Wrapper:
    """An element of a wrapper: the order of its children, their groups, and its own text.

    ``text`` is the digest of a text that all pages share, None for a slot, empty
    if there is none; ``size`` counts its characters over all pages.
    """

    __slots__ = ("children", "names", "optional", "repeated", "size", "text")

    def __init__(self) -> None:
        self.names: list[str] = []
        self.children: dict[str, Wrapper] = {}
        self.optional: set[str] = set()
        self.repeated: set[str] = set()
        self.text: str | None = ""
        self.size = 0

    def _step(self, name: str, at: int, child: Wrapper) -> int:
        """Aligns the next child with the ones after place ``at``; its place."""
        if name not in self.children:
            self.names.insert(at + 1, name)
            self.children[name] = child
            return at + 1
        place = self.names.index(name)
        if place <= at:
            self.repeated.update(self.names[place : at + 1])
        return place

    def _add_text(self, text: str | None, size: int) -> None:
        self.text = text if self.text in ("", text) else None
        self.size += size

    def align(self, other: Wrapper) -> None:
        """Takes in another wrapper of this element, which must not be used afterwards."""
        if other.text != "":
            self._add_text(other.text, other.size)
        self.optional |= other.optional | (self.children.keys() ^ other.children.keys())
        self.repeated |= other.repeated
        at = -1
        for name in other.names:
            child = other.children[name]
            at = self._step(name, at, child)
            if self.children[name] is not child:
                self.children[name].align(child)

    @classmethod
    def of_page(cls, html: str) -> Wrapper:
        """The wrapper of a single page, its repeated groups folded."""
        root, last = cls(), None
        trail: list[tuple[Wrapper, int]] = []  # the elements around the last block, and their last child's place
        for path, text in blocks(html):
            same = 0
            if last is not None:
                while same < min(len(path), len(last)) and path[same] == last[same]:
                    same += 1
                if path == last and path:
                    trail[-2][0].repeated.add(path[-1])
            trail = trail[: same + 1] or [(root, -1)]
            for name in path[same:]:
                element, at = trail[-1]
                trail[-1] = (element, element._step(name, at, cls()))
                trail.append((element.children[name], -1))
            trail[-1][0]._add_text(blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest(), len(text))
            last = path
        return root

    def pack(self) -> list:
        return [self.text, self.size, sorted(self.optional), sorted(self.repeated), [[name, self.children[name].pack()] for name in self.names]]

    @classmethod
    def unpack(cls, packed: list) -> Wrapper:
        out = cls()
        out.text, out.size, optional, repeated, children = packed
        out.optional, out.repeated = set(optional), set(repeated)
        out.names = [name for name, _ in children]
        out.children = {name: cls.unpack(child) for name, child in children}
        return out

    def elements(self, path: Path = ()) -> Iterator[tuple[Path, Wrapper]]:
        yield path, self
        for name in self.names:
            yield from self.children[name].elements((*path, name))


@lru_cache(maxsize=1 << 16)
def is_furniture(name: str) -> bool:
    """Whether an element is named for something other than the article."""
    tag, *words = name.split(" ")
    if tag in ("html", "body"):
        return False
    return tag in HIDDEN or tag in FURNITURE or not FURNITURE_WORDS.isdisjoint(words)


@lru_cache(maxsize=1 << 16)
def _is_named(name: str, kind: str) -> bool:
    tag, *words = name.split(" ")
    return tag == kind or f"{kind}body" in words or (kind == "main" and "main" in words)


def _inside(path: Path, region: Path | str) -> int | None:
    """How many elements of ``path`` lead to the region, or None outside of it.

    A region is a path, or ``article`` or ``main`` for elements named so.
    """
    if isinstance(region, str):
        return next((i + 1 for i, name in enumerate(path) if _is_named(name, region)), None)
    return len(region) if path[: len(region)] == region else None


def find_region(wrapper: Wrapper) -> tuple[Path | str, frozenset[Path]]:
    """Where a host keeps its articles, and the elements there with a text that all its pages share.

    Elements named article or main are taken at their word, with all they hold.
    """
    slots = {path: element.size for path, element in wrapper.elements() if element.text is None and not any(map(is_furniture, path))}
    if not slots:
        # a single page, or copies of one
        slots = {path: element.size for path, element in wrapper.elements() if element.size and not any(map(is_furniture, path))}
    for name in ("article", "main"):
        if any(_inside(path, name) for path in slots):
            return name, frozenset()
    below: Counter[Path] = Counter()
    for path, size in slots.items():
        for depth in range(len(path) + 1):
            below[path[:depth]] += size
    region: Path = ()
    while True:
        inner = [path for path in below if len(path) == len(region) + 1 and path[:-1] == region and path[-1].split(" ")[0] in CONTAINERS]
        largest = max(inner, key=below.__getitem__, default=None)
        if largest is None or 2 * below[largest] <= below[region]:
            break
        region = largest
    shared = {path for path, element in wrapper.elements(()) if element.text and path not in slots and path[: len(region)] == region}
    return region, frozenset(shared)


def extract(html: str, region: Path | str, shared: frozenset[Path] = frozenset()) -> str | None:
    """The text of a page's region without furniture, or None if the page has no such region."""
    found, seen = [], False
    for path, text in blocks(html):
        within = _inside(path, region)
        if within is None or any(map(is_furniture, path[:within])):
            continue
        seen = True
        if path not in shared and not any(map(is_furniture, path[within:])):
            found.append(text)
    return " ".join(found) if seen else None


def _fold(packed: list[str]) -> Wrapper:
    wrapper = Wrapper.unpack(json.loads(packed[0]))
    for other in packed[1:]:
        wrapper.align(Wrapper.unpack(json.loads(other)))
    return wrapper


def host(url_col: str) -> Column:
    """A page's host in small letters; empty if the address has none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), HOST, 1)), F.lit(""))


def learn_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host: ``host`` and its ``wrapper``."""

    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_host: dict[str, Wrapper] = {}
            for name, html in zip(batch["host"], batch["html"], strict=True):
                page = Wrapper.of_page(html)
                if name in by_host:
                    by_host[name].align(page)
                else:
                    by_host[name] = page
            yield pd.DataFrame({"host": by_host.keys(), "wrapper": [json.dumps(w.pack()) for w in by_host.values()]})

    def fold(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"][:1], "wrapper": [json.dumps(_fold(group["wrapper"].tolist()).pack())]})

    schema = "host string, wrapper string"
    texts = pages.where(F.col(html_col).isNotNull()).select(host(url_col).alias("host"), F.col(html_col).cast("string").alias("html"))
    parts = texts.mapInPandas(of_pages, schema).withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(FOLDED_PARTS)))
    return parts.groupBy("host", "part").applyInPandas(fold, schema).groupBy("host").applyInPandas(fold, schema)


@lru_cache(maxsize=1024)
def _region_of(wrapper: str) -> tuple[Path | str, frozenset[Path]]:
    return find_region(Wrapper.unpack(json.loads(wrapper)))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the article of every page in ``text_col``, in page order with single spaces.

    Pages are read to their end, however long. Pages without a host count as one
    host's. A page that lacks the part where its host keeps articles is judged by
    itself. Null and empty pages have an empty text. A column of that name is replaced.
    """
    wrappers = cut_lineage(pages.sparkSession, learn_wrappers(pages, url_col, html_col), "page-wrappers")

    @F.pandas_udf("string")
    def main_text(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        texts = []
        for page, of_host in zip(html, wrapper, strict=True):
            text = extract(page, *_region_of(of_host)) if page else ""
            if text is None:
                text = extract(page, *find_region(Wrapper.of_page(page)))
            texts.append(text or "")
        return pd.Series(texts, dtype=object)

    key = "host_of_this_page"
    joined = pages.drop(text_col).withColumn(key, host(url_col)).join(wrappers.withColumnsRenamed({"host": key, "wrapper": f"{key}_wrapper"}), key, "left")
    return joined.withColumn(text_col, main_text(F.col(html_col).cast("string"), F.col(f"{key}_wrapper"))).drop(key, f"{key}_wrapper")
