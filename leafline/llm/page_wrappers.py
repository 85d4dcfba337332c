"""Extract the main text of web pages with wrappers inferred per site.

A wrapper is a union-free expression over a site's pages: a tree of elements
and text slots in which some parts are optional and some repeat.  It starts as
one page and is aligned with further pages of the same host; differing texts
become slots, parts that only some pages have become optional, and runs of
like elements become one repeated part.  The wrapper tells where a site keeps
its articles; each page's text is then read from those places.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, saved, small_text_batches, text_or_empty
from leafline.llm.url_filter import host_of

# Groups of a host's pages whose wrappers are aligned side by side.
GROUPS = 64
# Wrappers of up to so many characters in all are sent to every executor; more are joined by host.
BROADCAST_CHARS = 8_000_000
# Labels of a path; of what lies deeper, only the marks of articles and asides are kept.
_DEPTH = 40

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*(?:>|$)|<[a-zA-Z][^>]*(?:>|$)|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLOCKS = frozenset(
    "address article aside button blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split())
# A piece of a name with three digits or more numbers one page or element; all such pieces count as equal.
_NUMBERED = re.compile(r"(?<![^\s_-])(?:[^\s\d_-]*\d){3,}[^\s_-]*")
# An element with more parts than this has like parts joined wherever they stand, so that long articles stay quick to align.
_WIDE = 100
# Elements that part a page, rather than a text.
_DIVISIONS = frozenset(("", "html", "body", "div", "section", "td"))
# Elements that end an open paragraph, list item or cell when they start.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Elements, and words of class, id and role names, that hold no article text.
_ASIDE = frozenset("head title nav header footer aside form button select dialog menu".split())
_ASIDE_WORD = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|nav\w*|newsletter|notices?|popup|"
    r"promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


@dataclass
class Part:
    """An element (with its label) or a text slot (label ``#``) of a wrapper."""

    label: str
    parts: list[Part] = field(default_factory=list)
    text: str | None = None  # a digest of a slot's text while all pages agree on it
    pages: int = 1  # how many pages have the part
    optional: bool = False
    repeated: bool = False


def read_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(path of labels, text) of every text block of a page, in order.

    A label is an element's name with its class, id and role words.  A path ends
    at an aside; below 40 labels, it only names an article and an aside.  Character
    references are decoded and white space becomes single spaces.  Anything cut
    off at the end of the page counts as far as it came.
    """
    path: list[tuple[str, tuple[str, ...]]] = []  # open elements, each with the labels down to it
    opened: Counter[str] = Counter()
    pieces: list[str] = []

    def leave() -> str:
        name = path.pop()[0]
        opened[name] -= 1
        return name

    def block() -> tuple[tuple[str, ...], str] | None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        return (path[-1][1] if path else (), text) if text else None

    for match in _TOKEN.finditer(page):
        raw, closing, name = match.group(1), match.group(2), match.group(3)
        if name is None:
            token = match.group()
            if raw is None and (token[0] != "<" or token == "<"):
                pieces.append(html.unescape(token) if "&" in token else token)
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
            continue
        if name not in _BLOCKS:
            continue  # inline markup neither parts words nor moves the place
        if (done := block()) is not None:
            yield done
        if closing:
            if opened[name]:
                while leave() != name:
                    pass
            continue
        if name == "hr":
            continue
        ends = _ENDS.get(name, ())
        if path and (path[-1][0] in ends or path[-1][0] == "p" and name in _BLOCKS):
            leave()
        names = " ".join(" ".join(map("".join, _NAMES.findall(match.group(4)))).split()) if match.group(4) else ""
        path.append((name, _below(path[-1][1] if path else (), _label(name, _NUMBERED.sub("0", names)))))
        opened[name] += 1
    if (done := block()) is not None:
        yield done


@lru_cache(maxsize=100_000)
def _label(name: str, names: str) -> str:
    """An element's name with the words that tell where on a site it stands.

    A page has one body, and every marked article counts, so their further words
    tell nothing; on many sites they list the tags and categories of one page.
    """
    label = f"{name} {names}".strip()
    if name in ("html", "body"):
        return name
    if is_article(label) and not is_aside(label):
        return " ".join([name, *sorted({"article", "main"}.intersection(names.split()))])
    return label


def _below(path: tuple[str, ...], label: str) -> tuple[str, ...]:
    """The path of an element with this label inside ``path``."""
    if path and is_aside(path[-1]):
        return path
    if len(path) < _DEPTH or is_aside(label) or len(path) == _DEPTH and is_article(label):
        return (*path, label)
    return path


def page_tree(page: str) -> Part:
    """One page as a wrapper without choices, its runs of like elements already folded."""
    root = Part("")
    last: list[Part] = [root]
    for path, text in read_blocks(page):
        depth = 0
        while depth < len(path) and depth + 1 < len(last) and last[depth + 1].label == path[depth]:
            depth += 1
        del last[depth + 1:]
        for label in path[depth:]:
            last[-1].parts.append(Part(label))
            last.append(last[-1].parts[-1])
        last[-1].parts.append(Part("#", text=_digest(text)))
    root.pages = min(1, len(root.parts))
    return _folded(root)


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def _folded(part: Part) -> Part:
    """Turn neighbours with one label into one repeated part."""
    out: list[Part] = []
    for child in map(_folded, part.parts):
        if out and out[-1].label == child.label:
            out[-1] = align(out[-1], child, one_page=True)
            out[-1].repeated = True
        else:
            out.append(child)
    part.parts = _narrowed(out)
    return part


def _narrowed(parts: list[Part]) -> list[Part]:
    """Join all parts with one label if there are too many parts to align in order."""
    if len(parts) <= _WIDE:
        return parts
    joined: dict[str, Part] = {}
    for part in parts:
        if part.label in joined:
            part = align(joined[part.label], part, one_page=True)
            part.repeated = True
        joined[part.label] = part
    return list(joined.values())


def align(a: Part, b: Part, one_page: bool = False) -> Part:
    """The wrapper of all that ``a`` and ``b`` describe; both have one label.

    Texts of ``one_page`` follow each other, so that a menu's entries are one text
    that other pages may have as well.
    """
    if one_page:
        text = _digest(a.text + b.text) if a.text and b.text else None
    else:
        text = a.text if a.text == b.text else None
    out = Part(a.label, text=text, pages=1 if one_page else a.pages + b.pages,
               optional=a.optional or b.optional, repeated=a.repeated or b.repeated)
    x, y = a.parts, b.parts
    if [p.label for p in x] == [p.label for p in y]:
        out.parts = [align(p, q, one_page) for p, q in zip(x, y)]
        return out
    # Longest common run of labels, from the end, so that the walk below goes forward.
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if x[i].label == y[j].label else max(best[i + 1][j], best[i][j + 1])
    i = j = 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i].label == y[j].label:
            out.parts.append(align(x[i], y[j], one_page))
            i, j = i + 1, j + 1
            continue
        if j == len(y) or i < len(x) and best[i + 1][j] >= best[i][j + 1]:
            missing, i = x[i], i + 1
        else:
            missing, j = y[j], j + 1
        missing.optional = True
        out.parts.append(missing)
    out.parts = _narrowed(out.parts)
    return out


def infer_wrapper(pages: Iterable[str]) -> Part:
    """Align all pages, one after another, into one wrapper."""
    wrapper = None
    for page in pages:
        tree = page_tree(page)
        wrapper = tree if wrapper is None else align(wrapper, tree)
    return wrapper or Part("")


def write_wrapper(part: Part) -> str:
    """A wrapper as text, for ``read_wrapper``."""
    def listed(p: Part) -> list:
        return [p.label, p.text, p.pages, int(p.optional), int(p.repeated), [listed(q) for q in p.parts]]

    return json.dumps(listed(part), separators=(",", ":"))


def read_wrapper(text: str) -> Part:
    """The wrapper that ``write_wrapper`` wrote."""
    def part(values: list) -> Part:
        label, digest, pages, optional, repeated, parts = values
        return Part(label, [part(p) for p in parts], digest, pages, bool(optional), bool(repeated))

    return part(json.loads(text))


@lru_cache(maxsize=100_000)
def is_aside(label: str) -> bool:
    """Whether an element holds menus, notices, adverts, comments or the like."""
    name, _, names = label.partition(" ")
    return name in _ASIDE or bool(names and _ASIDE_WORD.search(names))


def is_article(label: str) -> bool:
    """Whether an element is marked as an article or as the main part of its page."""
    name, _, names = label.partition(" ")
    return name in ("article", "main") or not {"article", "main"}.isdisjoint(names.split())


def article_places(wrapper: Part) -> list[tuple[str, ...]]:
    """The paths of all elements marked as articles, then that of the division for pages without them.

    The division is the smallest that holds all text that changes from page to
    page.  Text that stands unchanged on more than half of the pages belongs to
    the site; the text of a single page counts as changing.
    """
    marked: dict[tuple[str, ...], None] = {}
    changing: list[tuple[str, ...]] = []

    def visit(part: Part, path: tuple[str, ...], article: tuple[str, ...] | None) -> None:
        for p in part.parts:
            if p.label != "#":
                if not is_aside(p.label):
                    below = (*path, p.label)
                    visit(p, below, below if article is None and is_article(p.label) else article)
            elif article is not None:
                marked[article] = None
            elif p.text is None or 2 * p.pages <= max(2, wrapper.pages):
                changing.append(path)

    visit(wrapper, (), None)
    division = commonprefix(changing) or ()
    while division and division[-1].partition(" ")[0] not in _DIVISIONS:
        division = division[:-1]
    return [*marked, division]


def article_text(page: str, places: list[tuple[str, ...]] | None) -> str:
    """The text blocks under ``places``, joined by spaces, without asides.

    The last place counts only on a page that has none of the others.  A page
    that has no text there either is its own wrapper.
    """
    blocks = [(path, text) for path, text in read_blocks(page) if not any(map(is_aside, path))]
    if not blocks:
        return ""
    for group in (places[:-1], places[-1:]) if places else ():
        if found := [text for path, text in blocks if any(path[:len(p)] == p for p in group)]:
            return " ".join(found)
    return article_text(page, article_places(page_tree(page)))


def _aligned(wrappers: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """One wrapper for all rows with equal ``by``, aligned one after another in the given order."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, whole = None, None
        for batch in batches:
            done = []
            for *names, text in zip(*(batch[c] for c in by), batch["wrapper"]):
                if names != group:
                    if whole is not None:
                        done.append((*group, write_wrapper(whole)))
                    group, whole = names, read_wrapper(text)
                else:
                    whole = align(whole, read_wrapper(text))
            yield pd.DataFrame(done, columns=[*by, "wrapper"])
        if whole is not None:
            yield pd.DataFrame([(*group, write_wrapper(whole))], columns=[*by, "wrapper"])

    rows = wrappers.repartition(*by).sortWithinPartitions(*by, *order)
    return rows.select(*by, "wrapper").mapInPandas(merge, rows.select(*by, "wrapper").schema)


def site_wrappers(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """(host, places) from all pages of each host.

    Groups of a host's pages, drawn by a hash, are aligned side by side, and then
    their wrappers; only wrappers move between executors, not pages.
    """
    @F.pandas_udf("string")
    def tree(texts: pd.Series) -> pd.Series:
        return pd.Series([write_wrapper(page_tree(t)) for t in texts], dtype=object)

    @F.pandas_udf("array<string>")
    def places(wrappers: pd.Series) -> pd.Series:
        return pd.Series([["\n".join(p) for p in article_places(read_wrapper(w))] for w in wrappers], dtype=object)

    trees = pages.select("host", F.pmod(F.xxhash64(key, "html"), F.lit(GROUPS)).alias("group"), F.col(key).alias("key"), tree("html").alias("wrapper"))
    groups = _aligned(trees, ["host", "group"], ["key", "wrapper"])
    return _aligned(groups, ["host"], ["group"]).select("host", places("wrapper").alias("places"))


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", out: str = "article") -> DataFrame:
    """Add ``out``, the main text of each whole page; empty for null, empty and text-free pages.

    Pages without a host share one wrapper.  A column already named ``out`` is replaced.
    """
    small_text_batches(pages.sparkSession)
    keyed = pages.withColumn("_host", host_of(text_or_empty(url)))
    places = saved(site_wrappers(keyed.select(key, F.col("_host").alias("host"), text_or_empty(page).alias("html")), key)).select(
        F.col("host").alias("_host"), F.col("places").alias("_places"))
    size = places.agg(F.sum(F.length("_host") + F.length(F.array_join("_places", "\n")) + 16)).first()[0] or 0
    if size <= BROADCAST_CHARS:
        places = F.broadcast(places)

    @F.pandas_udf("string")
    def extract(texts: pd.Series, where: pd.Series) -> pd.Series:
        return pd.Series([article_text(t, None if w is None else [tuple(p.split("\n")) if p else () for p in w]) for t, w in zip(texts, where)], dtype=object)

    return keyed.join(places, "_host", "left").withColumn(out, extract(text_or_empty(page), F.col("_places"))).drop("_host", "_places")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(read_corpus(spark, tables_dir, "pages")).select(
        "page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
