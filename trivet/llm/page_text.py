"""Main text of web pages.

A page that marks its article (``article`` or ``main``) gives the text inside the mark,
without the menus, notices, forms and reader comments that may stand there too.  Other
pages give all text outside such parts.  Either text then loses what its host repeats: the
token streams of a host's different texts are taken together, their suffixes are compared by
their first 8 tokens, and runs that enough texts have in common are removed as boilerplate.

- In marked articles these are runs that more than half of the host's articles share, 3 at
  least, since hosts also quote and reprint articles.  The suffixes of a host are sorted
  together.  A large host is dealt into parts: what more than half of its articles share, more
  than half share in some part, so that only such runs are then counted in the whole host.
- In other texts these are runs that 3 texts share.  Suffixes meet by a hash of host and first
  tokens, not by host, so that a large host is as spread out as many small ones.

Null and empty pages give an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

RUN = 8
SPREAD = 3  # texts of a host that must share a run before it counts as boilerplate
PART_BYTES = 4 << 20  # pages of a host whose articles are sorted together

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>""", re.DOTALL
)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "head"}
# Words in class, id or role that name parts of a page which aren't its text.
ASIDE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu|sidebar|footer|breadcrumbs?|cookies?|consent|notice|banner|popup|modal|newsletter|subscribe|share|social|related|comments?|contentinfo|complementary)(?![a-z])""",
    re.IGNORECASE,
)
ARTICLE = re.compile(r"""(?:article|main)\Z""", re.IGNORECASE)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LISTS = {"ul", "ol", "menu"}
# An article's tag, after anything but such tags; those in comments and in elements whose content isn't markup don't count.
MARKED = (
    r"(?is)\A(?:[^<]++|<!--.*?(?:-->|\z)|<(script|style|textarea|title|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\b|\z)"
    r"|<(?!(?:article|main)[\s>]))*+<(?:article|main)[\s>]"
)


def page_text(page: str | None, marked: bool) -> str:
    """Text of a page's article, or, if it isn't ``marked``, of everything but menus and the like.

    An article that stands inside a part like those is taken if the page has no other text.
    """
    if not page:
        return ""
    return _text(page, marked, enclosed=False) or (_text(page, marked, enclosed=True) if marked else "")


def _is_aside(name: str, attributes: str, inside: int) -> bool:
    """Whether a tag opens a menu, notice, form or the like."""
    if name in EMPTY or name in ("html", "body") or ARTICLE.match(name):
        return False
    return name in ASIDE or name == "header" and not inside or ASIDE_NAMES.search(attributes) is not None


def _ended(skipped: str, name: str, closing: bool, lists: int) -> bool:
    """Whether a tag ends the skipped paragraph or list item, whose own end tag may be left out."""
    if skipped == "p":
        return name not in INLINE and name not in EMPTY
    return skipped == "li" and lists == 0 and (name == "li" or closing and name in LISTS)


def _text(page: str, marked: bool, enclosed: bool) -> str:
    """Text of one pass; with ``enclosed``, parts to skip are sought only within articles."""
    parts: list[str] = []
    at, inside, skipped, depth, lists = 0, 0, "", 0, 0
    while True:
        tag = TAG.search(page, at)
        if not skipped and (inside or not marked):
            piece = page[at : tag.start() if tag else len(page)]
            parts.append(html.unescape(piece) if "&" in piece else piece)
        if tag is None:
            return " ".join("".join(parts).split())
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closing = bool(tag["close"])
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            continue
        if skipped and _ended(skipped, name, closing, lists):
            skipped = ""
            if closing and name in ("p", "li"):
                continue
        if skipped:
            if name in LISTS:
                lists += -1 if closing else 1
            if name == skipped and name not in ("p", "li"):
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
        elif not closing and (inside or not enclosed) and _is_aside(name, tag["rest"], inside):
            skipped, depth, lists = name, 1, 0
        elif ARTICLE.match(name):
            inside = max(0, inside + (-1 if closing else 1))
        if name not in INLINE:
            parts.append(" ")


def _column(marked: bool):
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: page_text(p, marked), na_action=None)

    return text


def host_of(url: Column) -> Column:
    """Lower-cased host of an address, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))


def _cut(text: str, starts, run: int) -> str:
    """The text without the runs of ``run`` tokens that begin at ``starts``, which ascend."""
    tokens, kept, at = text.split(" "), [], 0
    for start in starts:
        kept += tokens[at:start]
        at = max(at, start + run)
    return " ".join(kept + tokens[at:])


def shared_runs(texts: list[str], run: int, least: int) -> list[np.ndarray]:
    """Where in each text the runs of ``run`` tokens begin that at least ``least`` of the texts have.

    The suffixes of all texts are sorted by their first token, then by twice as many each time.
    Those that too few others equal so far are left out of the next sort.
    """
    numbers: dict[str, int] = defaultdict(count().__next__)
    streams = [[numbers[token] for token in text.split(" ")] for text in texts]
    sizes = np.array([len(s) + 1 for s in streams])
    begins = np.cumsum(sizes) - sizes
    # Equal ranks have equal first tokens; -1 ends a text and marks suffixes left out.
    ranks = np.full(sizes.sum(), -1)
    for begin, stream in zip(begins, streams, strict=True):
        ranks[begin : begin + len(stream)] = stream
    at, length = np.flatnonzero(ranks >= 0), 1
    while True:
        often = np.bincount(ranks[at])[ranks[at]] >= least if len(at) else np.zeros(0, bool)
        ranks[at[~often]] = -1
        at = at[often]
        if length == run:
            break
        step = min(length, run - length)
        at = at[ranks[at + step] >= 0]
        _, sorted_ranks = np.unique(ranks[at] * len(ranks) + ranks[at + step], return_inverse=True)
        ranks = np.full(len(ranks), -1)
        ranks[at] = sorted_ranks
        length += step
    owners = np.searchsorted(begins, at, side="right") - 1
    holders = np.unique(ranks[at] * len(texts) + owners) // len(texts)
    shared = np.bincount(holders, minlength=len(ranks))[ranks[at]] >= least
    at, owners = at[shared], owners[shared]
    return np.split(at - begins[owners], np.searchsorted(owners, np.arange(1, len(texts))))


def _without_notices(text: str, starts, run: int) -> str:
    """The text without the runs at ``starts``, or all of it if it is mostly these: then it is a version of others."""
    rest = _cut(text, starts, run)
    return rest if 2 * len(rest) >= len(text) else text


def _runs(text: str, run: int) -> list[str]:
    tokens = text.split(" ")
    return [" ".join(tokens[i : i + run]) for i in range(len(tokens) - run + 1)]


def _clean_host(articles: pa.Table) -> pa.Table:
    """``row`` and ``text`` of all articles of a host, without its notices."""
    texts = articles["text"].to_pylist()
    different = [t for t in dict.fromkeys(texts) if t]
    if len(different) >= SPREAD:
        places = shared_runs(different, RUN, max(SPREAD, len(different) // 2 + 1))
        clean = {t: _without_notices(t, p, RUN) for t, p in zip(different, places, strict=True) if len(p)}
        texts = [clean.get(t, t) for t in texts]
    return pa.table({"row": articles["row"], "text": pa.array(texts, pa.string())})


@F.pandas_udf(ArrayType(StringType()))
def _common_runs(parts: pd.Series) -> pd.Series:
    """Runs that more than half of a part's texts have."""
    def common(texts) -> list[str]:
        places = shared_runs(list(texts), RUN, len(texts) // 2 + 1)
        return list({_runs(t, RUN)[i] for t, p in zip(texts, places, strict=True) if len(p) for i in p})

    return parts.map(common)


@F.pandas_udf(ArrayType(LongType()))
def _holders(parts: pd.Series, runs: pd.Series) -> pd.Series:
    """How many of a part's texts have each of the runs."""
    def holders(texts, sought) -> list[int]:
        held = Counter(r for t in texts for r in set(sought).intersection(_runs(t, RUN)))
        return [held[r] for r in sought]

    return pd.Series([holders(t, r) for t, r in zip(parts, runs, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def _clean_text(texts: pd.Series, notices: pd.Series) -> pd.Series:
    def clean(text: str, runs) -> str:
        if runs is None:
            return text
        sought = set(runs)
        return _without_notices(text, [i for i, r in enumerate(_runs(text, RUN)) if r in sought], RUN)

    return pd.Series([clean(t, n) for t, n in zip(texts, notices, strict=True)], dtype=object)


def site_notices(articles: DataFrame) -> DataFrame:
    """Runs of tokens that more than half of the different articles of a large host have: ``host, notices``.

    ``articles`` has ``host``, ``parts`` (into how many the host is dealt) and ``text``.
    """
    parts = (
        articles.groupBy("host", F.pmod(F.xxhash64("text"), "parts").alias("part"))
        .agg(F.array_remove(F.collect_set("text"), "").alias("texts")).where("size(texts) > 0")
    )
    likely = parts.select("host", F.explode(_common_runs("texts")).alias("run")).groupBy("host").agg(F.collect_set("run").alias("runs"))
    counted = (
        parts.join(F.broadcast(likely), "host")
        .select("host", F.size("texts").alias("texts"), F.explode(F.arrays_zip("runs", _holders("texts", "runs").alias("holders"))).alias("found"))
        .groupBy("host", "found.runs").agg(F.sum("found.holders").alias("holders"), F.sum("texts").alias("texts"))
    )
    return counted.where((F.col("holders") >= SPREAD) & (2 * F.col("holders") > F.col("texts"))).groupBy("host").agg(F.collect_set("runs").alias("notices"))


def without_notices(articles: DataFrame) -> DataFrame:
    """Remove from ``text`` the runs of tokens that most articles of the host have.

    ``articles`` has ``row`` (the columns to keep), ``host``, ``parts`` (null unless the host is
    large) and ``text``.  Returns ``row`` and ``text``.
    """
    schema = StructType([articles.schema["row"]]).add("text", StringType())
    small = articles.where("parts IS NULL").select("host", "row", "text").groupBy("host").applyInArrow(_clean_host, schema)
    large = articles.where("parts IS NOT NULL")
    cleaned = large.join(F.broadcast(site_notices(large)), "host", "left").select("row", _clean_text("text", "notices").alias("text"))
    return small.unionByName(cleaned)


def without_repeats(pages: DataFrame, run: int = RUN, spread: int = SPREAD) -> DataFrame:
    """Remove from ``text`` the runs of tokens that many pages of the host have.

    ``pages`` has ``host``, ``page`` (what tells texts apart) and ``text``.  A token goes if it
    lies in a run of at least ``run`` tokens that occurs in ``spread`` different texts of its host.
    So a text served at several addresses and a passage that one page quotes from another stay.
    """
    words = F.split("text", " ")
    starts = F.sequence(F.lit(1), F.size(words) - run + 1)
    suffixes = pages.dropDuplicates(["host", "page"]).where(F.size(words) >= run).select(
        "host", "page", F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, run)))).alias("place", "head")
    )
    repeated = (
        suffixes.select("host", "head", "page").distinct().groupBy("host", "head").agg(F.count("*").alias("texts"))
        .where(F.col("texts") >= spread)
        .select("host", "head")
    )
    covered = suffixes.join(repeated, ["host", "head"]).groupBy("host", "page").agg(F.sort_array(F.collect_set("place")).alias("places"))

    @F.pandas_udf("string")
    def unique_runs(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([t if p is None else _cut(t, p, run) for t, p in zip(texts, places, strict=True)], dtype=object)

    return pages.join(covered, ["host", "page"], "left").withColumn("text", unique_runs("text", "places")).drop("places")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to every page (``page_id, url, html``); other columns but ``html`` pass through."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    marked = F.coalesce(F.col("html").rlike(MARKED), F.lit(True))
    host = host_of(F.col("url")).alias("host")
    # The page's own columns travel in one, so that their names can't clash with those used here.
    row = F.struct(*kept).alias("row")
    # Few hosts are large: at most one for each PART_BYTES of pages.
    sizes = pages.groupBy(host).agg(F.ceil(F.sum(F.octet_length("html")) / PART_BYTES).alias("parts")).where("parts > 1")
    articles = (
        pages.where(marked).select(row, host, "html").join(F.broadcast(sizes), "host", "left")
        .select("row", "host", "parts", _column(True)("html").alias("text"))
    )
    others = pages.where(~marked).select(row, host, _column(False)("html").alias("text")).withColumn("page", F.xxhash64("text"))
    return without_notices(articles).unionByName(without_repeats(others).select("row", "text")).select("row.*", "text")
