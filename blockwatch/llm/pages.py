"""Main text of web pages.

A page is cut into blocks of text at its block elements.  The tokens of all
pages of a host form one stream, whose sorted suffixes show the passages that
different pages share.  Blocks keep their unique runs, except where elements
decide: an article's own blocks are main text as a whole, and menus, adverts
and the like never are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.operators.joins import growing
from blockwatch.session import materialize

#: Tokens of a passage that counts as repeated when two pages of a host have it.
REPEATED_TOKENS = 8

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Elements that never hold main text. A header does inside an article only.
FURNITURE = frozenset("head nav footer aside form noscript template svg iframe object select button dialog menu".split())
#: Whole names in an element's class, id or role that say the same. Others may only mention such a part, as ``has-sidebar`` does.
FURNITURE_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|widget|post|entry|article|cookie|social|users?|readers?|visitors?|customers?)[_-]?)?"
    r"(?:ads?|advert\w*|sponsor(?:ed|s)?|promo(?:tion)?s?|banner|sidebar|side-?nav|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscribe|share|sharing|social|related|comments?|disqus|respond|pagination|toolbar|complementary)"
    r"(?:[_-]?(?:\d+|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|menu|nav|notice|articles|posts|stories|section|slot|thread|unit|widget|wrap|wrapper))?(?!\S)", re.I)
#: Whole names of a reader's comment, which may be an article of its own, and of the header of a site rather than of a text.
COMMENT_NAMES = re.compile(r"(?<!\S)(?:(?:users?|readers?|visitors?|customers?)[_-]?)?(?:comments?|reply|replies)(?:[_-]?(?:\d+|body|item))?(?!\S)", re.I)
SITE_HEADER_NAMES = re.compile(r"(?<!\S)(?:site|global|top|main)[_-]?header(?!\S)", re.I)
HEADER_NAME = re.compile(r"(?<!\S)header(?!\S)", re.I)
#: Elements whose names describe the page or its text, so they never make it furniture.
NEVER_FURNITURE = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CLOSES_ITSELF = frozenset("li dt dd tr td th option".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>|[^>]*>)|<[!?][^>]*>",
    re.I | re.S)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

BLOCKS = "array<struct<text:string,main:boolean>>"


def _named_furniture(name: str, labels: list[str], in_article: bool) -> bool:
    """Whether an element's class, id or role says that it holds no main text."""
    if name == "article":
        return any(map(COMMENT_NAMES.search, labels))
    return name not in NEVER_FURNITURE and any(
        FURNITURE_NAMES.search(x) or SITE_HEADER_NAMES.search(x) or not in_article and HEADER_NAME.search(x) for x in labels)


def marked_blocks(page: str) -> list[tuple[str, bool | None]]:
    """The page's blocks in order, with whether their elements make them main text or rule them out; None if neither."""
    found: list[tuple[str, bool | None]] = []
    pieces: list[str] = []
    stack = [("", False, False)]  # name, furniture, inside an article

    def flush() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                _, furniture, article = stack[-1]
                found.append((text, False if furniture else article or None))

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name in VOID and name != "hr":
            continue
        if name not in INLINE:
            flush()
        if tag[2]:
            if any(name == x[0] for x in stack):
                if name in INLINE and any(x[1] != stack[-1][1] for x in stack if x[0] == name):
                    flush()
                while stack.pop()[0] != name:
                    pass
        elif name != "hr":
            if name in CLOSES_PARAGRAPH and any(x[0] == "p" for x in stack):
                while stack.pop()[0] != "p":
                    pass
            elif name in CLOSES_ITSELF and stack[-1][0] == name:
                stack.pop()
            _, furniture, article = stack[-1]
            own = name in FURNITURE or name == "header" and not article or _named_furniture(
                name, [x[1].strip("\"'") for x in LABELS.finditer(tag[4])], any(x[0] == "article" for x in stack))
            if own and not furniture:
                flush()
            stack.append((name, furniture or own, article or name in ("article", "main")))
    pieces.append(page[at:])
    flush()
    return found


def page_blocks(page: str) -> tuple[list[str], list[tuple[str, bool]]]:
    """Blocks of the page's articles, and the others with whether their element rules them out as main text."""
    found = marked_blocks(page)
    return [text for text, main in found if main], [(text, main is False) for text, main in found if not main]


def blocks(page: Column) -> Column:
    """The ``marked_blocks`` of each page; those of an article that follow each other are one, with a line for each."""

    @F.pandas_udf(BLOCKS)
    def cut(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            rows = []
            for page in part:
                row = []
                for main, group in groupby(marked_blocks(page or ""), itemgetter(1)):
                    texts = [text for text, _ in group]
                    row += [{"text": text, "main": main} for text in (["\n".join(texts)] if main else texts)]
                rows.append(row)
            yield pd.Series(rows, dtype=object)

    return cut(page)


def _unique_runs(cut: DataFrame, tokens: int) -> DataFrame:
    """``page`` and its ``runs`` (block, text): what blocks that no element decides have and no other page of the host repeats.

    Every page's text outside its article is in its host's stream.  Suffixes are
    cut to ``tokens`` tokens, as no more decides.  Equal ones are combined before
    they are exchanged, so that a passage of all pages is one row; sorting brings
    those of a block and the repeated ones together.
    """
    streams = cut.select("host", "page", "content", F.posexplode("blocks").alias("block", "b")).where("b.main is not true").select(
        "host", "page", "content", "block", F.col("b.main").isNull().alias("open"), F.split("b.text", " ").alias("words"))
    suffix = streams.select("*", F.posexplode(F.expr(
        f"transform(sequence(0, greatest(size(words) - {tokens}, 0)), i -> slice(words, i + 1, {tokens}))")).alias("at", "suffix"))
    shared = suffix.groupBy("host", "suffix").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select(
        F.col("host").alias("h"), F.col("suffix").alias("s"))
    hits = suffix.where("open").join(growing(shared), F.col("host").eqNullSafe(F.col("h")) & (F.col("suffix") == F.col("s")), "left").groupBy(
        "page", "block", "words").agg(F.collect_set(F.when(F.col("s").isNotNull(), F.col("at"))).alias("hits"))
    covered = lambda i: F.exists("hits", lambda h: (h <= i) & (i < h + tokens))
    kept = hits.select("page", "block", F.array_join(F.filter("words", lambda w, i: ~covered(i)), " ").alias("text")).where("text <> ''")
    return kept.groupBy("page").agg(F.collect_list(F.struct("block", "text")).alias("runs"))


def main_text(pages: DataFrame, tokens: int = REPEATED_TOKENS) -> DataFrame:
    """``id``, ``url`` and ``text`` for each row of ``pages`` (id, url, html); the text is empty if there is none.

    A null page is empty; pages without a url share a nameless host.  Pages of a
    host with the same text outside their furniture count as one page, whatever their urls.
    """
    host = F.regexp_extract(F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    found = pages.select("id", "url", host.alias("host"), blocks(F.col("html")).alias("blocks"))
    own = F.transform(F.filter("blocks", lambda b: F.coalesce(b["main"], F.lit(True))), lambda b: b["text"])
    cut = materialize(found.select("*", F.xxhash64("host", "blocks").alias("page"), F.xxhash64(own).alias("content")))
    numbered = F.transform("blocks", lambda b, i: F.struct(i.alias("block"), F.when(b["main"], b["text"]).alias("text")))
    decided = F.filter(numbered, lambda b: b["text"].isNotNull())
    joined = lambda found: F.array_join(F.transform(found, lambda b: b["text"]), "\n").alias("text")
    undecided = F.exists("blocks", lambda b: b["main"].isNull())
    # Only pages with a block that no element decides have runs to look up.
    mixed = cut.where(undecided).join(growing(_unique_runs(cut, tokens)), "page", "left").select(
        "id", "url", joined(F.array_sort(F.concat(decided, F.coalesce("runs", F.array())))))
    return cut.where(~undecided).select("id", "url", joined(decided)).unionByName(mixed)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url", "html")
    return main_text(pages).select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
