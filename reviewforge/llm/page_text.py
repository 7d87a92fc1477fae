"""Main text of web pages.

Every page is compared with its nearest page: the one beside it in the order of
URL paths within its host. Their blocks outside article elements are aligned by
longest common subsequence, and blocks in both are deleted, since a site repeats
its furniture but not its text. Article elements hold text even where two pages
share it, as articles quote each other. Page parts that tags or class names mark
as furniture (menus, headers, footers, adverts, forms, reader comments and the
like) are dropped as well, also if no other page has them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""",
    re.S | re.I,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

FURNITURE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "login menu modal nav navbar navigation newsletter notice notification pager pagination popup promo related search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
BLOCK_TAGS = set(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr html "
    "legend li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACE_TAGS = {"br", "td", "th", "option"}
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())


def is_furniture(name: str, rest: str, in_article: bool) -> bool:
    if name in FURNITURE_TAGS or name == "header" and not in_article:
        return True
    if name in ("html", "body", "article", "main") and "comment" not in rest.lower() or "=" not in rest:
        return False
    words = {w for label in LABEL.findall(rest) for w in re.split(r"[^a-z]+", label.lower())}
    return bool(words & FURNITURE_WORDS) or "header" in words and not in_article


def blocks(html: str) -> list[tuple[str, str]]:
    """The text blocks in page order, each with its kind: article, furniture (by its markup) or other; white space is one space."""
    found, part = [], []
    tags = list(TAG.finditer(html))
    closes = Counter(t["name"].lower() for t in tags if t["close"])
    articles, skipped, depth, at = 0, None, 0, 0

    def finish() -> None:
        text = " ".join(unescape("".join(part)).split())
        part.clear()
        if text:
            found.append((text, "furniture" if skipped else "article" if articles else "other"))

    for tag in tags:
        part.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["close"]:
            closes[name] -= 1
        if name in BLOCK_TAGS or name in FURNITURE_TAGS:
            finish()
        elif name in SPACE_TAGS:
            part.append(" ")
        if skipped:
            depth += (name == skipped) * (-1 if tag["close"] else 1)
            if not depth:
                finish()
                skipped = None
        elif not tag["close"] and name not in VOID_TAGS and closes[name] > 0 and is_furniture(name, tag["rest"], articles > 0):
            finish()
            skipped, depth = name, 1
        elif name in ("article", "main"):
            articles = max(0, articles + (-1 if tag["close"] else 1))
    part.append(html[at:])
    finish()
    return found


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in a of a longest common subsequence of a and b."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    # tails[k]: the earliest end in b of a common subsequence of k + 1 lines; chain: its last line and the rest.
    tails: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(tails, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                chains.append(link)
            elif j < tails[k]:
                tails[k], chains[k] = j, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def own_text(page: list[tuple[str, str]], other: list[tuple[str, str]] | None) -> str:
    """The text of a page: its article blocks, and other blocks that the page beside it does not have.

    Without a page to compare with, other blocks count only if there is no article.
    """
    if other is None:
        kind = "article" if any(kind == "article" for _, kind in page) else "other"
        return "\n\n".join(text for text, k in page if k == kind)
    outside = [i for i, (_, kind) in enumerate(page) if kind != "article"]
    shared = common_lines([page[i][0] for i in outside], [text for text, kind in other if kind != "article"])
    deleted = {outside[i] for i in shared}
    return "\n\n".join(text for i, (text, kind) in enumerate(page) if kind != "furniture" and i not in deleted)


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and text, its blocks joined by two line feeds; empty if there is none.

    Takes columns page_id, url and html. A null html counts as empty. Pages without a URL form one host. A page is
    compared with the page before it whose text differs, or after it for the first ones.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # last: the blocks of the latest page, text: those not marked as furniture; before: the page that it is compared with.
        host, before, last, text, waiting = None, None, None, None, []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [dict(zip(("page_id", "url", "text"), r)) for r in found],
                pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]),
            )

        for batch in batches:
            out = []
            for page_id, url, html, site in zip(*(column.to_pylist() for column in batch.columns)):
                page = blocks(html)
                lines = [block for block in page if block[1] != "furniture"]
                if site != host:
                    out += [(*w, own_text(last, None)) for w in waiting]
                    host, before, last, text, waiting = site, None, page, lines, []
                if before is None and lines == text:
                    # So far all pages of this host are alike: they wait for one that differs.
                    waiting.append((page_id, url))
                    continue
                if before is None:
                    first = own_text(last, page)
                    out += [(*w, first) for w in waiting]
                    waiting = []
                if lines != text:
                    before, last, text = last, page, lines
                out.append((page_id, url, own_text(page, before)))
            yield rows(out)
        yield rows([(*w, own_text(last, None)) for w in waiting])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    path = F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"), path.alias("path"))
    beside = pages.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return beside.select("page_id", "url", "html", "host").mapInArrow(compare, "page_id bigint, url string, text string")
