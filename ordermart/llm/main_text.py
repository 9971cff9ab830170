"""Main text of web pages.

A page's article element gives its text.  Where a page has none, a suffix array over the token
streams of each host's pages finds long runs of words that distinct pages share: navigation,
notices and other boilerplate.  Those are cut, and what is unique to the page remains.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.wordhash import hash_words, mix
from ordermart.llm.workers import send_package
from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

RUN_WORDS = 8

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)/?>|</?[a-zA-Z][^>]*+>""", re.S)
_ROLE = re.compile(r"""\brole\s*=\s*["']?\s*([a-z]+)""", re.I)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is never text of the page.
_RAW = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "object", "select", "button"}
# Elements that end one block of text and begin another.
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "nav",
           "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_CONTAINERS = _BLOCKS - {"p", "hr", "html", "head", "body"} | {"span"}
_FRAME = {"nav", "footer", "aside", "form", "header"}
# Words in class, id and role that mark menus, adverts, notices, comments and the like.
_FRAME_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
                "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar",
                "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "search", "share", "sharing",
                "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe"}
# Those that mark comments and teasers, whose articles are not the page's own.  The others may also name
# what a wrapper of the whole page holds ("content has-sidebar"), so an article inside still counts.
_OTHER_TEXTS = {"comment", "comments", "disqus", "promo", "promotion", "related", "sponsor", "sponsored"}


def page_blocks(page: str) -> tuple[list[str], list[str], list[str]]:
    """Blocks of text of a page: inside its article, outside it, and in its frame (menus, adverts,
    forms and so on).  White space within a block is one space; references are decoded."""
    blocks: tuple[list[str], list[str], list[str]] = ([], [], [])
    held: list[str] = []
    # Open containers, each with the kind of text it holds and whether articles inside don't count.
    stack: list[tuple[str, int, bool]] = []
    kind, shut, at = 1, False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            blocks[kind].append(text)
        held.clear()

    while True:
        found = _TAG.search(page, at)
        held.append(page[at : found.start()] if found else page[at:])
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if name == "br":
            held.append(" ")
        if name in _RAW and not found[1]:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _BLOCKS:
            close()
        if name not in _CONTAINERS:
            continue
        if found[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    if name == "span" and stack[k][1] != (stack[k - 1][1] if k else 1):
                        close()
                    del stack[k:]
                    break
        else:
            hints = " ".join(a or b or c for a, b, c in _HINT.findall(found[3])).lower() if found[3] else ""
            inner, closed = kind, shut
            if not shut:
                marks = _FRAME_WORDS.intersection(re.split(r"[^a-z]+", hints)) if hints else set()
                if name in ("article", "main"):
                    inner = 0
                elif name in _FRAME and not (name == "header" and kind == 0):
                    inner, closed = 2, True
                elif marks:
                    role = _ROLE.search(found[3])
                    inner, closed = 2, not marks.isdisjoint(_OTHER_TEXTS) or (role is not None and role[1].lower() in _FRAME_WORDS)
            if name == "span" and inner != kind:
                close()
            stack.append((name, inner, closed))
        kind, shut = stack[-1][1:] if stack else (1, False)
    close()
    return blocks


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.iloc[first : first + 500]
            parsed = [page_blocks(p) for p in part["html"].fillna("")]
            yield pd.DataFrame({
                "page_id": part["page_id"].to_numpy(), "url": part["url"].to_numpy(),
                "text": ["\n\n".join(article) for article, _, _ in parsed],
                "outside": [[] if article else outside for article, outside, _ in parsed],
                "frame": [frame + (outside if article else []) for article, outside, frame in parsed]})


def suffix_classes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Order-preserving class of each suffix by its first ``length`` tokens (a power of two).

    Prefix doubling, as in building a suffix array, stopped at the length that matters: suffixes
    of one class share a run of that length.
    """
    ranks = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    width = 1
    while width < length:
        after = np.append(ranks[width:] + 1, np.zeros(min(width, len(ranks)), dtype=np.int64))
        ranks = np.unique(ranks * (len(ranks) + 2) + after, return_inverse=True)[1].astype(np.int64)
        width *= 2
    return ranks


def _runs(batch: pd.DataFrame) -> pd.DataFrame:
    """Every run of RUN_WORDS words of a batch of pages, with its suffix class."""
    words, offsets = hash_words([" ".join(b).encode("utf-8", "surrogatepass") for b in batch["blocks"]])
    owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
    tokens = mix(words ^ batch["host_hash"].to_numpy().view(np.uint64)[owner])  # hosts share no token
    starts = np.flatnonzero(owner[: max(len(owner) - RUN_WORDS + 1, 0)] == owner[RUN_WORDS - 1 :])
    run = np.zeros(len(starts), dtype=np.uint64)
    for k in range(RUN_WORDS):
        run = mix(run ^ tokens[starts + k])
    page = owner[starts]
    return pd.DataFrame({"class": suffix_classes(tokens, RUN_WORDS)[starts], "run": run.view(np.int64), "place": starts - offsets[page],
                         "host_hash": batch["host_hash"].to_numpy()[page], "content": batch["content"].to_numpy()[page]})


def _distinct_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each run once per batch, with the least and greatest content of the pages that hold it."""
    for batch in batches:
        yield _runs(batch).groupby("class").agg(run=("run", "first"), low=("content", "min"), high=("content", "max"))


def _placed_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield _runs(batch)[["run", "host_hash", "content", "place"]]


def _keep_unique(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks without the words that shared runs cover."""
    for batch in batches:
        texts = []
        for blocks, places in zip(batch["outside"], batch["places"]):
            covered = {p + k for p in (places if places is not None else ()) for k in range(RUN_WORDS)}
            at, kept = 0, []
            for block in blocks:
                words = block.split(" ")
                left = [w for k, w in enumerate(words, at) if k not in covered]
                at += len(words)
                if left:
                    kept.append(" ".join(left))
            texts.append("\n\n".join(kept))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars (its characters).

    Blocks are joined by an empty line.  Text of an article is kept whole, also where other pages
    repeat it.  On pages without an article element, runs of eight words or more that pages with
    other content on the same host hold too are cut; exact copies of a page don't count against
    it.  NULL and empty pages, and pages of nothing but frame, have an empty text.  A NULL url is
    a host of its own kind.  Repeated rows give repeated results.

    Each task builds its suffix array over a bounded batch and sends one row per distinct run; runs
    are then merged by an aggregate, so a host with most of the pages never meets in one task.
    """
    send_package(pages.sparkSession)
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = reliable_checkpoint(pages.select("page_id", "url", "html").mapInPandas(
        _parse, f"page_id {id_type}, url string, text string, outside array<string>, frame array<string>"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    streams = parsed.select("page_id", "url", "outside", F.xxhash64(host).alias("host_hash"), F.concat("outside", "frame").alias("blocks"),
                            F.xxhash64("text", "outside", "frame").alias("content"))
    runs = streams.select("host_hash", "blocks", "content")
    shared = runs.mapInPandas(_distinct_runs, "run long, low long, high long").groupBy("run").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).filter("low <> high").select("run")
    without_article = streams.filter(F.size("outside") > 0)
    covered = without_article.select("host_hash", "blocks", "content").dropDuplicates(["content", "host_hash"]).mapInPandas(
        _placed_runs, "run long, host_hash long, content long, place int").join(shared, "run").groupBy("host_hash", "content").agg(
        F.collect_set("place").alias("places"))
    unique = without_article.join(covered, ["host_hash", "content"], "left").select("page_id", "url", "outside", "places").mapInPandas(
        _keep_unique, f"page_id {id_type}, url string, text string")
    articles = parsed.filter(F.size("outside") == 0).select("page_id", "url", "text")
    return articles.union(unique).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
