"""Finds documents that hold benchmark items, also reordered ones, by greedy string tiling.

Documents that share a run of five words with an item are tiled: the longest run that both
hold is marked, then the longest among the unmarked words, and so on.  Runs are compared by
Karp-Rabin hashes.  The share of the item's words under tiles is its coverage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.wordhash import hash_words, slices, windows
from ordermart.llm.workers import send_package
from ordermart.sources.tables import read_table

LEAST_TILE = 5
BLOCK_CHARS = 20_000_000

_BASE = np.uint64(0xD6E8FEB86659FD93)


def tile(document: np.ndarray, item: np.ndarray, least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Tiles (start in document, start in item, length) of two arrays of word hashes."""
    longest, top = min(len(document), len(item)), max(len(document), len(item))
    powers = np.full(top + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(side * powers[: len(side)]))) for side in (document, item)]
    free = [np.ones(len(side), dtype=bool) for side in (document, item)]
    tiles: list[tuple[int, int, int]] = []

    def runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of unmarked words, all scaled to one power of the base."""
        marked = np.concatenate(([0], np.cumsum(~free[side])))
        starts = np.flatnonzero(marked[length:] == marked[:-length])
        return starts, (sums[side][starts + length] - sums[side][starts]) * powers[top - starts]

    def matches(length: int) -> tuple[np.ndarray, ...]:
        (d, dh), (i, ih) = runs(0, length), runs(1, length)
        order = np.argsort(ih, kind="stable")
        at = np.searchsorted(ih[order], dh)
        hit = at < len(ih)
        hit[hit] = ih[order][at[hit]] == dh[hit]
        return d[hit], dh[hit], i, ih

    while longest >= least:
        low, high = least - 1, longest  # a run of some length exists only if all shorter ones do
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        if low < least:
            break
        longest = low
        d, dh, i, ih = matches(longest)
        for start, value in zip(d, dh):
            for other in i[ih == value]:
                if free[0][start : start + longest].all() and free[1][other : other + longest].all():
                    free[0][start : start + longest] = free[1][other : other + longest] = False
                    tiles.append((int(start), int(other), longest))
    return tiles


def _find_items(items: pd.DataFrame, threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    words, offsets = hash_words([t.encode("utf-8", "surrogatepass") for t in items["text"]])
    ids = items["item_id"].tolist()
    item_words = [words[offsets[k] : offsets[k + 1]] for k in range(len(ids))]
    seeds = {}
    for width in {min(len(w), LEAST_TILE) for w in item_words if len(w)}:
        of = [k for k, w in enumerate(item_words) if min(len(w), LEAST_TILE) == width]
        found = [windows(item_words[k], width) for k in of]
        values = np.concatenate(found)
        order = np.argsort(values, kind="stable")
        seeds[width] = (values[order], np.repeat(of, [len(f) for f in found])[order],
                        np.concatenate([np.arange(len(f)) for f in found])[order])

    def hits(text_words: np.ndarray, begins: np.ndarray, width: int) -> pd.DataFrame:
        values, of, places = seeds[width]
        runs = windows(text_words, width)
        first = np.searchsorted(values, runs)
        at = np.flatnonzero(values[np.minimum(first, len(values) - 1)] == runs)
        text = np.searchsorted(begins, at, side="right") - 1
        inside = at + width <= begins[text + 1]
        at, text = at[inside], text[inside]
        first, last = first[at], np.searchsorted(values, runs[at], side="right")
        entry = np.repeat(first - np.concatenate(([0], np.cumsum(last - first)))[:-1], last - first) + np.arange((last - first).sum())
        return pd.DataFrame({"text": np.repeat(text, last - first), "at": np.repeat(at, last - first),
                             "item": of[entry], "place": places[entry]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            rows = []
            for first, raws in slices(batch["text"].tolist()):
                text_words, begins = hash_words(raws)
                for width in seeds:
                    for (text, k), found in hits(text_words, begins, width).groupby(["text", "item"]):
                        item = item_words[k]
                        under = np.zeros(len(item) + 1, dtype=int)
                        np.add.at(under, found["place"].unique(), 1)
                        np.add.at(under, found["place"].unique() + width, -1)
                        if (np.cumsum(under) > 0).sum() < threshold * len(item):
                            continue  # even all shared runs together cover too little
                        near = np.unique((found["at"].to_numpy()[:, None] + np.arange(width)).ravel())
                        gaps = np.flatnonzero(np.diff(near) > 1) + 1
                        apart = np.insert(text_words[near], gaps, np.arange(1, len(gaps) + 1, dtype=np.uint64))
                        tiles = tile(apart, item, width)
                        matched = sum(t[2] for t in tiles)
                        if matched >= threshold * len(item):
                            rows.append((doc_ids[first + text], ids[k], matched / len(item), matched, len(tiles)))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "matched_words", "tiles"])

    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(doc_id, item_id, coverage, matched_words, tiles) for each document and benchmark item of
    which the document holds ``threshold`` of the words or more, in runs of five words at least.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  A-Z are lowered.  Items of
    fewer than five words match as a whole; NULL, empty and blank items and texts match nothing.
    Repeated rows on either side give repeated results.

    Whole documents stay where they are read.  The benchmark goes to them in blocks of about 20
    million characters, one pass over the documents each, so that what is broadcast is bounded.
    """
    send_package(docs.sparkSession)
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, coverage double, matched_words long, tiles long")
    found = None
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        part = docs.select("doc_id", "text").mapInPandas(_find_items(block, threshold), schema)
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their coverage."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
