"""Collocations of a corpus: word pairs and triples that occur together more often than their parts suggest.

Frequent phrases are found by partitioning.  The documents are dealt to a few shards, and every
shard is mined completely for phrases that reach their share of the least count: a phrase that is
frequent overall does so in one shard at least.  The phrases found in any shard are then counted
over all documents, exactly.

Mining compares phrases by the first 32 bits of their hashes.  What it leaves is a filter of a
fixed size, which may let rare phrases pass but holds back no frequent one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.wordhash import hash_words, mix
from ordermart.llm.workers import send_package
from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

MIN_COUNT = 10
TOP = 2000
LONGEST = 3
SHARDS = 3
FILTER_BITS = 27
SLICE_BYTES = 4_000_000
HASHED_BYTES = 1_000_000
RANGE_BYTES = 32_000_000  # of text, for each range of hashes that one task mines
COMMON_SHARE = 10_000  # parts that make up more than a 10,000th of all words are looked up by broadcast
NO_LANGUAGE = "und"

# A-Z are lowered, a tab counts as a space, and what ends a piece as a line break.
_CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def _slices(batch: pd.DataFrame) -> Iterator[tuple[str, bytes]]:
    """(language, its texts with a line break between them) in parts of a few megabytes."""
    for lang, texts in batch["text"].groupby(batch["lang"].fillna(NO_LANGUAGE)):
        held, size = [], 0
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass").translate(_CHARACTERS)
            if held and size + len(raw) > SLICE_BYTES:
                yield lang, b"\n".join(held)
                held, size = [], 0
            held.append(raw)
            size += len(raw)
        yield lang, b"\n".join(held)


def _word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of ``text``, taken a megabyte or a longer line at a time: hashing needs about fifty
    times the memory of its text."""
    found, begin = [np.empty(0, dtype=np.uint64)], 0
    while begin < len(text):
        end = text.find(b"\n", begin + HASHED_BYTES)
        end = len(text) if end < 0 else end
        found.append(hash_words([text[begin:end]])[0])
        begin = end
    return np.concatenate(found)


def phrase_places(lang: str, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every phrase within a piece of ``text``, first those of one word, then of two and three: hash, start and end."""
    words = _word_hashes(text)
    letters = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    space = (letters == 32) | (letters == 10)
    change = np.flatnonzero(space[1:] != space[:-1]).astype(np.int32)
    starts, ends = change[0::2], change[1::2]
    piece = np.searchsorted(np.flatnonzero(letters[1:] == 10).astype(np.int32), starts).astype(np.int32)
    del letters, space
    total = np.full(len(words), zlib.crc32(lang.encode()), dtype=np.uint64)
    for size in range(1, LONGEST + 1):
        count = max(len(words) - size + 1, 0)
        total = mix(total[:count] + words[size - 1 :])
        whole = piece[:count] == piece[size - 1 :]
        yield total[whole], starts[:count][whole], ends[size - 1 :][whole]


def packed(short: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as the gaps between them, low halves first: the high halves are nearly
    all zero, which compresses well."""
    return np.diff(short, prepend=np.uint32(0)).view(np.uint16).reshape(-1, 2).T.tobytes()


def unpacked(part: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(part, dtype=np.uint16).reshape(2, -1).T)
    return np.cumsum(gaps.view(np.uint32).ravel(), dtype=np.uint32)


def _hashes_by_range(ranges: int, enough: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The short hashes of all phrases, sorted; one that occurs more than ``enough`` times in a slice
    stands there that many times only, which decides as well whether its shard has enough."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() % SHARDS
        for batch in batches:
            for lang, text in _slices(batch):
                short = np.sort(np.concatenate(
                    [(hashes >> np.uint64(32)).astype(np.uint32) for hashes, _, _ in phrase_places(lang, text)]))
                if len(short) > enough:
                    short = np.concatenate((short[:enough], short[enough:][short[enough:] != short[:-enough]]))
                cuts = np.searchsorted(short, np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**32 // ranges))
                parts = [packed(p) for p in np.split(short, cuts)]
                out = pd.DataFrame({"range": np.arange(ranges, dtype=np.int32), "shard": shard, "hashes": parts})
                yield out[out["hashes"].str.len() > 0]

    return deal


def _mine_range(ranges: int, enough: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The part of the filter for one range of hashes: a bit is set where a phrase has ``enough``
    occurrences in a shard."""

    def mine(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["range"].iloc[0])
        bits = np.zeros(2**FILTER_BITS // ranges, dtype=bool)
        for _, parts in rows["hashes"].groupby(rows["shard"]):
            short = np.sort(np.concatenate([unpacked(p) for p in parts]))
            frequent = short[enough - 1 :][short[enough - 1 :] == short[: len(short) - enough + 1]]
            bits[(frequent >> np.uint32(32 - FILTER_BITS)) - first * len(bits)] = True
        return pd.DataFrame({"range": [first], "bits": [np.packbits(bits).tobytes()]})

    return mine


def mine_shards(texts: DataFrame, min_count: int) -> bytes:
    """Filter of the phrases that are frequent in a shard: 16 MB, whatever the size of the corpus."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(2 ** max(size // RANGE_BYTES, 1).bit_length(), 2 ** (FILTER_BITS - 3))
    enough = -(-min_count // SHARDS)
    mined = texts.mapInPandas(_hashes_by_range(ranges, enough), "range int, shard int, hashes binary").groupBy("range").applyInPandas(
        _mine_range(ranges, enough), "range int, bits binary")
    empty = bytes(2**FILTER_BITS // ranges // 8)
    parts = {r["range"]: bytes(r["bits"]) for r in mined.collect()}
    return b"".join(parts.get(r, empty) for r in range(ranges))


def count_phrases(texts: DataFrame, min_count: int) -> DataFrame:
    """Exact counts of all phrases of one to three words that occur ``min_count`` times or more in
    their language: lang, phrase, words and count.  A row without words counts all words of a language.

    Within a slice of a few megabytes, phrases are told apart by 64-bit hashes.
    """
    send_package(texts.sparkSession)
    chosen = texts.sparkSession.sparkContext.broadcast(mine_shards(texts, min_count))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(chosen.value, dtype=np.uint8)
        for batch in batches:
            for lang, text in _slices(batch):
                for size, (hashes, starts, ends) in enumerate(phrase_places(lang, text), 1):
                    if size == 1:
                        yield pd.DataFrame({"lang": [lang], "phrase": [""], "count": [len(hashes)]})
                    at = hashes >> np.uint64(64 - FILTER_BITS)
                    likely = np.flatnonzero(bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1)
                    _, first, counts = np.unique(hashes[likely], return_index=True, return_counts=True)
                    if not len(first):
                        continue
                    first = likely[first]
                    phrases = [b" ".join(text[s:e].split()).decode("utf-8", "replace")
                               for s, e in zip(starts[first].tolist(), ends[first].tolist())]
                    yield pd.DataFrame({"lang": lang, "phrase": phrases, "count": counts})

    counted = texts.mapInPandas(count, "lang string, phrase string, count long")
    found = counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).filter(
        (F.col("count") >= min_count) | (F.col("phrase") == ""))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return reliable_checkpoint(found.select("lang", "phrase", words.alias("words"), "count"))


def _with_count(cuts: DataFrame, part: str, name: str, counts: DataFrame, all_words: int) -> DataFrame:
    """``cuts`` with the count of the phrase in column ``part``.

    A common word is part of very many phrases.  Those that make up more than a 10,000th of all words,
    20,000 words and pairs at most, are therefore broadcast, and only the others are shuffled.
    """
    counts = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    common = F.broadcast(counts.filter(F.col(name) * COMMON_SHARE > all_words))
    return cuts.join(common, ["lang", part]).unionByName(
        cuts.join(common, ["lang", part], "left_anti").join(counts, ["lang", part]))


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of every language.

    ``docs`` needs text and lang; other columns are ignored.  Texts are lowered (A-Z only) and cut into
    pieces at line ends and ``.,;:!?``; phrases lie within a piece.  A phrase of two or three words that
    occurs at least ``min_count`` times is scored by the square of its count a over the counts l and r of its
    two parts, in millionths; of a triple's two cuts the lower score holds.  Pairs go if a frequent triple
    around them has at least half their count.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score.  NULL languages are
    one called ``und``; NULL and empty texts have no words; repeated rows count each; an empty table gives
    an empty one.
    """
    found = count_phrases(docs.select("lang", "text"), min_count)
    sizes = found.filter("words = 0").select("lang", F.col("count").alias("n"))
    all_words = sizes.agg(F.sum("n")).first()[0] or 0
    counts = found.filter("words > 0")
    candidates = counts.filter("words > 1").withColumnRenamed("count", "a")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    counted = _with_count(_with_count(cuts, "first", "l", counts, all_words), "rest", "r", counts, all_words)
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    triples = candidates.filter("words = 3")
    around = triples.select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 collocations of every language of the documents."""
    return mine_collocations(read_table(spark, folder, "documents"))
