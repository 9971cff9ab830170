"""Packs tokenized documents into training sequences of a fixed length.

Documents become pieces of at most one sequence's length.  Pieces are dealt at random into
groups of some ten thousand, and each group is packed by best-fit decreasing.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.workers import send_package
from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 16_384
CACHED_WORDS = 500_000
BETWEEN = " \x01 "

# Control characters at which str.split divides a text, but the tokenizer does not.
_SPLITS_ONLY_IN_PYTHON = ("\x1c", "\x1d", "\x1e", "\x1f")
_FINAL_MARK = re.compile(r"([.,])(?<=[a-z][.,])(?=[ \n])")
_WHITE_SPACE = regex.compile(r"[^\p{White_Space}]+")


def word_tokenizer() -> str:
    """Path of the tokenizer for word pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordPlaces(dict):
    """Numbers words as they are first looked up, and lists those that are new."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place


class WordTokens:
    """Token ids of texts under a tokenizer that drops white space, so that every word between
    white space has its own ids.  Ids of words are kept, up to a bounded number of words."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids[0]
        self._forget()

    def _forget(self) -> None:
        self.places = WordPlaces()
        self.ids = np.empty(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has.  The words are encoded as one text in which a
        control character stands between them."""
        ids = np.array(self.tokenizer.encode_batch_fast([BETWEEN.join(words)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        cuts = np.flatnonzero(ids == self.between)
        if len(cuts) == len(words) - 1:
            return np.delete(ids, cuts), np.diff(cuts, prepend=-1, append=len(ids)) - 1
        # A word holds the control character itself.
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype=np.uint32), np.array([len(ids) for ids in found])

    def _learn_new(self) -> None:
        words, self.places.new = self.places.new, []
        found = [self._ids(words[k : k + 512]) for k in range(0, len(words), 512)]
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in found]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([sizes for _, sizes in found]))])

    @staticmethod
    def _words(text: str) -> list[str]:
        """Words of a text.  Where that changes no id, they are lowered and rid of a final full
        stop or comma, which becomes a word, so that fewer different ones are met."""
        if "\u03a3" not in text and "<|" not in text:  # the final sigma and special strings depend on case
            text = _FINAL_MARK.sub(r" \1", text.lower())
        return _WHITE_SPACE.findall(text) if any(c in text for c in _SPLITS_ONLY_IN_PYTHON) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.places) > CACHED_WORDS:
            self._forget()
        found = []
        for text in texts:
            words = self._words(text)
            found.append(np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words)))
        if self.places.new:
            self._learn_new()
        out = []
        for at in found:
            sizes = self.starts[at + 1] - self.starts[at]
            ends = np.cumsum(sizes)
            out.append(self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)])
        return out


_open: dict[str, WordTokens] = {}


def _cut(file: str, end_id: int, length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if file not in _open:
            _open[file] = WordTokens(file)
        tokens = _open[file]
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for first in range(0, len(texts), 500):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].iloc[first : first + 500], tokens.encode(texts[first : first + 500])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        part = ids[start : start + length]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each of ``lengths`` (all from 1 to ``capacity``), longest first.

    A segment tree over the remaining capacities 0..capacity holds how many open bins have each;
    it gives the tightest bin that still fits in logarithmic time.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    holding: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(room: int, change: int) -> None:
        node = room + leaves
        while node:
            tree[node] += change
            node >>= 1

    def tightest(least: int) -> int:
        """The smallest remaining capacity of at least ``least``, or -1."""
        node = least + leaves
        while not tree[node]:
            while node & 1:  # the right child: go up until there is a right neighbour
                node >>= 1
            if not node:
                return -1
            node += 1
        while node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - leaves

    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if room < 0:
            chosen, room, opened = opened, capacity, opened + 1
        else:
            chosen = holding[room].pop()
            add(room, -1)
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            holding[room - length].append(chosen)
            add(room - length, 1)
    return bins, offsets


def _pack_group(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece"], kind="stable")
        bins, offsets = best_fit_decreasing(pieces["length"].to_numpy(), length)
        return pieces.assign(sequence_id=pieces["pack"].to_numpy() * 2**32 + bins, offset=offsets).drop(columns="pack")

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies in sequences of at most ``length`` tokens.

    ``docs`` needs doc_id and text.  A document is its text's ids and ``end_id``; NULL, empty and
    blank texts are ``end_id`` alone.  Only documents longer than a sequence are cut.  Returns one
    row per piece: doc_id, piece (from 0), start (tokens of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset in the sequence.
    Repeated rows are packed each; an empty table gives an empty one.

    Groups hold about 16,000 pieces whatever the size of the table and its ids, and each wastes no more than
    its last few sequences.
    """
    send_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    pieces = reliable_checkpoint(docs.select("doc_id", "text").mapInPandas(_cut(tokenizer_file, end_id, length), columns).withColumn(
        "row_key", F.monotonically_increasing_id()))
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "row_key"), F.lit(groups))).drop("row_key")
    return dealt.groupBy("pack").applyInPandas(_pack_group(length), f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer())
