"""Token counts under a byte-level BPE vocabulary.

Pre-tokens of a batch that were not met before lie side by side in one array of symbols.  In
each round every pre-token applies its own lowest-rank pair, all at once; what is left when no
pair has a rank is its token count.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.workers import send_package
from ordermart.sources.tables import read_table

TOKEN_LIMIT = 1024
CACHED = 250_000

# The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")
_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary file: printable Latin-1
    characters for themselves, the other bytes in order from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, special strings included."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            spec = json.load(source)
        vocabulary = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.byte_ids = np.array([vocabulary[c] for _, c in sorted(byte_characters().items())], dtype=np.int64)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pre_tokens: dict[str, int] = {}
        self.after_space: dict[str, int] = {}

    def merge(self, pre_tokens: list[str]) -> np.ndarray:
        """Token count of each (non-empty) pre-token."""
        raws = [p.encode("utf-8", "surrogatepass") for p in pre_tokens]
        counts = np.array([len(r) for r in raws], dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(raws), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(raws)), counts)
        while len(symbols) > 1:
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.order[at], _NO_RANK)
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(np.append(rank, _NO_RANK), starts)
            sizes = np.diff(np.append(starts, len(owner)))
            hit = np.flatnonzero((rank == np.repeat(lowest, sizes)[:-1]) & (rank != _NO_RANK))
            if not len(hit):
                break
            # In a run of overlapping hits, as in "aaa", every second one merges.
            first = np.concatenate(([True], np.diff(hit) > 1))
            hit = hit[(hit - np.maximum.accumulate(np.where(first, hit, 0))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            left = np.repeat(lowest != _NO_RANK, sizes)  # pre-tokens without a pair are done
            counts -= np.bincount(owner[hit], minlength=len(counts))
            left[hit + 1] = False
            symbols, owner = symbols[left], owner[left]
        return counts

    def _split(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and how many special strings lie between them."""
        parts = self.special.split(text) if self.special else [text]
        return [p for part in parts for p in PRE_TOKENS.findall(part)], len(parts) - 1

    def _count_each(self, texts: list[str]) -> list[int]:
        split = [self._split(t) for t in texts]
        if len(self.pre_tokens) > CACHED:
            self.pre_tokens = {}
        new = list({p for found, _ in split for p in found if p not in self.pre_tokens})
        for k in range(0, len(new), 50_000):
            self.pre_tokens.update(zip(new[k : k + 50_000], self.merge(new[k : k + 50_000]).tolist()))
        return [sum(map(self.pre_tokens.__getitem__, found)) + extra for found, extra in split]

    def count(self, texts: list[str]) -> list[int]:
        """Token count of each text.

        A pre-token never goes on past a single space, so texts whose spaces all stand alone
        are looked up piece by piece; other texts are split as a whole.
        """
        alone = [not _SPACE_BESIDE_SPACE.search(t) for t in texts]
        pieces = [t.split(" ") if a else [t] for t, a in zip(texts, alone)]
        if len(self.after_space) > CACHED:
            self.after_space = {}
        new = list({p for found in pieces for p in found[1:] if p not in self.after_space})
        self.after_space.update(zip(new, self._count_each([" " + p for p in new])))
        return [first + sum(map(self.after_space.__getitem__, found[1:]))
                for first, found in zip(self._count_each([found[0] for found in pieces]), pieces)]


_open: dict[str, TokenCounter] = {}


def _count_batches(file: str, limit: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if file not in _open:
            _open[file] = TokenCounter(file)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                texts = part["text"].fillna("").tolist()
                tokens = np.array(_open[file].count(texts), dtype=np.int64)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts],
                                    "n_tokens": tokens, "over_limit": tokens > limit})

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens and over_limit (more
    than ``limit`` tokens).  Begin and end tokens are not added; a special string within a text
    is one token.  NULL and empty texts have none.  Repeated rows are counted each."""
    send_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        _count_batches(tokenizer_file, limit), f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 50,000-entry byte-level vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
