"""Fingerprints of whole texts from the phrases that a Lempel-Ziv parse finds in them.

A text is parsed into dictionary phrases, each the longest phrase known so far and one more
character.  Texts that would compress well together have many phrases in common, whatever
their words, so the smallest hashes of a text's phrase set tell how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.wordhash import mix
from ordermart.llm.workers import send_package
from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

REPLACED_SHARE = 4  # the edited text has another last quarter
BINS = 128
CHANCE = 1 / 255  # smallest hashes that differ still agree in their kept byte
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BIN_STARTS = np.append(np.arange(BINS, dtype=np.uint64) << np.uint64(57), np.uint64(2**64 - 1))

MEASURES = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def add_phrases(root: dict, node: dict, text: str) -> tuple[dict, list[int], list[dict]]:
    """Parse ``text`` on from ``node`` of the tree of known phrases, and add each new phrase to it.

    Returns the node reached, where in ``text`` new phrases end and the nodes that they hang from.
    """
    ends, parents = [], []
    for at, char in enumerate(text, 1):
        if char in node:
            node = node[char]
        else:
            node[char] = {}
            parents.append(node)
            ends.append(at)
            node = root
    return node, ends, parents


def phrase_hashes(text: str, ends: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of ``text`` that end at ``ends`` and follow one another from its start."""
    if not len(ends):
        return np.empty(0, dtype=np.uint64)
    codes = np.frombuffer(text[: ends[-1]].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate((ends[:1] * 0, ends[:-1]))
    sizes = ends - starts
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _BASE))
    values = (codes + np.uint64(1)) * powers[np.arange(len(codes)) - np.repeat(starts, sizes)]
    return mix(np.add.reduceat(values, starts))


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """One byte for each of 128 ranges of hash values, taken from the smallest phrase hash in it; 0 where
    there is none."""
    hashes = np.sort(hashes)
    at = np.searchsorted(hashes, _BIN_STARTS)
    used = at[:-1] < at[1:]
    out = np.zeros(BINS, dtype=np.uint8)
    out[used] = mix(hashes[at[:-1][used]]) % np.uint64(255) + np.uint64(1)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common phrases, from 0 to 1; texts without phrases are alike."""
    used = np.count_nonzero(one | other)
    equal = 1 - np.count_nonzero(one != other) / used if used else 1.0
    return max(0.0, (equal - CHANCE) / (1 - CHANCE))


class ParsedText:
    """A text with its fingerprint, and the phrases of the part that its edited text keeps."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.kept = len(self.text) - len(self.text) // REPLACED_SHARE
        self.root: dict = {}
        self.node, ends, _ = add_phrases(self.root, self.root, self.text[: self.kept])
        self.end = ends[-1] if ends else 0
        self.hashes = phrase_hashes(self.text, np.array(ends, dtype=np.int64))
        rest = self.text[self.kept :]
        _, ends, parents = add_phrases(self.root, self.node, rest)
        for end, parent in zip(ends, parents):  # the tree goes back to the kept part
            del parent[rest[end - 1]]
        self.fingerprint = self._fingerprint(self.text, ends)

    def _fingerprint(self, text: str, ends: list[int]) -> np.ndarray:
        """Fingerprint of the kept part and of phrases that end at ``ends`` behind it."""
        further = np.array(ends, dtype=np.int64) + (self.kept - self.end)
        return fingerprint(np.concatenate((self.hashes, phrase_hashes(text[self.end :], further))))

    def compared(self, following: ParsedText) -> tuple:
        """Values of MEASURES, given the document that follows this one.  Call it once: it
        uses up the tree of phrases."""
        rest = following.text[: len(self.text) - self.kept]
        edited = self.text[: self.kept] + rest
        other = self._fingerprint(edited, add_phrases(self.root, self.node, rest)[1])
        return (len(self.text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                self.fingerprint.tobytes().hex(), other.tobytes().hex(),
                likeness(self.fingerprint, other), likeness(self.fingerprint, following.fingerprint))


def _compare_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare every document of a sorted partition with the next.  The last one waits for the
    next partition, so its text and that of the first are returned as they are."""
    part = TaskContext.get().partitionId()
    last_id, last, nothing = None, None, (None,) * 6
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            current = ParsedText(text)
            if last is None:
                rows.append((None, *nothing, part, "first", current.text))
            else:
                rows.append((last_id, *last.compared(current), part, None, None))
            last_id, last = doc_id, current
        yield _frame(rows)
    if last is not None:
        yield _frame([(last_id, *nothing, part, "last", last.text)])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["doc_id", *[c.split()[0] for c in MEASURES.split(", ")], "part", "edge", "text"]
    return pd.DataFrame(rows, columns=names, dtype=object)


def _compare_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc_id, *ParsedText(text).compared(ParsedText(following)), None, None, None)
                for doc_id, text, following in zip(batch["doc_id"], batch["text"], batch["next_text"])]
        yield _frame(rows).drop(columns=["part", "edge", "text"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and with the next document.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_chars, edited_sha256 (of the text whose last quarter is replaced by the beginning of the
    next document), fingerprint and edited_fingerprint (hexadecimal), near_edited and
    near_next (estimated shares of common phrases, from 0 to 1).  The next document is that of the next
    doc_id, and the first one after the last; rows without doc_id come last, and equal ids are ordered by
    a hash of their texts.  NULL texts count as empty.  An empty table gives an empty one.

    The texts are sorted across the cluster once and compared as they stream by.  Only the first and
    last text of each partition are written, to be matched with those of its neighbours.
    """
    send_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    found = reliable_checkpoint(ordered.mapInPandas(
        _compare_in_order, f"doc_id {id_type}, {MEASURES}, part int, edge string, text string"))
    firsts = found.filter("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    parts = firsts.select(F.col("next_part").alias("part"))  # one small row per partition
    following = parts.withColumn("next_part", F.lead("part").over(Window.orderBy("part"))).join(
        F.broadcast(parts.agg(F.min("part").alias("first_part")))).select(
        "part", F.coalesce("next_part", "first_part").alias("next_part"))
    edges = found.filter("edge = 'last'").select("part", "doc_id", "text").join(following, "part").join(firsts, "next_part")
    return found.filter("edge is null").drop("part", "edge", "text").union(
        edges.select("doc_id", "text", "next_text").mapInPandas(_compare_pairs, f"doc_id {id_type}, {MEASURES}"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of all documents."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
