"""Near-duplicate documents by b-bit MinHash.

Every document's set of word shingles is sketched by 128 minima.  Five minima at a time make
25 band keys; documents that share one are candidates.  Two low bits of each minimum form a
256-bit signature whose equal bits, corrected for chance, estimate the similarity of a
candidate pair, and pairs near or above the threshold are confirmed on their full sets.

A pair at the threshold of 0.85 misses all bands with probability 4e-7, and its estimate falls
below the margin with probability 2e-4; at a threshold of 0.8 these are 5e-5 and 5e-4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.wordhash import hash_words, mix, shingles, slices
from ordermart.llm.workers import send_package
from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
MINIMA = 128
SIGNATURE_BITS = 2
CHANCE = 1 / 2**SIGNATURE_BITS
MARGIN = 0.15
BLOCK = 256

_FACTORS = np.random.default_rng(1).integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 128 hash functions over a non-empty set."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingle_set), 1024):
        np.minimum(least, np.multiply.outer(_FACTORS, shingle_set[i : i + 1024]).min(axis=1), out=least)
    return least


def pack_signature(least: np.ndarray) -> bytes:
    """The two low bits of every minimum, as two planes of 128 bits."""
    scrambled = mix(least)
    return b"".join(np.packbits((scrambled >> np.uint64(k)).astype(np.uint8) & 1).tobytes()
                    for k in range(SIGNATURE_BITS))


def estimate_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of signature ``one`` to each of ``many`` (rows of 4 words), corrected for
    minima that differ but agree in their low bits."""
    differ = one ^ many
    unequal = np.bitwise_count(differ[:, :2] | differ[:, 2:]).sum(axis=1)
    return (1 - unequal / MINIMA - CHANCE) / (1 - CHANCE)


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys ^ least[row : BANDS * BAND_ROWS : BAND_ROWS])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, raws in slices(batch["text"].tolist()):
            words, offsets = hash_words(raws)
            rows = []
            for i in range(len(raws)):
                found = shingles(words[offsets[i] : offsets[i + 1]], SHINGLE_WORDS)
                if len(found):
                    least = minima(found)
                    rows.append((len(found), int(np.bitwise_xor.reduce(found).view(np.int64)),
                                 int(np.sum(mix(found)).view(np.int64)), pack_signature(least), band_keys(least)))
                else:
                    rows.append((0, None, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_x", "set_s", "signature", "bands"])
            for name in ("text_key", "doc_id"):
                out.insert(0, name, batch[name].iloc[first : first + len(raws)].to_numpy())
            yield out


def _confirm_block(threshold: float):
    """Links that join up the documents of one group of candidates."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sides = rows["set_id"].to_numpy(), rows["block"].to_numpy()
        across = rows["low"].iloc[0] != rows["high"].iloc[0]
        sets: list[np.ndarray] = []
        for _, raws in slices(rows["text"].tolist()):
            words, offsets = hash_words(raws)
            sets += [shingles(words[offsets[i] : offsets[i + 1]], SHINGLE_WORDS) for i in range(len(raws))]
        sizes = np.array([len(s) for s in sets])
        signatures = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint64).reshape(len(rows), -1)
        bands = np.stack(rows["bands"].tolist())
        earlier = bands[:, : rows["band"].iloc[0]]
        group = np.arange(len(rows))
        links = []
        for i in range(len(rows) - 1):
            rest = np.arange(i + 1, len(rows))
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            rest = rest[(small >= threshold * large) & ((sides[rest] != sides[i]) | (not across))]
            if earlier.shape[1]:  # a pair is looked at in the first band that it shares
                rest = rest[~(earlier[rest] == earlier[i]).any(axis=1)]
            likely = estimate_similarity(signatures[i], signatures[rest])
            order = np.argsort(-likely, kind="stable")
            for j in rest[order][likely[order] >= threshold - MARGIN]:
                if group[i] == group[j]:
                    continue
                a, b = (sets[i], sets[j]) if sizes[i] <= sizes[j] else (sets[j], sets[i])
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                if 100 * shared >= round(100 * threshold) * (len(a) + len(b) - shared):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs doc_id, of any type that can be ordered, and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_shingles (size of its set of five-word shingles), component_id (the smallest
    doc_id that links lead to, itself included) and kept (true for that document).  A text of
    fewer than five words is one shingle; NULL, empty and blank texts have none and link with
    nothing.  Rows that share a doc_id are documents of their own.  A row without doc_id joins a group but
    never represents one that has an id; a group without any id has a NULL component_id.

    Equal sets are first reduced to one document, by an aggregate that combines before the
    shuffle.  Large groups of candidates are dealt out as pairs of blocks of a few hundred
    documents, each of which returns only links that join up documents, never all its pairs.
    """
    send_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    # As text, ids keep all their digits in batches that hold a NULL.
    sketches = reliable_checkpoint(texts.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _sketch, "doc_id string, text_key long, n_shingles long, set_x long, set_s long, signature binary, bands array<long>").withColumn(
        "doc_id", F.col("doc_id").cast(id_type)))
    same = ["set_x", "set_s", "n_shingles"]
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key"))
    sets = reliable_checkpoint(sketches.filter("n_shingles > 0").groupBy(*same).agg(
        smallest.alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature"),
        F.first("bands").alias("bands")).withColumn("set_id", F.monotonically_increasing_id()))

    member = sets.select("set_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = member.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members")).filter("size > 1")
    first = F.min(F.struct("band", "bucket")).alias("first")  # bands with the same documents are looked at once
    buckets = buckets.groupBy("size", "members").agg(first).select("size", "first.*")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    candidates = reliable_checkpoint(member.join(buckets, ["band", "bucket"]).select(
        "band", "bucket", "set_id", blocks.alias("blocks"), F.pmod(F.xxhash64("set_id"), blocks).cast("int").alias("block")))
    wanted = candidates.select("set_id").distinct().join(
        sets.select("set_id", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_text"), "signature", "bands"), "set_id")
    wanted = wanted.join(texts, F.col("first_id").eqNullSafe(F.col("doc_id")) & (F.col("first_text") == F.col("text_key")))
    wanted = wanted.select("set_id", "signature", "bands", "text").dropDuplicates(["set_id"])
    dealt = candidates.join(wanted, "set_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("band", "bucket", "set_id", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"), "signature", "bands", "text")
    links = dealt.groupBy("band", "bucket", "low", "high").applyInPandas(_confirm_block(threshold), "a long, b long")

    groups = reliable_checkpoint(connected_components(links).join(sets.select(F.col("set_id").alias("node"), "first"), "node"))
    named = groups.join(groups.groupBy("component").agg(F.min("first").alias("least")), "component").select(
        F.col("node").alias("set_id"), "least")
    labelled = sets.join(named, "set_id", "left").filter("copies > 1 or least is not null").select(
        *same, F.coalesce("least", "first")["doc_id"].alias("component"))
    return sketches.join(labelled, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups (similarity 0.85 or more) of all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
