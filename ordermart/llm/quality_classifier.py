"""Text quality by votes of the most similar labelled documents.

A document is described by how often pairs of neighbouring character kinds occur in it, and by
how much of it repeats.  A truncated singular value decomposition of the labelled documents'
term matrix gives their latent-semantic vectors, which are broadcast; every document's cosine
with each of them is computed, block by block, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.labelled import labelled_sample
from ordermart.llm.wordhash import hash_words, slices, windows
from ordermart.llm.workers import send_package
from ordermart.sources.tables import read_table

LABELLED_ROWS = 6000
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK_ROWS = 256


def _character_kinds() -> np.ndarray:
    """Kind of each byte: small and capital letters, digits, other scripts, controls; every
    punctuation mark, the space and the line break are kinds of their own."""
    kinds = np.zeros(256, dtype=np.int64)
    kinds[128:], kinds[48:58], kinds[65:91], kinds[97:123] = 1, 2, 3, 4
    own = [b for b in (10, *range(32, 127)) if not chr(b).isalnum()]
    kinds[own] = np.arange(5, 5 + len(own))
    return kinds


_KINDS = _character_kinds()
_KIND_COUNT = int(_KINDS.max()) + 1
TERMS = _KIND_COUNT**2 + 2


def term_rates(raws: list[bytes]) -> np.ndarray:
    """One row per text: damped rates of all terms, per thousand characters or words."""
    counts = np.zeros((len(raws), TERMS))
    sizes = np.array([len(r) for r in raws])
    kinds = _KINDS[np.frombuffer(b"".join(raws), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(raws)), sizes)
    pairs = (owner[:-1] == owner[1:]) if len(owner) else np.zeros(0, bool)
    cells = (owner[:-1] * _KIND_COUNT**2 + kinds[:-1] * _KIND_COUNT + kinds[1:])[pairs]
    counts[:, :-2] = np.bincount(cells, minlength=len(raws) * _KIND_COUNT**2).reshape(len(raws), -1) / np.maximum(sizes, 1)[:, None]
    words, offsets = hash_words(raws)
    for i in range(len(raws)):
        own = words[offsets[i] : offsets[i + 1]]
        if len(own) > 3:
            runs = windows(own, 3)
            counts[i, -2] = (own[1:] == own[:-1]).mean()
            counts[i, -1] = 1 - len(np.unique(runs)) / len(runs)
    return np.log1p(1000 * counts)


class Neighbours(NamedTuple):
    """What is broadcast: the projection and the labelled documents' vectors."""

    weights: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_neighbours(rates: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Weigh terms by their rarity and keep the strongest latent dimensions."""
    rarity = np.log((1 + len(rates)) / (1 + (rates > 0).sum(axis=0))) + 1
    weighted = _unit(rates * rarity)
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    weights = rarity[:, None] * directions[:, : -DIMENSIONS - 1 : -1]
    return Neighbours(weights.astype(np.float32), _unit(rates @ weights).astype(np.float32), labels.astype(np.float32))


def vote(known: Neighbours, rates: np.ndarray) -> np.ndarray:
    """Share of label 1 among each row's nearest labelled documents, weighted by similarity."""
    scores = np.zeros(len(rates))
    vectors = _unit(rates.astype(np.float32) @ known.weights)
    nearest = min(NEIGHBOURS, len(known.labels))
    for first in range(0, len(rates), BLOCK_ROWS):
        cosines = vectors[first : first + BLOCK_ROWS] @ known.vectors.T
        top = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        weight = np.maximum(np.take_along_axis(cosines, top, axis=1), 1e-6).astype(np.float64) ** 8
        scores[first : first + BLOCK_ROWS] = (weight * known.labels[top]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(scores, 0, 1)


def _rates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, raws in slices(batch["text"].tolist()):
            yield pd.DataFrame({"label": batch["label"].iloc[first : first + len(raws)].to_numpy(),
                                "rates": [r.tobytes() for r in term_rates(raws).astype(np.float32)]})


def _score(known) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, raws in slices(batch["text"].tolist()):
                scores = vote(known.value, term_rates(raws))
                scores[[not r.strip() for r in raws]] = 0.0
                part = batch.iloc[first : first + len(raws)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "held_out": part["held_out"].to_numpy(), "score": scores})

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of them, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, score (0 to 1, higher is better) and
    predicted (1 from a score of 0.5 on).

    ``labels`` has doc_id and quality (0 or 1).  At most ``rows`` labelled documents, none of them
    held out, are learned from; only their texts count.  NULL, empty and blank texts score 0, and
    without any usable label every text does.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    send_package(spark)
    sample = labelled_sample(docs, labels, "quality", rows, ~held_out()).mapInPandas(_rates, "label int, rates binary").toPandas()
    rows_held = docs.select("doc_id", "text", held_out().alias("held_out"))
    if len(sample):
        rates = np.frombuffer(b"".join(sample["rates"]), dtype=np.float32).reshape(len(sample), TERMS).astype(np.float64)
        known = spark.sparkContext.broadcast(fit_neighbours(rates, sample["label"].to_numpy()))
        id_type = docs.schema["doc_id"].dataType.simpleString()
        scored = rows_held.mapInPandas(_score(known), f"doc_id {id_type}, held_out boolean, score double")
    else:
        scored = rows_held.select("doc_id", "held_out", F.lit(0.0).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
