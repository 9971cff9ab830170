"""Toxicity categories by a chain of classifiers.

The chain predicts one category after the other.  Each link is a logistic regression on the
words of a text and on the probabilities that the earlier links give.  For training, those
probabilities come from models that did not see the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.labelled import labelled_sample
from ordermart.llm.wordhash import hash_words, slices
from ordermart.llm.workers import send_package
from ordermart.sources.tables import read_table

LABELLED_ROWS = 10_000
FEATURES = 300
FOLDS = 3
PREFIX_BYTES = (4, 5, 6)

# Words by which labelled toxic documents are assigned to a category for training.
CATEGORIES = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
}


class Chain(NamedTuple):
    """Features, sorted, and per link the weights of features, earlier links and intercept."""

    features: np.ndarray
    links: list[np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, target: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights (the last one is the intercept) of an L2-penalised logistic regression."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(12):
        chance = _sigmoid(rows @ weights)
        slope = rows.T @ (chance - target) + ridge * weights
        curve = (rows * np.maximum(chance * (1 - chance), 1e-6)[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict_link(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(rows @ weights[:-1] + weights[-1])


def telling_features(docs: Sequence[np.ndarray], target: np.ndarray, count: int = FEATURES) -> np.ndarray:
    """The ``count`` features whose presence says most about ``target``."""
    features, place = np.unique(np.concatenate(docs), return_inverse=True)
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    seen = np.bincount(place, minlength=len(features))
    seen_in = np.bincount(place, weights=target[owner], minlength=len(features))
    share = target.mean()
    strength = np.abs(seen_in - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    return np.sort(features[np.argsort(-strength, kind="stable")[:count]])


def presence(docs: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """One row per document: 1 where it holds a feature."""
    rows = np.zeros((len(docs), len(features)))
    if len(features):
        found = np.concatenate(docs) if len(docs) else features[:0]
        owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        at = np.minimum(np.searchsorted(features, found), len(features) - 1)
        hit = features[at] == found
        rows[owner[hit], at[hit]] = 1
    return rows


def fit_chain(docs: Sequence[np.ndarray], targets: Sequence[np.ndarray]) -> Chain:
    """Fit the links in order; later ones see out-of-fold probabilities of earlier ones."""
    features = telling_features(docs, targets[-1].astype(float))
    rows, fold, links = presence(docs, features), np.arange(len(docs)) % FOLDS, []
    for target in targets:
        links.append(fit_logistic(rows, target))
        unseen = np.empty(len(docs))
        for k in range(FOLDS):
            unseen[fold == k] = predict_link(rows[fold == k], fit_logistic(rows[fold != k], target[fold != k]))
        rows = np.column_stack([rows, unseen])
    return Chain(features, links)


def predict_chain(chain: Chain, docs: Sequence[np.ndarray]) -> np.ndarray:
    """One column of probabilities per link."""
    rows = presence(docs, chain.features)
    for weights in chain.links:
        rows = np.column_stack([rows, predict_link(rows, weights)])
    return rows[:, len(chain.features) :]


def word_features(raws: list[bytes]) -> list[np.ndarray]:
    """Distinct hashes of each text's words and of their beginnings."""
    words, offsets = hash_words(raws, PREFIX_BYTES)
    return [words[offsets[i] : offsets[i + 1]].ravel() for i in range(len(raws))]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, raws in slices(batch["text"].tolist()):
            part = batch.iloc[first : first + len(raws)]
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "label": part["label"].to_numpy(),
                                "features": [np.unique(f).tobytes() for f in word_features(raws)]})


def _predict(chain, names: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, raws in slices(batch["text"].tolist()):
                out = pd.DataFrame(predict_chain(chain.value, word_features(raws)), columns=names)
                out.insert(0, "doc_id", batch["doc_id"].iloc[first : first + len(raws)].to_numpy())
                yield out

    return predict


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: Mapping[str, Sequence[str]] = CATEGORIES,
                   rows: int = LABELLED_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, one probability per category, toxic_probability
    and toxic (a probability of 0.5 or more).

    ``labels`` has doc_id and toxic (0 or 1).  At most ``rows`` labelled documents are learned
    from.  A labelled toxic document belongs to a category if it holds one of its words; the last
    link learns the label itself.  NULL, empty and blank texts hold no word and get the
    probabilities of such a text; without labels of both kinds all probabilities are 0.
    """
    spark = docs.sparkSession
    send_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = labelled_sample(docs, labels, "toxic", rows).mapInPandas(
        _features, f"doc_id {id_type}, label int, features binary").toPandas().sort_values("doc_id", kind="stable")
    names = [*categories, "toxic_probability"]
    toxic = (sample["label"].to_numpy() == 1).astype(float)
    if 0 < toxic.sum() < len(toxic):
        held = [np.frombuffer(f, dtype=np.uint64) for f in sample["features"]]
        targets = []
        for words in categories.values():
            telling = np.sort(hash_words([w.encode() for w in words])[0])
            targets.append(toxic * presence(held, telling).any(axis=1))
        chain = spark.sparkContext.broadcast(fit_chain(held, [*targets, toxic]))
        scored = docs.select("doc_id", "text").mapInPandas(
            _predict(chain, names), f"doc_id {id_type}, " + ", ".join(f"{n} double" for n in names))
    else:
        scored = docs.select("doc_id", *[F.lit(0.0).alias(n) for n in names])
    return scored.withColumn("toxic", F.col("toxic_probability") >= 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
