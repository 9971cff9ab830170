"""Groups the spelling variants of a corpus's words: words one letter apart, led by the most frequent.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Near
words are found by composing finite-state machines: an acceptor of the vocabulary, a transducer that
makes one edit, and the acceptor again.  The composed machine is split by its initial states.  Near
words agree in all letters before the edit and all behind it, so words are dealt out by the half in
which they must agree, and each deal is a machine of its own that accepts the other half.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.wordhash import mix
from ordermart.llm.workers import send_package
from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10
TYPO_ONE_IN = 31
TASK_ROWS = 200_000

_END = 0  # the label that ends a word


class Acceptor:
    """Minimal acceptor of a sorted list of words, each with the initial state it belongs to.

    ``starts`` holds for every node of the words' prefix tree its first word; ``state`` its state in the
    acceptor, which nodes share that accept the same endings.  Edges are those of the states; ``skip`` is the
    number of words that a state accepts before those of the edge, so a path through the acceptor adds
    up to the number of its word.
    """

    def __init__(self, initial: np.ndarray, words: list[str]):
        width = max(map(len, words)) + 1
        letters = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
        endings = np.zeros((width + 1, len(words)), dtype=np.uint64)
        for d in range(width - 1, -1, -1):
            endings[d] = np.where(letters[:, d] == _END, np.uint64(1), mix(endings[d + 1] * np.uint64(31) + letters[:, d]))
        new = np.diff(initial, prepend=-1) != 0
        starts, accepts, parents, labels, first = [], [], [], [], 0
        for d in range(width):
            at = np.flatnonzero(new)
            starts.append(at)
            accepts.append(np.add.reduceat(mix(endings[d]), at))
            node = np.cumsum(new) - 1 + first
            first += len(at)
            new = new | (np.diff(letters[:, d].astype(np.int64), prepend=-1) != 0)
            parents.append(node[new])
            labels.append(letters[new, d])
        starts.append(np.flatnonzero(new))  # behind the end of every word
        accepts.append(np.zeros(len(starts[-1]), dtype=np.uint64))
        self.starts = np.concatenate(starts)
        _, known, self.state = np.unique(np.concatenate(accepts), return_index=True, return_inverse=True)
        # Edge e leads to the node number len(starts[0]) + e.
        self.parent, self.label = np.concatenate(parents), np.concatenate(labels).astype(np.int64)
        self.child = np.arange(len(self.parent)) + len(starts[0])
        kept = np.flatnonzero(known[self.state[self.parent]] == self.parent)
        order = kept[np.argsort(self.state[self.parent[kept]] * 2**21 + self.label[kept], kind="stable")]
        self.key = self.state[self.parent[order]] * 2**21 + self.label[order]
        self.target = self.state[self.child[order]]
        self.skip = self.starts[self.child[order]] - self.starts[self.parent[order]]
        self.first_edge = np.searchsorted(self.key, np.arange(len(known) + 1) * 2**21)


def _repeat(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the item and number within it, for ``counts`` repetitions of each item."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def near_pairs(initial: np.ndarray, words: list[str], open_end: np.ndarray) -> np.ndarray:
    """Pairs (i, j) of ``words`` with equal initial state that are one edit apart, each pair once.

    Words must be sorted by initial state and then by their letters, without repeats.  Where ``open_end`` is
    false for an initial state, a letter added behind the whole of a word doesn't count.
    """
    a = Acceptor(initial, words)
    inner = np.flatnonzero(a.label != _END)
    # Replace: two edges leave one node.  The machine goes on from both of their targets.
    siblings = np.searchsorted(a.parent[inner], a.parent[inner], side="right") - np.arange(len(inner)) - 1
    item, number = _repeat(siblings)
    one, two = a.child[inner[item]], a.child[inner[item + number + 1]]
    # Insert: one word reads a letter and the other doesn't, and then reads another letter.
    short, long = a.parent[inner], a.child[inner]
    closed = ~open_end[initial[a.starts[short]]]
    x = np.concatenate((a.state[one], a.state[short]))
    y = np.concatenate((a.state[two], a.state[long]))
    i, j = np.concatenate((a.starts[one], a.starts[short])), np.concatenate((a.starts[two], a.starts[long]))
    other_than = np.concatenate((np.full(len(one), -1), a.label[inner]))
    no_end = np.concatenate((np.zeros(len(one), dtype=bool), closed))
    found = [np.empty((0, 2), dtype=np.int64)]
    while len(x):  # both read the same letter
        item, number = _repeat(a.first_edge[x + 1] - a.first_edge[x])
        edge = a.first_edge[x[item]] + number
        label = a.key[edge] & (2**21 - 1)
        wanted = y[item] * 2**21 + label
        match = np.minimum(np.searchsorted(a.key, wanted), len(a.key) - 1)
        ok = (a.key[match] == wanted) & (label != other_than[item]) & ~((label == _END) & no_end[item])
        item, edge, match, label = item[ok], edge[ok], match[ok], label[ok]
        i, j = i[item] + a.skip[edge], j[item] + a.skip[match]
        done = label == _END
        found.append(np.stack((i[done], j[done]), axis=1))
        x, y, i, j = a.target[edge[~done]], a.target[match[~done]], i[~done], j[~done]
        other_than, no_end = np.full(len(x), -1), np.zeros(len(x), dtype=bool)
    return np.concatenate(found)


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of ``rows`` with near ones among them: how many, and the most frequent."""
    out = []
    for (size, low, high), part in rows.groupby(["size", "low", "high"]):
        behind = max(size - high, 0)  # letters behind the open part, in which near words agree
        words = part["word"].tolist()
        fixed = [w[:low] + " " + w[len(w) - behind :] for w in words]
        opened = [w[low : len(w) - behind] for w in words]
        part = part.assign(fixed=fixed, opened=opened).sort_values(["fixed", "opened"], kind="stable")
        initial = (part["fixed"] != part["fixed"].shift()).cumsum().to_numpy() - 1
        pairs = near_pairs(initial, part["opened"].tolist(), np.full(initial[-1] + 1, high > size))
        word, n = part["word"].to_numpy(), part["n"].to_numpy()
        longer = part["word"].str.len().to_numpy() > size
        pairs = pairs[~(longer[pairs[:, 0]] & longer[pairs[:, 1]])]  # those are dealt out by their own length
        both = np.concatenate((pairs, pairs[:, ::-1]))
        out.append(pd.DataFrame({"word": word[both[:, 0]], "near": word[both[:, 1]], "near_n": n[both[:, 1]]}))
    found = pd.concat(out).sort_values(["word", "near_n", "near"], ascending=[True, False, True], kind="stable")
    groups = found.groupby("word", sort=False)
    return groups.first().assign(n_near=groups.size()).reset_index()[["word", "n_near", "near", "near_n"]]


def count_words(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text) with how often they occur.

    A word is a run of letters with A-Z lowered.  In about one occurrence of 31, chosen by a checksum of doc_id
    and word, a letter is missing, so that every corpus holds spelling variants whose right form is known.
    """
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(
        F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0))).alias("run"))
    runs = runs.withColumn("sum", F.crc32(F.concat("doc", F.lit(":"), "run")))
    at = (F.col("sum") % F.length("run")).cast("int")
    word = F.when(F.col("sum") % TYPO_ONE_IN == 0, F.concat(
        F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))).otherwise(F.col("run"))
    return runs.select(word.alias("word")).filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))


def deal_words(words: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``words`` dealt out so that all near ones meet: a row for each length ``size`` of the shorter of two near words
    and each part ``low`` to ``high`` of its letters that may hold the edit; ``deal`` hashes the other letters.

    At first the parts are halves.  Where more than ``task_rows`` words agree in the other letters, the part is
    halved again until few enough do; a part of one letter has no more words than there are letters.
    """
    size, half = F.col("size"), F.floor(F.col("size") / 2).cast("int")
    rows = words.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")).withColumn(
        "part", F.explode(F.array(F.struct(F.lit(0).alias("low"), half.alias("high")),
                                  F.struct(half.alias("low"), (size + 1).alias("high"))))).select("word", "n", "size", "part.*")
    deal = F.expr("xxhash64(size, low, high, substring(word, 1, low), right(word, size - high))").alias("deal")
    dealt, done = rows.select("*", deal), None
    while True:
        crowded = reliable_checkpoint(dealt.filter("high - low > 1").groupBy("deal").count().filter(F.col("count") > task_rows).select("deal"))
        if crowded.isEmpty():
            return dealt if done is None else done.unionByName(dealt)
        few = dealt.join(F.broadcast(crowded), "deal", "left_anti")  # one row for each task_rows words at most
        done = few if done is None else done.unionByName(few)
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        split = dealt.join(F.broadcast(crowded), "deal", "left_semi").drop("deal").withColumn("part", F.explode(F.array(
            F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))))
        dealt = reliable_checkpoint(split.select("word", "n", "size", "part.*").select("*", deal))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): the last form that forms lead to.

    A form is several times as frequent as its word, so chains are short.  Each pass doubles the steps taken.
    """
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = reliable_checkpoint(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def group_spellings(words: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The usual form of every word of ``words`` (word, n; each word once, none NULL or empty).

    A word's form is the most frequent near word (of equal ones the first in the order of letters), if it is at
    least ten times as frequent as the word itself.  Returns word, form (NULL if none), root (the form's form and so
    on to the last; the word itself if it has no form), n, n_near (number of near words) and form_n.  Each pair
    of near words is found in one place only, and no word has more near ones than its letters allow.
    """
    send_package(words.sparkSession)
    words = reliable_checkpoint(words.select("word", "n"))
    tasks = 4 * words.count() // task_rows + 1
    near = deal_words(words, task_rows).withColumn("task", F.pmod("deal", F.lit(tasks))).drop("deal").groupBy("task").applyInPandas(
        _near_words, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = reliable_checkpoint(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = follow_forms(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling groups of all words of seven letters or more that the documents hold at least twice."""
    words = count_words(read_table(spark, folder, "documents"))
    return group_spellings(words.filter(F.col("n") >= MIN_COUNT))
