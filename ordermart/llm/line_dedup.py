"""Removes passages that other documents hold already.

A text is cut into lines at line breaks, at the ends of sentences and, in long sentences, at
commas.  Lines are compared without the white space around them, so a passage is found whether
spaces, line breaks or empty lines stand between its sentences; a line break within a sentence
makes other lines.  Every three consecutive lines are hashed as one window; a window that an earlier document holds, or an earlier place of
the same document, is covered, and covered lines go.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.quality_rules import WHITE_SPACE
from ordermart.llm.rows import with_row_keys
from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

# A line ends before white space that holds a line break or follows a sentence, or a comma after
# 40 characters of one sentence.  The 40 are counted from a character other than white space, so
# that what stands before a sentence doesn't change where it is cut.
LINE_END = r"(?=\s)(?<=\S)(?:(?<=[.!?])|(?=[^\S\n]*+\n)|(?<=,)(?<=[^.!?\s][^.!?\n]{39,40}))"

# First and last lines of the runs that windows at the sorted places ``at`` cover.
COVERED_RUNS = """transform(arrays_zip(
    filter(at, (p, k) -> coalesce(p - get(at, k - 1) > 3, true)),
    filter(at, (p, k) -> coalesce(get(at, k + 1) - p > 3, true))), r -> struct(r['0'] as first, r['1'] + 2 as last))"""

# Lines of ``text``, each with the white space that follows it.
WHOLE_LINES = f"""transform(array(split(text, r'{LINE_END}')), parts -> transform(parts, (x, i) -> concat(
    if(i = 0, x, trim(LEADING '{WHITE_SPACE}' FROM x)), coalesce(regexp_extract(get(parts, i + 1), r'^\\s*+', 0), ''))))"""


def window_hashes(docs: DataFrame, order: DataFrame) -> DataFrame:
    """Per document: place (from ``order``, by row_key), hashes (of the windows, by the place of their first line) and
    again_at (the places of windows that it holds at an earlier place too).

    Each text is cut and hashed once: the hashes, eight bytes a line, are written to the shared
    checkpoint folder.
    """
    lines = docs.select("row_key", F.split(F.btrim("text", F.lit(WHITE_SPACE)), LINE_END + r"\s++").alias("lines"))
    hashes = lines.select("row_key", F.expr(
        "if(size(lines) < 3, null, transform(sequence(0, greatest(size(lines) - 3, 0)), i ->"
        " xxhash64(get(lines, i), get(lines, i + 1), get(lines, i + 2))))").alias("hashes"))
    repeats = hashes.select("row_key", "hashes", F.expr(
        "if(size(array_distinct(hashes)) = size(hashes), array(), transform(array(sort_array(transform(hashes, (h, i) -> struct(h as hash, i as at)))),"
        " o -> transform(filter(o, (x, i) -> coalesce(x.hash = get(o, i - 1).hash, false)), x -> x.at))[0])").alias("again_at"))
    return reliable_checkpoint(repeats.filter("hashes is not null").join(order, "row_key").drop("row_key"))


def remove_repeated_lines(docs: DataFrame, min_run_bytes: int = 0, stored: bool = False) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and n_lines_removed appended.

    Needs doc_id and text; all other columns pass through.  Documents count in the order of
    doc_id, those without one last: the first that holds a window keeps it.  Every row is a document
    of its own, also where a doc_id is missing or repeated.  A text of fewer than three lines has no
    window and stays as it is, as do NULL and empty texts; a text of which nothing remains
    becomes empty.  Runs of repeated lines of fewer than ``min_run_bytes`` stay.  ``stored`` is that of
    :func:`with_row_keys`.

    A window held by very many documents is reduced to its first document before the shuffle;
    the join back is one that adaptive execution splits where a window is frequent.
    """
    rows = with_row_keys(docs, stored)
    order = reliable_checkpoint(rows.select("row.doc_id", "row_key").orderBy(F.asc_nulls_last("doc_id"), "row_key").select(
        "row_key", F.monotonically_increasing_id().alias("place")))
    texts = window_hashes(rows.select("row_key", "row.text"), order)
    windows = texts.select("place", F.posexplode("hashes").alias("at", "hash"))
    shared = windows.groupBy(F.col("hash").alias("shared_hash")).agg(
        F.min("place").alias("first_place"), F.max("place").alias("last_place")).filter("first_place < last_place")
    later = windows.join(shared, F.col("hash") == F.col("shared_hash")).filter("place > first_place").select("place", "at").union(
        texts.select("place", F.explode("again_at")))
    covered = reliable_checkpoint(later.groupBy("place").agg(F.sort_array(F.collect_set("at")).alias("at")).join(order, "place")).select(
        "row_key", F.expr(COVERED_RUNS).alias("runs"))
    # The lines are bound once by an outer transform: a filter on the result may be pushed below
    # this projection, and must not bring a split of the text into the loop over its lines.
    long_runs = "runs" if not min_run_bytes else f"""filter(runs, r -> aggregate(slice(lines, r.first + 1, r.last - r.first + 1), 0,
        (n, x) -> n + octet_length(trim(BOTH '{WHITE_SPACE}' FROM x)) + 1) >= {min_run_bytes})"""
    cut = rows.join(covered, "row_key", "left").select("row", "runs", "row.text").select("row", F.expr(
        f"""if(runs is null or text is null, null, transform({WHOLE_LINES}, lines ->
            transform(array(flatten(transform({long_runs}, r -> sequence(r.first, r.last)))), gone ->
                struct(array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> get(lines, i)), '') as text,
                       size(gone) as removed))[0])[0])""").alias("cut"))
    return cut.select(
        *[F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(F.col("cut.text")).alias("text") if c == "text" else F.col("row")[c].alias(c)
          for c in docs.columns],
        F.coalesce("cut.removed", F.lit(0)).alias("n_lines_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"), stored=True)
