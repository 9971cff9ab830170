"""Quality rules whose limits follow each language's and source's own documents.

All work is done by built-in functions on whole texts.  A word is a maximal run of characters
other than space and the control characters tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Measures that get a limit per group: the quantile that counts as usual, how many times its distance
# from the median is added, and the least distance, for groups whose documents are all alike.  Most
# documents repeat nothing, so only the highest hundredth shows how much repetition is usual.
MEASURES = {"symbol_share": (0.9, 4, 0.001), "repeat_share": (0.99, 2, 0.05), "dup_line_share": (0.99, 2, 0.05),
            "mean_word_chars": (0.9, 4, 0.1)}
SKETCH_SIZE = 2000  # ranks are then exact to about 0.2%
MIN_GROUP = 200


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Replace ``words`` by n_repeat_words: how many lie in a three-word window that the text
    holds twice or more.

    Windows are hashed and sorted as single numbers whose low bits are their positions; those
    that agree in the high bits are compared again on their full hashes.  The work is n log n
    in the words of a text.
    """
    docs = docs.withColumn("mask", F.expr("shiftleft(1L, length(bin(size(words)))) - 1")).withColumn("hashes", F.expr(
        "if(size(words) < 3, cast(array() as array<bigint>), transform(sequence(0, greatest(size(words) - 3, 0)),"
        " i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))")).drop("words")
    docs = docs.withColumn("ordered", F.expr(
        "sort_array(transform(hashes, (h, i) -> (h & ~mask) | cast(i as bigint)))"))
    docs = docs.withColumn("likely", F.expr(
        "sort_array(transform(filter(ordered, (x, i) -> coalesce(x & ~mask = get(ordered, i - 1) & ~mask, false)"
        " or coalesce(x & ~mask = get(ordered, i + 1) & ~mask, false)),"
        " x -> struct(get(hashes, cast(x & mask as int)) as h, cast(x & mask as int) as at)))")).drop("ordered", "hashes", "mask")
    docs = docs.withColumn("places", F.expr(
        "sort_array(transform(filter(likely, (x, i) -> coalesce(x.h = get(likely, i - 1).h, false)"
        " or coalesce(x.h = get(likely, i + 1).h, false)), x -> x.at))")).drop("likely")
    return docs.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(places, (p, i) -> least(3, coalesce(get(places, i + 1) - p, 3))), 0L, (n, x) -> n + x)")).drop("places")


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, lang, source, n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    lines = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")).alias("words"),
        (F.size(F.split("text", SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "").alias("lines"))
    counted = lines.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), "words")
    return repeated_windows(counted)


def usual_limits(measures: DataFrame) -> DataFrame:
    """Per language and source, the highest usual value of each measure: a high quantile
    plus a multiple of its distance from the median.

    Quantiles come from one KLL sketch per group and measure.  Where a group has fewer than
    200 documents, its language's merged sketches decide, and where those cover fewer, the
    merged sketches of all documents.
    """
    sketches = reliable_checkpoint(measures.groupBy("lang", "source").agg(
        F.count("*").alias("size"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]))

    def level(name: str, *keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            F.sum("size").alias("size"), *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
        limits = []
        for measure, (usual, times, least) in MEASURES.items():
            middle, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.5, usual))
            limits.append((high + times * F.greatest(high - middle, F.lit(least))).alias(measure))
        enough = (F.col("size") >= MIN_GROUP) | F.lit(not keys)
        return merged.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.when(enough, F.struct(*limits)).alias(name))

    return (level("own", "lang", "source")
            .join(level("language", "lang"), F.col("own_lang").eqNullSafe(F.col("language_lang")), "left")
            .join(F.broadcast(level("overall")), F.lit(True), "left")
            .select(F.col("own_lang").alias("lang"), F.col("own_source").alias("source"),
                    F.coalesce("own", "language", "overall").alias("limits")))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    Returns doc_id, the measures of ``text_measures`` without lang and source, base_failed and
    kept.  base_failed: fewer than 50 words, or more than half of them in repeated three-word
    windows; a NULL, empty or blank text therefore fails.  Other texts are kept unless a
    measure exceeds the limit of their own language and source.  NULL languages and sources
    are groups like any other; repeated rows are judged each.
    """
    measured = reliable_checkpoint(text_measures(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    words = F.greatest("n_words", F.lit(1))
    shares = measured.withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "mean_word_chars": F.col("word_chars") / words})
    limits = usual_limits(shares.filter(~F.col("base_failed"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    within = F.lit(True)
    for measure in MEASURES:
        within = within & (F.col(measure) <= F.col(f"limits.{measure}"))
    judged = shares.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
