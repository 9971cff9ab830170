"""Personal data in texts: fixed recognisers, and identifiers found by their context.

E-mail and network addresses, card and phone numbers are recognised by their form.  They are also
the seeds of a bootstrap, as are long hexadecimal keys: the words before them become patterns, patterns are scored by how
many of the identifiers they precede are known, and identifiers after high-scoring patterns
become known in turn.  All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.session import reliable_checkpoint
from ordermart.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep the search linear; they don't change what matches.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Anything with a digit that could identify someone.
    "other": r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z@._+-]*+[0-9])[A-Za-z0-9](?:[A-Za-z0-9@._+-]*[A-Za-z0-9])?",
}

# A secret key by its form; it only counts where its context is trusted.
KEY_FORM = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"

CONTEXT_CHARS = 80  # read before a match, or all of it where that holds no two whole words
CONTEXT_WORDS = 2
ROUNDS = 3
MIN_SEEDS = 5
MIN_SCORE = 0.8


def _context(gap: Column) -> Column:
    """The end of the text before a match, with at least two whole words if it has them."""
    near = F.right(gap, F.lit(CONTEXT_CHARS))
    return F.when(near.rlike(r"\s\S+\s+\S+\s*$"), near).otherwise(gap)


def _found(kind: str) -> Column:
    """Matches of one form in ``text``, each with the length of the text between it and the match
    before, and with the end of that text."""
    form = F.lit(FORMS[kind])
    present = F.contains("text", F.lit("@")) if kind == "email" else F.col("text").rlike("[0-9]")
    matches = F.zip_with(
        F.regexp_extract_all("text", form, F.lit(0)), F.split("text", FORMS[kind]),
        lambda value, gap: F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.length(gap).alias("gap"),
                                    _context(gap).alias("before")))
    return F.when(present, F.filter(matches, lambda m: m["value"].isNotNull()))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match holds up: address parts of at most 255, 13 to 19 digits with a right check
    digit, 9 to 15 digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    check = F.aggregate(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))), F.lit(0),
        lambda total, i: total + F.when(
            i % 2 == 0, F.substring(digits, size - i + 1, F.lit(1)).cast("int") * 2 % 10
            + F.floor(F.substring(digits, size - i + 1, F.lit(1)).cast("int") / 5).cast("int")).otherwise(
            F.substring(digits, size - i + 1, F.lit(1)).cast("int")))
    return (F.when(kind == "ip", value.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$"))
            .when(kind == "card", F.when(size.between(13, 19), check % 10 == 0).otherwise(False))
            .when(kind == "phone", size.between(9, 15)).otherwise(True))


def located_matches(texts: DataFrame) -> DataFrame:
    """(text_key, kind, value, pattern, begins, ends) of all matches of all forms that hold up.

    ``texts`` has text_key and text.  Positions are code points, the end exclusive; the pattern is
    the last two words before the match, or more if it takes more to reach one with a letter.
    """
    found = texts.select("text_key", F.array(*[_found(k) for k in FORMS]).alias("found")).select(
        "text_key", F.flatten(F.filter("found", lambda f: f.isNotNull())).alias("found")).filter(F.size("found") > 0)
    # One text's matches are few next to its characters, and each text counts once.
    found = reliable_checkpoint(found.select("text_key", F.posexplode("found").alias("at", "match")).dropDuplicates(["text_key", "at"]))
    in_text = Window.partitionBy("text_key", "match.kind").orderBy("at")
    size = F.length("match.value")
    placed = found.withColumn("ends", F.sum(F.col("match.gap") + size).over(in_text))
    words = F.filter(F.split(F.lower("match.before"), r"\s+"), lambda w: w != "")
    placed = placed.filter(_valid(F.col("match.kind"), F.col("match.value"))).withColumn("words", F.reverse(words))
    length = F.greatest(F.lit(CONTEXT_WORDS), F.array_position(F.transform("words", lambda w: w.rlike(r"\p{L}")), F.lit(True)).cast("int"))
    return placed.select(
        "text_key", "match.kind", "match.value", F.array_join(F.reverse(F.slice("words", F.lit(1), length)), " ").alias("pattern"),
        (F.col("ends") - size).alias("begins"), "ends")


def trusted_patterns(instances: DataFrame) -> DataFrame:
    """Patterns (one column) whose identifiers are known with a score of 0.8 or more.

    ``instances`` has pattern, value and seed (whether a recogniser knows the value).  Patterns
    and values form a graph that is scored in three rounds: a pattern by the mean score of its
    values, a value by its best pattern, seeds always by 1.  A pattern needs five different seeds.
    """
    graph = reliable_checkpoint(instances.filter("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    enough = graph.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).filter(F.col("seeds") >= MIN_SEEDS).select("pattern")
    graph = reliable_checkpoint(graph.join(enough, "pattern").withColumn("score", F.col("seed").cast("double")))
    for _ in range(ROUNDS):
        patterns = graph.groupBy("pattern").agg(F.avg("score").alias("pattern_score"))
        values = graph.join(patterns, "pattern").groupBy("value").agg(F.max("pattern_score").alias("best"))
        graph = reliable_checkpoint(graph.join(values, "value").select(
            "pattern", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("score")))
    return graph.groupBy("pattern").agg(F.avg("score").alias("score")).filter(F.col("score") >= MIN_SCORE).select("pattern")


def _listed(spans: Column) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["begins"], s["ends"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, the counts n_email, n_ip, n_card and n_phone, base_sha256 (of the list of
    these spans, each kind:start:end) and spans (that list with the identifiers found by context,
    of kind "other", at its end).  Positions count code points.  NULL and empty texts hold
    nothing; repeated rows give repeated results.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text", F.length("text")))
    located = reliable_checkpoint(located_matches(texts.select("text_key", "text")))
    order = F.array_position(F.array(*[F.lit(k) for k in FORMS]), F.col("kind"))
    span = F.struct(order.alias("order"), "begins", "ends", "kind")
    base = located.filter("kind <> 'other'").groupBy("text_key").agg(F.collect_list(span).alias("base"))
    others = located.filter("kind = 'other'").join(base, "text_key", "left").filter(~F.coalesce(
        F.exists("base", lambda b: (b["begins"] < F.col("ends")) & (b["ends"] > F.col("begins"))), F.lit(False))).drop("base")
    patterns = trusted_patterns(located.filter("kind <> 'other'").select("pattern", "value", F.lit(True).alias("seed")).union(
        others.select("pattern", "value", F.col("value").rlike(KEY_FORM))))
    added = others.join(patterns, "pattern", "left_semi").groupBy("text_key").agg(F.collect_list(span).alias("added"))
    spans = reliable_checkpoint(base.join(added, "text_key", "full")).withColumnRenamed("text_key", "spans_key")
    none = F.array().cast(spans.schema["base"].dataType)
    joined = texts.select("doc_id", "text_key").join(spans, F.col("text_key") == F.col("spans_key"), "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return joined.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                         _listed(F.concat("base", "added")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, folder, "documents"))
