"""CSV files in a landing folder.

``read_landing_csv`` uses Spark's CSV source for files that share one
header layout: columns are taken by position (Spark checks the header
names against the schema), with an explicit schema so no inference pass
runs, or with ``infer=True`` as an exploratory read would.

``landed_lines`` serves folders whose headers drift (added, missing or
reordered columns): it numbers every file's lines, giving the
``(file_id, line_no, line)`` layout that :mod:`ordermart.sources.landed_text`
parses with each file's own header.  ``landed_records`` does the same for files whose
quoted fields hold line breaks.  Large files are read in several splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.operators.clean import OPTIONAL_RAW_COLUMNS, RAW_COLUMNS
from ordermart.session import reliable_checkpoint

# The ten base columns of a landed file; files that also carry COUNTRY are read
# with RAW_SCHEMA_WITH_COUNTRY.
RAW_SCHEMA = ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS)
RAW_SCHEMA_WITH_COUNTRY = ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS + OPTIONAL_RAW_COLUMNS)

CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_landing_csv(spark: SparkSession, path: str, schema: str | None = RAW_SCHEMA,
                     infer: bool = False, **options: str) -> DataFrame:
    """Read landed CSV files; adds ``source_file``, the path of each row's file."""
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **options})
    if infer:
        reader = reader.option("inferSchema", "true")
    elif schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path).withColumn("source_file", F.input_file_name())


def text_lines(read: DataFrame) -> DataFrame:
    """Lines of text files with the file and the split that each came from.

    ``read`` is what ``read.text`` or ``readStream.text`` returns for ``lineSep`` of a line feed.
    """
    return read.select(F.input_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
                       F.col("_metadata.file_size").alias("size"), F.col("value").alias("line"))


def _numbered(lines: DataFrame) -> DataFrame:
    """``text_lines`` of whole files with line_no, the place of each line in its file, from 1."""
    read = reliable_checkpoint(lines.withColumn("place", F.monotonically_increasing_id()))
    # The lines of one split have consecutive places, and the splits of a file follow by their start.
    splits = read.groupBy("file_name", "start").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return read.join(splits, ["file_name", "start"]).select(
        "file_name", "start", "size", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def _with_ids(lines: DataFrame, file_ids: DataFrame | None) -> DataFrame:
    if file_ids is None:
        lines = lines.withColumn("file_id", F.xxhash64("file_name"))
    else:
        lines = lines.join(file_ids.select("file_name", "file_id"), "file_name")
    return lines.select("file_id", F.col("line_no").cast("int").alias("line_no"), "line")


def numbered_lines(lines: DataFrame, file_ids: DataFrame | None = None) -> DataFrame:
    """``(file_id, line_no, line)`` of ``text_lines`` that hold whole files.

    ``file_ids`` maps ``file_name`` (the file's path) to ``file_id``; without
    it the id is a 64-bit hash of the path.
    """
    return _with_ids(_numbered(lines), file_ids)


def landed_lines(spark: SparkSession, path: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Numbered lines of every file under ``path``: ``(file_id, line_no, line)``."""
    return numbered_lines(text_lines(spark.read.text(path, lineSep="\n")), file_ids)


# Whether a quoted field is open after a line depends on whether one was open before it.  Every line is
# therefore a function from one to the other, (after_closed, after_open), and functions combine in any
# grouping: first within the splits of a file, then over its splits.

def _open_after(opened: bool) -> Column:
    """Whether ``line`` ends within a quoted field, if it starts in one (``opened``) or starts a record.

    A quote opens a field only as its first character.  A quote right after a closing one is an
    escaped quote, so it opens the field again.
    """
    parts = F.split("line", '"')
    end = F.aggregate(
        F.slice(parts, F.lit(1), F.size(parts) - 1), F.lit("open" if opened else "closed"),
        lambda state, part: F.when(state == "open", "closed").when(
            ((state == "closed") & (part == "")) | F.endswith(part, F.lit(",")), "open").otherwise("plain"))
    return F.when(F.contains("line", F.lit('"')), end == "open").otherwise(F.lit(opened))


def _combined(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Replace each row's function by that of all rows up to it."""
    upto = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = F.col("after_closed") & ~F.col("after_open")
    rows = rows.withColumn("turns", F.sum(turns.cast("int")).over(upto))
    settled = F.when(F.col("after_closed") == F.col("after_open"), F.struct(F.col("after_closed").alias("open"), "turns"))
    rows = rows.withColumn("settled", F.last(settled, ignorenulls=True).over(upto))
    odd = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    return rows.withColumns({"after_closed": F.coalesce("settled.open", F.lit(False)) != odd,
                             "after_open": F.coalesce("settled.open", F.lit(True)) != odd}).drop("turns", "settled")


def landed_records(spark: SparkSession, path: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Records of every file under ``path``, where quoted fields may hold line breaks.

    Returns ``(file_id, line_no, line)`` like :func:`landed_lines`, with the number of the line on which a
    record begins and its whole text.  A quote that is never closed is closed at the end of the file.
    Only records of several lines are gathered; no file is, and the result is the same however files
    are split for reading.
    """
    split = ["file_name", "start"]
    lines = reliable_checkpoint(_numbered(text_lines(spark.read.text(path, lineSep="\n"))).withColumns(
        {"after_closed": _open_after(False), "after_open": _open_after(True)}))
    files = lines.groupBy("file_name").agg(
        F.max("after_closed").alias("quotes_open"),
        # A byte-order mark of three bytes is no part of the first line.
        (F.max("size") - F.sum(F.octet_length("line") + 1)).isin(0, 3).alias("ends_line"))
    lines = lines.join(files, "file_name")
    plain = lines.filter(~F.col("quotes_open"))

    in_split = Window.partitionBy(*split).orderBy("line_no")
    over_splits = Window.partitionBy("file_name").orderBy("start")
    quoted = _combined(lines.filter("quotes_open"), split, "line_no")
    starts = _combined(quoted.groupBy(*split).agg(*[F.max_by(c, "line_no").alias(c) for c in ("after_closed", "after_open")]),
                       ["file_name"], "start").select(
        *split, F.coalesce(F.lag("after_closed").over(over_splits), F.lit(False)).alias("starts_open"))
    quoted = quoted.join(starts, split).withColumn(
        "open_after", F.when(F.col("starts_open"), F.col("after_open")).otherwise(F.col("after_closed")))
    quoted = quoted.withColumn("open_before", F.coalesce(F.lag("open_after").over(in_split), "starts_open"))
    whole = quoted.filter("not open_before and not open_after")

    begins = F.when(~F.col("open_before"), F.col("line_no"))
    parts = reliable_checkpoint(quoted.filter("open_before or open_after").withColumn(
        "record", F.last(begins, ignorenulls=True).over(in_split)))
    earlier = parts.groupBy(*split).agg(F.max("record").alias("latest")).select(
        *split, F.last("latest", ignorenulls=True).over(over_splits.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    joined = parts.join(earlier, split).groupBy("file_name", F.coalesce("record", "earlier").alias("line_no")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n").alias("line"),
        F.max_by("open_after", "line_no").alias("unclosed"), F.first("ends_line").alias("ends_line"))
    end = F.when(F.col("unclosed"), F.when(F.col("ends_line"), '\n"').otherwise('"')).otherwise("")
    columns = ["file_name", "line_no", "line"]
    return _with_ids(plain.select(*columns).union(whole.select(*columns)).union(
        joined.select("file_name", "line_no", F.concat("line", end))), file_ids)
