"""Raw (bronze) layer: landed CSV files appended unchanged to the raw table.

All landed files of a run are parsed in one distributed pass.  Files with
any value that does not fit its column type are rejected whole; the others
are added to the raw table as one load, which readers see whole or not at
all.  A load manifest records every file's outcome and row count.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.report import RunReport, log
from ordermart.session import new_workspace
from ordermart.sources import landed_text as LT
from ordermart.sources.store import TableStore
from ordermart.sources.tables import landed_text, landing_files, raw_lines

BRONZE_TABLE = "order_lines"
MANIFEST_TABLE = "load_manifest"
MANIFEST_SCHEMA = "load_id string, file_id bigint, outcome string, rows bigint, reason string"
LANDED_NAMES = [c for c, _ in LT.LANDED_COLUMNS]
DRIFT_LOG = "schema_drift_errors"


@dataclass
class BronzeLoad:
    """Outcome of a raw load: its id, the per-file manifest rows and the run report."""
    load_id: str
    manifest: DataFrame
    report: RunReport

    def loaded_files(self) -> DataFrame:
        return self.manifest.filter(F.col("outcome") == "loaded").select("file_id")


def file_outcomes(parsed: DataFrame) -> DataFrame:
    """Per landed file: data lines, lines with a type conflict and the first
    conflict (line and column), from one aggregate over the parsed lines."""
    bad = F.size("bad_columns") > 0
    first = F.min(F.when(bad, F.struct("line_no", F.col("bad_columns")[0].alias("col"))))
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(bad, 1)).alias("bad_lines"),
        first.alias("first_bad"))


def rejection_reason() -> "F.Column":
    return F.concat(F.lit("type conflict in "), F.col("first_bad.col"), F.lit(" on line "),
                    F.col("first_bad.line_no").cast("string"), F.lit(" ("),
                    F.col("bad_lines").cast("string"), F.lit(" lines)"))


def loaded_files(store: TableStore) -> DataFrame:
    """Ids of the files whose rows the raw table holds.

    They come from the manifest of every load that took effect; only loads without one (a table
    filled by other means) are scanned.
    """
    loads = store.loads("bronze", BRONZE_TABLE)
    if not store.exists("bronze", MANIFEST_TABLE):
        return store.read("bronze", BRONZE_TABLE).select("file_id").distinct()
    manifest = store.read("bronze", MANIFEST_TABLE)
    unlisted = [r[0] for r in loads.join(manifest, "load_id", "left_anti").collect()]
    found = store.read_loads("bronze", BRONZE_TABLE, unlisted).select("file_id")
    listed = manifest.filter(F.col("outcome") == "loaded").join(loads, "load_id", "left_semi")
    return found.union(listed.select("file_id")).distinct()


def load_landed(store: TableStore, lines: DataFrame, skip_loaded: bool = False,
                report: RunReport | None = None, numbered: bool = False) -> BronzeLoad:
    """Append every acceptable landed file to the raw table.

    Header columns that the raw table lacks are added to it as text.  With
    ``skip_loaded`` a file whose id the raw table already holds is skipped,
    which makes the load safe to rerun after an interruption.  The manifest
    (each file loaded, rejected with its first conflict, or skipped) is
    written first, but it counts only once the load it names has taken effect.
    With ``numbered`` the raw table also keeps first_line, the line on which a record begins.
    """
    report = report or RunReport("bronze")
    load_id = uuid.uuid4().hex
    stored = store.read("bronze", BRONZE_TABLE).columns if store.exists("bronze", BRONZE_TABLE) else []
    width = LT.header_width(lines)
    further = LT.further_columns(lines, stored, width)
    with report.stage("read"):
        parsed = store.stage(LT.ingest(lines, further, width), "landed")
    files = lines.filter(F.col("line_no") == 1).select("file_id").distinct()  # also those with only a header
    outcomes = files.join(file_outcomes(parsed), "file_id", "left").fillna(0, ["lines", "bad_lines"])
    new_lines = F.sum("lines")
    none = F.lit(None).cast("string")
    outcome = F.when(F.col("bad_lines") > 0, "rejected").otherwise("loaded")
    reason = F.when(F.col("bad_lines") > 0, rejection_reason()).otherwise(none)
    if skip_loaded and stored:
        outcomes = outcomes.join(loaded_files(store).withColumn("_present", F.lit(True)), "file_id", "left")
        skip = (F.col("bad_lines") == 0) & F.col("_present").isNotNull()
        outcome = F.when(skip, "skipped").otherwise(outcome)
        reason = F.when(skip, F.lit("already in the raw table")).otherwise(reason)
        new_lines = F.sum(F.when(F.col("_present").isNull(), F.col("lines")))
    manifest = report.watch("read", outcomes, new_lines).select(
        F.lit(load_id).alias("load_id"), "file_id", outcome.alias("outcome"),
        F.when(outcome == "loaded", F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        reason.alias("reason"))
    with report.stage("record load manifest"):
        store.append(manifest, "bronze", MANIFEST_TABLE)
    mine = store.read("bronze", MANIFEST_TABLE).filter(F.col("load_id") == load_id)
    accepted = mine.filter(F.col("outcome") == "loaded").select("file_id")
    rows = parsed.join(accepted, "file_id", "left_semi").select(
        *LANDED_NAMES, "file_id", *further.values(), *([F.col("line_no").cast("bigint").alias("first_line")] if numbered else []))
    with report.stage("append"):
        added = store.append(report.watch("append", rows), "bronze", BRONZE_TABLE, load=load_id)
    report.collect_watched()
    if added:
        log.info("raw table gained columns %s", added)
    report.finish()
    return BronzeLoad(load_id, mine, report)


def load_landing_folder(store: TableStore, path: str, files: DataFrame | None = None,
                        skip_loaded: bool = True, report: RunReport | None = None) -> BronzeLoad:
    """Raw load straight from CSV files under ``path`` (a folder or glob).

    ``files`` is the landing listing (``file_name``, ``file_id``) naming each
    file's id; without it ids are hashes of the file paths.
    """
    from ordermart.sources.csv_files import landed_lines
    return load_landed(store, landed_lines(store.spark, path, files), skip_loaded, report)


def seeded_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A fresh store whose raw table starts as the given raw lines."""
    store = TableStore(spark, new_workspace(spark, label))
    store.create(raw_lines(spark, folder), "bronze", BRONZE_TABLE)
    return store


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append every landed file to the raw table (reloads double rows); return the table."""
    store = seeded_store(spark, folder, "bronze")
    load_landed(store, landed_text(spark, folder), skip_loaded=False)
    return store.read("bronze", BRONZE_TABLE)


def bronze_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the raw load after an interruption: files already present are skipped."""
    store = seeded_store(spark, folder, "bronze-resume")
    load_landed(store, landed_text(spark, folder), skip_loaded=True)
    return store.read("bronze", BRONZE_TABLE)


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return LT.ingest(landed_text(spark, folder))


def csv_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return LT.type_conflicts(landed_text(spark, folder))


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    return LT.inferred_schemas(landed_text(spark, folder))


# Base columns of the raw table, in order, for header drift.
BASE_COLUMNS = [c for c, _ in LT.RAW_COLUMNS]


def header_drift(files: DataFrame) -> DataFrame:
    """Per landed file: header columns added, base columns missing, shared columns reordered."""
    base = F.array(*[F.lit(c) for c in BASE_COLUMNS])
    names = F.split(F.col("header"), ",")
    df = files.select("file_id", "file_name", "landed_at", names.alias("names"))
    added = F.filter("names", lambda x: ~F.array_contains(base, x))
    missing = F.filter(base, lambda x: ~F.array_contains(F.col("names"), x))
    shared_header = F.filter("names", lambda x: F.array_contains(base, x))
    shared_base = F.filter(base, lambda x: F.array_contains(F.col("names"), x))
    changes = F.concat(
        F.transform(F.array_distinct(added), lambda x: F.struct(x.alias("column_name"),
                                                                F.lit("added").alias("change"))),
        F.transform(missing, lambda x: F.struct(x.alias("column_name"),
                                                F.lit("missing").alias("change"))),
        F.when(shared_header != shared_base,
               F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                F.lit("reordered").alias("change"))))
         .otherwise(F.array().cast("array<struct<column_name:string,change:string>>")))
    return (df.select("file_id", "file_name", "landed_at", F.explode(changes).alias("c"))
            .select("file_id", "file_name", "landed_at", "c.column_name", "c.change"))


def landing_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    return header_drift(landing_files(spark, folder))


def drift_against(stored, inferred: DataFrame) -> DataFrame:
    """Per file: differences between a stored schema and inferred file schemas.

    ``stored`` is a StructType.  The stored columns form a constant table of
    schema size, so matching incoming columns to it is a lookup join, and
    the missing columns come from each file's list of header names.
    """
    spark = inferred.sparkSession
    stored_rows = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    stored_df = spark.createDataFrame(stored_rows, "column_name string, old_type string")
    widen = F.col("old_type").isNotNull() & (
        (F.col("old_type") == F.col("inferred_type"))
        | ((F.col("inferred_type") == "int") & F.col("old_type").isin("bigint", "double"))
        | ((F.col("inferred_type") == "bigint") & (F.col("old_type") == "double")))
    matched = inferred.join(F.broadcast(stored_df), "column_name", "left")
    present = matched.filter(~widen).select(
        "file_id", "column_name",
        F.when(F.col("old_type").isNull(), "added").otherwise("type").alias("change"),
        "old_type", F.col("inferred_type").alias("new_type"))
    stored_names = F.array(*[F.lit(n) for n, _ in stored_rows])
    per_file = inferred.groupBy("file_id").agg(F.collect_set("column_name").alias("names"))
    missing = per_file.select("file_id", F.explode(F.array_except(stored_names, F.col("names")))
                              .alias("column_name"))
    missing = missing.join(F.broadcast(stored_df), "column_name").select(
        "file_id", "column_name", F.lit("missing").alias("change"), "old_type",
        F.lit(None).cast("string").alias("new_type"))
    return present.unionByName(missing)


def raw_stored_schema(raw: DataFrame):
    from pyspark.sql.types import StructType
    return StructType([f for f in raw.schema.fields if f.name != "file_id"])


def log_drifting_files(report: DataFrame, store: TableStore) -> None:
    """Append one error line per drifting file to the log table, whatever their number."""
    lines = report.select("file_id").distinct().select(
        F.current_timestamp().alias("logged_at"), F.lit("ERROR").alias("level"),
        F.concat(F.lit("schema drift in landed file "), F.col("file_id").cast("string")).alias("message"))
    store.append(lines, "logs", DRIFT_LOG)
    log.error("drifting files are listed in %s", store.name("logs", DRIFT_LOG))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, missing or retyped per landed file against the raw table; every drifting
    file gets an error line in the log table."""
    inferred = csv_schema_inference(spark, folder)
    report = drift_against(raw_stored_schema(raw_lines(spark, folder)), inferred)
    log_drifting_files(report, TableStore(spark, new_workspace(spark, "drift")))
    return report


def append_evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Append rows with a new column to a table lacking it; older rows read NULL."""
    raw, files = raw_lines(spark, folder), landing_files(spark, folder)
    has_country = F.array_contains(F.split(F.col("header"), ","), "COUNTRY")
    with_col = files.filter(has_country).select("file_id")
    without = files.filter(~has_country).select("file_id")
    store = TableStore(spark, new_workspace(spark, "evolve"))
    target = raw.join(without, "file_id", "left_semi").select(*raw.columns).drop("COUNTRY")
    source = raw.join(with_col, "file_id", "left_semi").select(*raw.columns)
    store.create(target, "bronze", BRONZE_TABLE)
    store.append(source, "bronze", BRONZE_TABLE)
    return store.read("bronze", BRONZE_TABLE)


