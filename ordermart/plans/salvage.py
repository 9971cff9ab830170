"""Good lines of files that the raw load rejected as a whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import clean as C
from ordermart.plans.bronze import BRONZE_TABLE, LANDED_NAMES, MANIFEST_TABLE, load_landed, seeded_store
from ordermart.plans.gold import refresh_marts
from ordermart.plans.merges import elect_again, ranged_clean_table
from ordermart.plans.silver import clean_table
from ordermart.sources import landed_text as LT
from ordermart.sources.ranged import RangedTable
from ordermart.sources.store import TableStore
from ordermart.sources.tables import landed_text, landing_files

QUARANTINE_TABLE = "rejected_lines"


def salvage(store: TableStore, table: RangedTable, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add the good lines of rejected files to the raw table and repair the clean table.

    ``lines`` are the landed lines; files that no load rejected are ignored.  Lines with a value that doesn't fit its
    column go to a quarantine table with the names of those columns.  The load manifest gets an entry per file with
    its recovered and quarantined lines.  Returns the keys whose clean row changed (see :func:`elect_again`).

    Running it again changes nothing, and completes a run that broke off: good lines take effect together,
    lines in quarantine are not added twice, and the keys of all salvaged lines are looked at each time.
    """
    manifest = store.read("bronze", MANIFEST_TABLE)
    rejected = manifest.filter("outcome = 'rejected'").select("file_id").distinct()
    done = manifest.filter("outcome = 'salvaged'").join(store.loads("bronze", BRONZE_TABLE), "load_id", "left_semi").select("file_id")
    done = store.stage(done.distinct(), "salvaged-before")
    lines = store.stage(lines.join(rejected, "file_id", "left_semi").select("file_id", "line_no", "line"), "rejected")
    width = LT.header_width(lines)
    further = LT.further_columns(lines, store.read("bronze", BRONZE_TABLE).columns, width)
    parsed = store.stage(LT.ingest(lines, further, width), "rejected-lines")
    good = parsed.filter(F.size("bad_columns") == 0).select(*LANDED_NAMES, "file_id", *further.values())

    bad = parsed.filter(F.size("bad_columns") > 0).select("file_id", "line_no", "bad_columns")
    bad = lines.join(bad, ["file_id", "line_no"])
    if store.exists("bronze", QUARANTINE_TABLE):
        bad = bad.join(store.read("bronze", QUARANTINE_TABLE), ["file_id", "line_no"], "left_anti")
    store.append(bad, "bronze", QUARANTINE_TABLE)

    load_id = uuid.uuid4().hex
    quarantined = F.count_if(F.size("bad_columns") > 0)
    store.append(parsed.join(done, "file_id", "left_anti").groupBy("file_id").agg(
        (F.count("*") - quarantined).alias("rows"), quarantined.alias("bad")).select(
        F.lit(load_id).alias("load_id"), "file_id", F.lit("salvaged").alias("outcome"), "rows",
        F.concat("bad", F.lit(" lines in quarantine")).alias("reason")), "bronze", MANIFEST_TABLE)
    store.append(good.join(done, "file_id", "left_anti").select(*good.columns), "bronze", BRONZE_TABLE, load=load_id)

    keys = C.drop_null_order_numbers(good).select("ORDERNUMBER", "ORDERLINENUMBER").distinct()
    return elect_again(table, store.read("bronze", BRONZE_TABLE), keys, files)


def salvage_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files, salvage the rejected ones, refresh the marts and return the changed clean rows."""
    store, lines, files = seeded_store(spark, folder, "salvage"), landed_text(spark, folder), landing_files(spark, folder)
    load_landed(store, lines, skip_loaded=True)
    table = ranged_clean_table(store, clean_table(store.read("bronze", BRONZE_TABLE), files))
    changes = salvage(store, table, lines, files)
    refresh_marts(store, merged=True)
    return changes
