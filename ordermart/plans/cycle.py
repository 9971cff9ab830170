"""End-to-end runs across the layers and per-file change tracking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.functions.money import exact
from ordermart.operators import clean as C
from ordermart.operators.dedup import AMOUNT_PRIORITY, LANDED_AT, keep_greatest, with_landed_at
from ordermart.plans import bronze as B
from ordermart.plans.audit import AUDIT_SCHEMA, AUDIT_TABLE, DriftError, append_audit_event
from ordermart.plans.gold import PIPELINE_MARTS, refresh_marts
from ordermart.plans.report import METRICS_TABLE, RunReport, save_reports
from ordermart.plans.silver import clean_table, load_clean, prepared
from ordermart.session import new_workspace, reliable_checkpoint
from ordermart.sources import landed_text as LT
from ordermart.sources.store import TableStore
from ordermart.sources.tables import landed_text, landing_files, raw_lines


def run_cycle(store: TableStore, lines: DataFrame, files: DataFrame) -> None:
    """Run 1 builds clean table and marts from the raw table's history; run 2 loads the newly landed
    files, merges only their cleaned rows and refreshes the marts.  Every layer reports its rows and times to
    the metrics table."""
    reports = [RunReport("silver", 1), RunReport("gold", 1), RunReport("bronze", 2), RunReport("silver", 2), RunReport("gold", 2)]
    load_clean(store, store.read("bronze", B.BRONZE_TABLE), files, "pipeline", reports[0])
    refresh_marts(store, "pipeline", reports[1])
    loaded = B.load_landed(store, lines, skip_loaded=True, report=reports[2])
    load_clean(store, store.read_loads("bronze", B.BRONZE_TABLE, [loaded.load_id]), files, "pipeline", reports[3])
    refresh_marts(store, "pipeline", reports[4])
    save_reports(store, reports)


def full_refresh_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Take history and newly landed files through all layers in two runs; return the final yearly mart."""
    store = B.seeded_store(spark, folder, "cycle")
    run_cycle(store, landed_text(spark, folder), landing_files(spark, folder))
    return store.read("gold", "sales_by_year").orderBy(F.col("ano").desc_nulls_last())


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """What each layer of the refresh cycle's two runs read and wrote, from its metrics table."""
    store = B.seeded_store(spark, folder, "metrics")
    run_cycle(store, landed_text(spark, folder), landing_files(spark, folder))
    return store.read("logs", METRICS_TABLE).filter("rows is not null").select("run", "layer", "stage", "rows", "seconds")


def refresh_from_folder(store: TableStore, path: str, files: DataFrame) -> None:
    """Take the CSV files under ``path`` through raw load, clean merge and marts.

    ``files`` lists them: file_name (its path), file_id and landed_at.  Columns that never arrived
    before are carried into the raw and the clean table.  Files loaded earlier are skipped.
    """
    reports = [RunReport(layer) for layer in ("bronze", "silver", "gold")]
    loaded = B.load_landing_folder(store, path, files, report=reports[0])
    load_clean(store, store.read_loads("bronze", B.BRONZE_TABLE, [loaded.load_id]), files, "pipeline", reports[1])
    refresh_marts(store, "pipeline", reports[2])
    save_reports(store, reports)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each layer reads or writes: landing lines, raw, clean (both rule sets), marts."""
    lines = landed_text(spark, folder)
    raw, files = raw_lines(spark, folder), landing_files(spark, folder)
    landing = lines.filter((F.col("line_no") >= 2)
                           & ~F.regexp_replace("line", r"\r+$", "").rlike(r"^\s*$"))
    clean = reliable_checkpoint(clean_table(raw, files, "pipeline"))
    parts = [
        landing.agg(F.lit("landing").alias("layer"), F.count(F.lit(1)).alias("row_count")),
        raw.agg(F.lit("raw").alias("layer"), F.count(F.lit(1)).alias("row_count")),
        clean.agg(F.lit("clean").alias("layer"), F.count(F.lit(1)).alias("row_count")),
        clean_table(raw, files, "notebook").agg(F.lit("clean_notebook").alias("layer"),
                                                F.count(F.lit(1)).alias("row_count")),
    ]
    mart_counts = [build(clean).agg(F.count(F.lit(1)).alias("n"))
                   for build, _ in PIPELINE_MARTS.values()]
    total = reduce(DataFrame.unionByName, mart_counts).agg(
        F.lit("marts").alias("layer"), F.sum("n").cast("bigint").alias("row_count"))
    return reduce(DataFrame.unionByName, parts + [total])


def key_versions(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's cleaned version of each key, with the previous file's version.

    Rows are cleaned and deduplicated within each file; ``row`` is the clean
    row and ``_prev`` the version of the latest earlier file holding the key
    (NULL for the first).  A key's window holds at most one row per file.
    """
    keys = ["ORDERNUMBER", "ORDERLINENUMBER"]
    stamped = with_landed_at(prepared(raw), files)
    present = [c for c in AMOUNT_PRIORITY if c in stamped.columns]
    per_file = keep_greatest(stamped, ["file_id", *keys], [LANDED_AT, "file_id", *present])
    per_file = C.rename_columns(C.add_line_amount(C.recode_status(per_file)))
    content = F.struct(*[c for c in per_file.columns if c not in ("file_id", LANDED_AT)])
    versions = per_file.select("file_id", LANDED_AT, "numero_pedido", "numero_linha_pedido",
                               content.alias("row"))
    w = Window.partitionBy("numero_pedido", "numero_linha_pedido").orderBy(
        F.col(LANDED_AT).asc_nulls_first(), F.col("file_id").asc())
    return versions.withColumn("_prev", F.lag("row").over(w))


def line_history(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each order line, numbered from 1, with the time it was valid.

    A file's row opens a version if it differs from the key's current one.  ``valid_to`` is NULL
    for the current version.
    """
    keys = ["numero_pedido", "numero_linha_pedido"]
    order = Window.partitionBy(*keys).orderBy(F.col(LANDED_AT).asc_nulls_first(), "file_id")
    opened = key_versions(raw, files).filter(~F.col("_prev").eqNullSafe(F.col("row")))
    others = [c for c in opened.schema["row"].dataType.names if c not in keys]
    return opened.select(
        *keys, F.row_number().over(order).alias("version"), F.col(LANDED_AT).alias("valid_from"),
        F.lead(LANDED_AT).over(order).alias("valid_to"), *[F.col("row")[c].alias(c) for c in others])


def silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all order lines as a table and return it."""
    store = TableStore(spark, new_workspace(spark, "history"))
    store.create(line_history(raw_lines(spark, folder), landing_files(spark, folder)), "silver", "order_lines_history")
    return store.read("silver", "order_lines_history")


def revenue_by_closing(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per order month: revenue as known when the month ended, as known now, and what changed between.

    A version of a line counts for its own month only, if it was the valid one when that month ended, so one
    pass over all versions gives every month's closing state.  Files without a landing time count as
    landed after all closings.
    """
    keys = ["numero_pedido", "numero_linha_pedido"]
    order = Window.partitionBy(*keys).orderBy(F.col(LANDED_AT).asc_nulls_first(), "file_id")
    replaced = F.lead(F.struct(LANDED_AT)).over(order)
    month_end = F.add_months(F.trunc("row.data_pedido", "month"), 1).cast("timestamp_ntz")
    versions = key_versions(raw, files).withColumn("_replaced", replaced).select(
        *keys, F.col("row.ano").alias("ano"), F.col("row.mes").alias("mes"),
        F.coalesce(exact(F.col("row.vendas_calculado")), F.lit(0).cast("decimal(30,10)")).alias("amount"),
        ((F.col(LANDED_AT) < month_end) & (F.col("_replaced").isNull() | (F.col(f"_replaced.{LANDED_AT}") >= month_end))).alias("closing"),
        F.col("_replaced").isNull().alias("final")).filter("ano is not null and (closing or final)")
    lines = versions.groupBy("ano", "mes", *keys).agg(
        F.max(F.when(F.col("closing"), F.col("amount"))).alias("closed"), F.max(F.when(F.col("final"), F.col("amount"))).alias("now"))

    def total(amount: Column, name: str) -> Column:
        return F.round(F.coalesce(F.sum(amount), F.lit(0)), 2).cast("double").alias(name)

    closed, now = F.col("closed"), F.col("now")
    return lines.groupBy("ano", "mes").agg(
        total(closed, "closed_revenue"), total(F.when(closed.isNull(), now), "added_revenue"),
        total(F.when(now.isNull(), closed), "removed_revenue"), total(now - closed, "corrected_revenue"), total(now, "final_revenue"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How late lines and corrections changed each month's revenue after the month had ended."""
    return revenue_by_closing(raw_lines(spark, folder), landing_files(spark, folder))


def status_transitions(raw: DataFrame, files: DataFrame) -> DataFrame:
    """How resent versions change an order line's stored status: per (from, to)
    status pair, the number of changes and of distinct keys changed."""
    changed = key_versions(raw, files).filter(
        F.col("_prev").isNotNull()
        & ~F.col("_prev.status_pedido").eqNullSafe(F.col("row.status_pedido")))
    return changed.groupBy(F.col("_prev.status_pedido").alias("from_status"),
                           F.col("row.status_pedido").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(F.struct("numero_pedido", "numero_linha_pedido")).alias("keys"))


def status_transitions_query(spark: SparkSession, folder: str) -> DataFrame:
    return status_transitions(raw_lines(spark, folder), landing_files(spark, folder))


def change_set(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, in landing order: keys it inserts, updates or leaves unchanged.

    The state before a file holds, per key, the version of the latest
    earlier file, so comparing each version with its predecessor
    (:func:`key_versions`) gives the counts without replaying files one by one.
    """
    flagged = key_versions(raw, files)
    counts = flagged.groupBy("file_id").agg(
        F.count(F.when(F.col("_prev").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("row")), 1))
         .alias("updated"),
        F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") == F.col("row")), 1))
         .alias("unchanged"))
    all_files = raw.select("file_id").distinct()
    out = all_files.join(counts, "file_id", "left")
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("inserted", "updated", "unchanged")])


def silver_change_set(spark: SparkSession, folder: str) -> DataFrame:
    return change_set(raw_lines(spark, folder), landing_files(spark, folder))


def gate_landed(store, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Load landed files in landing order up to the first one whose schema
    differs from the raw table's; that file is blocked and later ones not run.

    Appends a 'data updated' audit row per loaded file and, on drift, a
    'schema changed' row, then raises :class:`DriftError`.  Returns the
    per-file outcomes (also attached to the error).
    """
    stored = B.raw_stored_schema(store.read("bronze", B.BRONZE_TABLE))
    inferred = LT.inferred_schemas(lines)
    drifting = B.drift_against(stored, inferred).select("file_id").distinct().withColumn(
        "drift", F.lit(True))
    landed = (lines.select("file_id").distinct()
              .join(files.select("file_id", "landed_at"), "file_id", "left")
              .join(drifting, "file_id", "left"))
    first = landed.filter(F.col("drift")).agg(
        F.min(F.struct("landed_at", "file_id")).alias("b")).first()["b"]
    if first is None:
        outcome = F.lit("loaded")
    else:
        key = F.struct("landed_at", "file_id")
        barrier = F.struct(F.lit(first["landed_at"]).cast("timestamp_ntz"),
                           F.lit(first["file_id"]).cast("bigint"))
        outcome = F.when(key < barrier, "loaded").when(key == barrier, "blocked").otherwise("not run")
    outcomes = landed.select("file_id", outcome.alias("outcome")).cache()
    outcomes.count()
    target = store.name("bronze", B.BRONZE_TABLE)
    ok = outcomes.filter(F.col("outcome") == "loaded").select("file_id")
    B.load_landed(store, lines.join(ok, "file_id", "left_semi").select(*lines.columns))
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    audit_rows = ok.select(stamp.alias("data"),
                           F.concat(F.lit("landed file "), F.col("file_id").cast("string"),
                                    F.lit(" appended")).alias("detalhes"),
                           F.lit("data updated").alias("message"), F.lit(target).alias("pipeline"))
    store.append(audit_rows, "logs", AUDIT_TABLE)
    if first is not None:
        append_audit_event(store, target, "schema changed",
                           f"landed file {first['file_id']} differs from the raw table schema")
        raise DriftError(f"landed file {first['file_id']} differs from {target}", outcomes)
    return outcomes


def schema_drift_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the raw load on schema drift; returns each landed file's outcome."""
    store = B.seeded_store(spark, folder, "gate")
    store.create(spark.createDataFrame([], AUDIT_SCHEMA), "logs", AUDIT_TABLE)
    try:
        return gate_landed(store, landed_text(spark, folder),
                           landing_files(spark, folder))
    except DriftError as stop:
        return stop.args[1]
