"""Streaming ingestion, clean-table maintenance, revenue with lateness, run alerts.

Each job reads a folder of arriving Parquet files with ``readStream`` and
hands every micro-batch to ``foreachBatch``.  The batch work is written so a
replay of the same batch after a restart changes nothing:

* raw ingestion skips files whose id is already in the raw table;
* the clean-table merge is an upsert, and merging a batch twice is a no-op;
* revenue state records the last applied batch id and ignores older ones;
* alerts are keyed by run id and anti-joined against those already raised.

The query checkpoint records which source files each batch consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ordermart.functions import dates, money
from ordermart.functions.logs import failed_step, failure_reason, run_line_fields
from ordermart.plans.bronze import load_landed
from ordermart.plans.silver import load_clean
from ordermart.sources.csv_files import numbered_lines, text_lines
from ordermart.sources.store import TableStore

REVENUE_STATE = "monthly_revenue_state"
REVENUE_STATE_SCHEMA = ("month date, revenue decimal(38,10), kept_lines bigint, late_lines bigint, "
                        "closed boolean, max_event date, last_batch bigint")
ALERTS = "run_alerts"
RUN_STARTS = "run_starts"


def _source(spark: SparkSession, path: str, schema: StructType | str, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(path))


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    return query


def ingest_landed(spark: SparkSession, source: str, schema, store: TableStore,
                  checkpoint: str, max_files: int = 1) -> StreamingQuery:
    """Append arriving landed files (``file_id, line_no, line``) to the raw table once each."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_id", "line_no", "line")
        load_landed(store, lines, skip_loaded=True)
    return _run(_source(spark, source, schema, max_files), handle, checkpoint, "landed_to_raw")


def ingest_folder(spark: SparkSession, path: str, store: TableStore, checkpoint: str,
                  file_ids: DataFrame | None = None, max_files: int = 1000) -> StreamingQuery:
    """Append CSV files to the raw table as they arrive under ``path``, each once, whatever their headers are.

    A file is read whole within one micro-batch, so its lines always meet their header.  Columns that never arrived before are
    added to the raw table while the stream runs.  The load manifest lists every file's outcome.  ``file_ids`` is that of
    :func:`numbered_lines`; it has to list a file before the file arrives.
    """
    lines = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files).text(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_landed(store, numbered_lines(batch, file_ids), skip_loaded=True)
    return _run(text_lines(lines), handle, checkpoint, "csv_folder_to_raw")


def maintain_clean(spark: SparkSession, source: str, schema, store: TableStore, files: DataFrame,
                   raw_columns: list[str], checkpoint: str, max_files: int = 1) -> StreamingQuery:
    """Clean each batch of arriving raw rows and merge it into the clean table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*raw_columns).persist()
        if rows.take(1):
            load_clean(store, rows, files, "pipeline")
        rows.unpersist()
    return _run(_source(spark, source, schema, max_files), handle, checkpoint, "raw_to_clean")


def _state(store: TableStore) -> DataFrame:
    if store.exists("gold", REVENUE_STATE):
        return store.read("gold", REVENUE_STATE)
    return store.spark.createDataFrame([], REVENUE_STATE_SCHEMA)


def apply_revenue_batch(store: TableStore, batch: DataFrame, batch_id: int,
                        lateness_days: int = 30, arrival: str | None = None) -> None:
    """Fold one batch of raw rows into the monthly revenue state.

    The watermark left by earlier arrivals is their latest event date minus
    ``lateness_days``; a row is late when its month ends at or before it.
    A batch is one arrival, unless the integer column ``arrival`` numbers several
    in their order: the result is then that of one batch for each of them.
    Months whose end falls behind the new watermark are closed: they take
    no more revenue, only late counts.  The state is one small table
    (a row per month plus a watermark row) replaced atomically per batch.
    """
    state = _state(store)
    meta = state.filter(F.col("month").isNull()).select("max_event", "last_batch").first()
    if meta is not None and meta.last_batch is not None and meta.last_batch >= batch_id:
        return
    prev_max = meta.max_event if meta is not None else None
    event = dates.order_date(F.col("ORDERDATE"), batch.schema["ORDERDATE"].dataType)
    rows = (batch.filter(F.col("ORDERNUMBER").isNotNull())
            .select(event.alias("event"), (F.col(arrival) if arrival else F.lit(0)).alias("arrival"),
                    money.line_amount(F.col("QUANTITYORDERED"), F.col("PRICEEACH")).alias("amount"))
            .filter(F.col("event").isNotNull())
            .withColumn("month", F.trunc("event", "month")))
    # A month's rows in one arrival are late together, so a row for each is enough from here on.
    arrived = rows.groupBy("arrival", "month").agg(
        F.sum(money.exact(F.col("amount"))).cast("decimal(38,10)").alias("revenue"),
        F.count("*").alias("lines"), F.max("event").alias("latest")).persist()
    month_end = F.add_months(F.col("month"), 1)
    earlier = Window.orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("latest").over(earlier), F.lit(prev_max).cast("date"))
    judged = arrived.withColumn("late", F.coalesce(month_end <= F.date_sub(seen, lateness_days), F.lit(False)))
    batch_max = arrived.agg(F.max("latest")).first()[0]
    new_max = max([d for d in (prev_max, batch_max) if d is not None], default=None)
    agg = judged.groupBy("month").agg(
        F.sum(F.when(~F.col("late"), F.col("revenue"))).cast("decimal(38,10)").alias("revenue"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("lines"))), F.lit(0)).alias("kept_lines"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("lines"))), F.lit(0)).alias("late_lines"))
    months = state.filter(F.col("month").isNotNull()).select(
        "month", "revenue", "kept_lines", "late_lines", "closed")
    merged = months.unionByName(agg.withColumn("closed", F.lit(False))).groupBy("month").agg(
        F.sum("revenue").cast("decimal(38,10)").alias("revenue"),
        F.sum("kept_lines").cast("bigint").alias("kept_lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
        F.max("closed").alias("closed"))
    if new_max is not None:
        watermark = F.lit(new_max - dt.timedelta(days=lateness_days))
        merged = merged.withColumn("closed", F.col("closed") | (month_end <= watermark))
    merged = merged.select("*", F.lit(None).cast("date").alias("max_event"),
                           F.lit(None).cast("bigint").alias("last_batch"))
    marker = store.spark.createDataFrame([(None, None, None, None, None, new_max, batch_id)],
                                         REVENUE_STATE_SCHEMA)
    store.replace(merged.unionByName(marker), "gold", REVENUE_STATE)
    arrived.unpersist()


def monthly_revenue(spark: SparkSession, source: str, schema, store: TableStore, checkpoint: str,
                    lateness_days: int = 30, max_files: int = 1, arrival: str | None = None) -> StreamingQuery:
    """Maintain monthly revenue from arriving raw rows with a lateness allowance; see :func:`apply_revenue_batch`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_revenue_batch(store, batch, batch_id, lateness_days, arrival)
    return _run(_source(spark, source, schema, max_files), handle, checkpoint, "monthly_revenue")


def revenue_result(store: TableStore) -> DataFrame:
    """Per month: revenue of kept rows (NULL if none), kept and late line counts."""
    state = _state(store).filter(F.col("month").isNotNull())
    return state.select(
        "month",
        F.when(F.col("kept_lines") > 0, F.round("revenue", 2).cast("double")).alias("revenue"),
        "kept_lines", "late_lines")


def apply_alert_batch(store: TableStore, batch: DataFrame) -> None:
    """Raise alerts for runs whose first ERROR line is in this batch."""
    fields = run_line_fields(F.col("line"))
    lines = batch.select("run_id", "seq", *[v.alias(k) for k, v in fields.items()]).persist()
    starts = lines.groupBy("run_id").agg(F.min_by("at", "seq").alias("started_at"))
    if store.exists("logs", RUN_STARTS):
        starts = starts.join(store.read("logs", RUN_STARTS), "run_id", "left_anti")
    store.append(starts, "logs", RUN_STARTS)
    errors = (lines.filter(F.col("level") == "ERROR").groupBy("run_id")
              .agg(F.min_by(F.struct("layer", "at", "text"), "seq").alias("e")))
    if store.exists("logs", ALERTS):
        errors = errors.join(store.read("logs", ALERTS).select("run_id"), "run_id", "left_anti")
    alerts = errors.join(store.read("logs", RUN_STARTS), "run_id", "left").select(
        "run_id", F.col("e.layer").alias("layer"), "started_at", F.col("e.at").alias("failed_at"),
        failed_step(F.col("e.text")).alias("step"), failure_reason(F.col("e.text")).alias("reason"))
    store.append(alerts, "logs", ALERTS)
    lines.unpersist()


def run_alerts(spark: SparkSession, source: str, schema, store: TableStore, checkpoint: str,
               max_files: int = 1) -> StreamingQuery:
    """One alert per failed run from arriving run-log lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_alert_batch(store, batch)
    return _run(_source(spark, source, schema, max_files), handle, checkpoint, "run_alerts")
