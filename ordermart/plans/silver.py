"""Clean (silver) layer: one row per order line.

``clean_table`` is the pure transform; the jobs write it through the
table store.  Two rule sets are supported:

* ``pipeline`` (default): dedup by (order, line), status recode keeping
  other values, amounts rounded to cents, input column order.
* ``notebook``: dedup by (date, line), other statuses upper-cased,
  unrounded amounts, eleven fixed columns, positive amounts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import clean as C
from ordermart.operators.dedup import dedup_date_line, dedup_order_line
from ordermart.operators.merge import matching, require_unique, schema_diff, upsert
from ordermart.plans.clean_sql import clean_sql
from ordermart.plans.report import RunReport, log
from ordermart.session import new_workspace
from ordermart.sources.store import TableStore
from ordermart.sources.tables import landing_files, raw_lines

CLEAN_KEYS = ("numero_pedido", "numero_linha_pedido")
# Partition column of the stored clean table: a hash bucket of the merge key.
BUCKET = "_bucket"
BUCKETS_PROPERTY = "ordermart.buckets"
DEFAULT_BUCKETS = 16
CLEAN_TABLE = {"pipeline": "order_lines_clean", "notebook": "order_lines_clean_notebook"}
PROFILES = ("pipeline", "notebook")
# Instant splitting history from newer batches in the upsert example.
UPSERT_SPLIT = "2022-01-01 00:00:00"
AS_OF_DEFAULT = "2021-06-30 23:59:59"


def prepared(raw: DataFrame) -> DataFrame:
    """Parse dates, recompute calendar parts, drop rows without an order number."""
    return (raw.transform(C.parse_order_date)
               .transform(C.recompute_calendar)
               .transform(C.drop_null_order_numbers))


def clean_table(raw: DataFrame, files: DataFrame | None, profile: str = "pipeline") -> DataFrame:
    """The clean table of raw lines under a rule set (no write)."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}")
    df = prepared(raw)
    if profile == "pipeline":
        df = dedup_order_line(df, files)
        df = C.recode_status(df, unmapped="keep")
        df = C.add_line_amount(df, rounded=True)
        return C.rename_columns(df).drop("file_id")
    df = dedup_date_line(df, files)
    df = C.recode_status(df, unmapped="upper")
    df = C.add_line_amount(df, rounded=False)
    return C.keep_positive(C.project_model(df))


def raw_landed(raw: DataFrame, files: DataFrame, before: str | None = None,
               since: str | None = None, through: str | None = None) -> DataFrame:
    """Raw rows of the files whose landing time lies in the given bounds."""
    sel = files
    if before is not None:
        sel = sel.filter(F.col("landed_at") < F.to_timestamp_ntz(F.lit(before)))
    if since is not None:
        sel = sel.filter(F.col("landed_at") >= F.to_timestamp_ntz(F.lit(since)))
    if through is not None:
        sel = sel.filter(F.col("landed_at") <= F.to_timestamp_ntz(F.lit(through)))
    return raw.join(sel.select("file_id"), "file_id", "left_semi").select(*raw.columns)


# Jobs that write.

def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add the key's hash bucket; a NULL line number hashes like any value."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*CLEAN_KEYS), F.lit(buckets)).cast("int"))


def read_clean(store: TableStore, profile: str = "pipeline") -> DataFrame:
    """The stored clean table without its bucket column."""
    return store.read("silver", CLEAN_TABLE[profile]).drop(BUCKET)


def load_clean(store: TableStore, raw: DataFrame, files: DataFrame, profile: str = "pipeline",
               report: RunReport | None = None, audit: bool | None = None,
               buckets: int = DEFAULT_BUCKETS) -> RunReport:
    """Clean ``raw`` and create or merge into the clean table.

    First load creates the table, partitioned by a hash bucket of
    (order, line).  Later loads compare schemas first: the pipeline rules
    report drift and still merge; the notebook rules append a 'schema
    changed' audit row and raise.  A merge stages the cleaned rows once,
    finds their stored keys from the key columns alone, reads and
    rewrites only the buckets they touch, and takes effect as a
    whole: a load that stops leaves the table as it was and can be run
    again.  Columns new to the clean table are added to it.  The notebook
    rules also append a 'data updated' audit row after a merge and compute
    statistics.
    """
    from ordermart.plans.audit import DriftError, append_audit_event

    report = report or RunReport(f"silver:{profile}")
    audit = (profile == "notebook") if audit is None else audit
    table = CLEAN_TABLE[profile]
    cleaned = report.watch("write", clean_table(report.watch("read", raw), files, profile))
    keys = list(CLEAN_KEYS)
    if not store.exists("silver", table):
        with report.stage("write"):
            store.create_partitioned(with_bucket(cleaned, buckets), "silver", table, BUCKET,
                                     {BUCKETS_PROPERTY: str(buckets)})
        report.collect_watched()
    else:
        stored = store.read("silver", table)
        drift = schema_diff(stored.drop(BUCKET).schema, cleaned.schema, lossless_ok=False)
        if drift:
            log.error("schema drift on %s: %s", table, drift)
            if profile == "notebook":
                if audit:
                    append_audit_event(store, store.name("silver", table), "schema changed",
                                       f"schema drift: {drift}")
                raise DriftError(f"schema drift on {table}: {drift}")
        stored_buckets = int(store.get_property("silver", table, BUCKETS_PROPERTY))
        with report.stage("write"):
            cleaned = store.stage(with_bucket(cleaned, stored_buckets), f"clean-{profile}")
        report.collect_watched()
        touched = [r[0] for r in cleaned.select(BUCKET).distinct().collect()]
        with report.stage("merge into clean table"):
            if profile == "pipeline":
                # The pipeline table is keyed by (order, line), so a source repeating
                # a key is rejected.  The prototype table is unique by (date, line)
                # and may repeat (order, line); its merge replaces every matched
                # target row with all source rows of that key.
                require_unique(cleaned, keys)
            target = stored.filter(F.col(BUCKET).isin(touched))
            new, old = cleaned.select(*keys), target.select(*keys)
            held = store.stage(new.join(old, matching(new, old, keys), "left_semi"), "held-keys")
            merged = upsert(target, cleaned, keys, null_safe=True, held=held)
            store.merge_partitions(merged, "silver", table, BUCKET)
        if audit:
            append_audit_event(store, store.name("silver", table), "data updated",
                               "rows merged into the clean table")
    if profile == "notebook":
        with report.stage("compute statistics"):
            store.analyze("silver", table)
    report.finish()
    return report


# Queries over the input folder.

def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the clean table from all raw lines and return it as stored."""
    store = TableStore(spark, new_workspace(spark, "silver"))
    load_clean(store, raw_lines(spark, folder), landing_files(spark, folder), "pipeline")
    return read_clean(store, "pipeline")


def silver_load_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Create the clean table under the prototype rules and return it as stored."""
    store = TableStore(spark, new_workspace(spark, "silver-notebook"))
    load_clean(store, raw_lines(spark, folder), landing_files(spark, folder), "notebook")
    return read_clean(store, "notebook")


def clean_lines(spark: SparkSession, folder: str, profile: str = "pipeline") -> DataFrame:
    """The clean table computed directly from the input tables (no write)."""
    return clean_table(raw_lines(spark, folder), landing_files(spark, folder), profile)


def silver_as_of(spark: SparkSession, folder: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The clean table as built from the files landed at or before ``as_of``."""
    raw, files = raw_lines(spark, folder), landing_files(spark, folder)
    return clean_table(raw_landed(raw, files, through=as_of), files)


def silver_upsert(spark: SparkSession, folder: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Create the clean table from history, merge newer batches into it, return it."""
    raw, files = raw_lines(spark, folder), landing_files(spark, folder)
    store = TableStore(spark, new_workspace(spark, "silver-upsert"))
    load_clean(store, raw_landed(raw, files, before=split), files, "pipeline")
    load_clean(store, raw_landed(raw, files, since=split), files, "pipeline")
    return read_clean(store, "pipeline")


def merge_upsert(spark: SparkSession, folder: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Upsert newer batches into history with plain key equality (NULL never matches)."""
    raw, files = raw_lines(spark, folder), landing_files(spark, folder)
    target = clean_table(raw_landed(raw, files, before=split), files)
    source = clean_table(raw_landed(raw, files, since=split), files)
    return upsert(target, source, list(CLEAN_KEYS), null_safe=False)


def clean_preview(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """First ``n`` clean rows by (order, line), NULL line first."""
    clean = clean_lines(spark, folder)
    return clean.orderBy(F.col("numero_pedido").asc_nulls_first(),
                         F.col("numero_linha_pedido").asc_nulls_first()).limit(n)


def silver_table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the prototype clean table, compute and store its statistics, report them."""
    store = TableStore(spark, new_workspace(spark, "silver-stats"))
    load_clean(store, raw_lines(spark, folder), landing_files(spark, folder), "notebook")
    stats = store.analyze("silver", CLEAN_TABLE["notebook"])
    return spark.createDataFrame([(stats["row_count"], stats["size_bytes"])],
                                 "row_count bigint, size_bytes bigint")


CLEAN_TABLE_SQL = clean_sql("pipeline") + "\nSELECT * FROM clean"
CLEAN_TABLE_NOTEBOOK_SQL = clean_sql("notebook") + "\nSELECT * FROM clean"
SILVER_AS_OF_SQL = clean_sql(
    "pipeline", f"l.landed_at <= TIMESTAMP '{AS_OF_DEFAULT}'") + "\nSELECT * FROM clean"
CLEAN_PREVIEW_SQL = clean_sql("pipeline") + """
SELECT * FROM clean ORDER BY numero_pedido ASC NULLS FIRST, numero_linha_pedido ASC NULLS FIRST
LIMIT 3"""
MERGE_UPSERT_SQL = (
    clean_sql("pipeline", f"l.landed_at < TIMESTAMP '{UPSERT_SPLIT}'", p="t_") + ", "
    + clean_sql("pipeline", f"l.landed_at >= TIMESTAMP '{UPSERT_SPLIT}'", p="s_",
                with_keyword=False) + """
SELECT t.* FROM t_clean t WHERE NOT EXISTS (
  SELECT 1 FROM s_clean s WHERE s.numero_pedido = t.numero_pedido
                            AND s.numero_linha_pedido = t.numero_linha_pedido)
UNION ALL SELECT * FROM s_clean""")
