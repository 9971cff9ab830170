"""Named Parquet input tables under one folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLE = "order_lines_raw"
LANDING_FILES = "landing_files"
LANDED_TEXT = "csv_text_lines"
AUDIT_LOG = "pipeline_logs"
RUN_LOG = "run_log"
ROWS_PER_TASK = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Hash-repartition ``df`` when it has fewer partitions than the cluster
    has cores, so CPU-heavy parsing runs in parallel.

    Large inputs already arrive in many splits and pass through untouched.
    The hash covers ``columns`` (all columns by default), never a bare
    business key, so a hot key cannot land in one partition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *[F.col(c) for c in (columns or df.columns)])


def dealt_by_key(df: DataFrame, keys: list[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Bring the rows of each key together, in more partitions the more ``rows`` there are.

    Grouping by the keys then needs no further shuffle, and a task never holds more than about
    ``rows_per_task`` rows, however large the table is.
    """
    parts = max(math.ceil(rows / rows_per_task), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as stored; its first shuffle (deduplication) spreads the work."""
    return read_table(spark, folder, RAW_TABLE)


def landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines, spread by (file, line) so CSV parsing runs in parallel."""
    return spread(read_table(spark, folder, LANDED_TEXT), ["file_id", "line_no"])


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_LOG)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_FILES)
