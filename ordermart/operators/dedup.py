"""Keep one row per key with a total survivor order.

The survivor is ``row_number() == 1`` over the key ordered by the survivor
columns.  Spark plans this with a partial ``WindowGroupLimit`` before the
shuffle, so each input partition ships at most one row per key: a hot key
(one order holding a large share of all rows) reaches the reduce side as
at most one row per input partition, never as one unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LANDED_AT = "_landed_at"

# Columns that decide between versions of a key before the remaining columns.
AMOUNT_PRIORITY = ("SALES", "QUANTITYORDERED", "PRICEEACH")


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the greatest by ``order``.

    Columns of ``order`` are compared first, each descending with NULLs last,
    then every other column in table order, likewise, so the survivor is
    fully determined.  Output columns are those of ``df``.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in list(order) + rest])
    return df.withColumn("_survivor", F.row_number().over(w)).filter(F.col("_survivor") == 1).select(*cols)


def with_landed_at(df: DataFrame, files: DataFrame, file_id: str = "file_id") -> DataFrame:
    """Attach each row's landing time (NULL for a file the listing lacks).

    The landing listing is small next to the lines; adaptive execution turns
    the join into a broadcast when its measured size allows, and splits a
    skewed file's partition otherwise.
    """
    stamps = files.select(F.col("file_id").alias(file_id), F.col("landed_at").alias(LANDED_AT))
    return df.join(stamps, on=file_id, how="left").select(*df.columns, LANDED_AT)


def latest_version(df: DataFrame, keys: Sequence[str], files: DataFrame | None = None,
                   file_id: str = "file_id") -> DataFrame:
    """Newest file's version of each key: latest landing, then greatest file id,
    then greatest amounts, then the remaining columns."""
    present = [c for c in AMOUNT_PRIORITY if c in df.columns]
    if files is None:
        return keep_greatest(df, keys, [file_id, *present])
    stamped = with_landed_at(df, files, file_id)
    return keep_greatest(stamped, keys, [LANDED_AT, file_id, *present]).drop(LANDED_AT)


def dedup_order_line(df: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One row per (order number, line number)."""
    return latest_version(df, ["ORDERNUMBER", "ORDERLINENUMBER"], files)


def dedup_date_line(df: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One row per (order date, line number), merging orders of the same day."""
    return latest_version(df, ["ORDERDATE", "ORDERLINENUMBER"], files)
