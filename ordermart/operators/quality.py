"""Data-quality reports over raw and clean order lines.

Every report aggregates before it joins: lines are first reduced per file
(or per file and value) with partial hash aggregates, and only those small
summaries meet the landing-file listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.functions import dates, money, status
from ordermart.sources.tables import dealt_by_key


def _amount_gap(reported: Column, computed: Column) -> Column:
    return money.exact(reported) - money.exact(computed)


def mismatched_amounts(clean: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Clean lines whose reported amount differs from units x price by more than ``tolerance``."""
    gap = _amount_gap(F.col("vendas"), F.col("vendas_calculado"))
    tol = F.lit(str(tolerance)).cast(money.AMOUNT_DECIMAL)
    return (clean.filter(F.col("vendas").isNotNull() & F.col("vendas_calculado").isNotNull()
                         & (F.abs(gap) > tol))
            .select("numero_pedido", "numero_linha_pedido", "vendas", "vendas_calculado",
                    gap.cast("double").alias("difference")))


def mismatch_by_month(clean: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per (year, month): lines, mismatched lines, net difference and share."""
    gap = _amount_gap(F.col("vendas"), F.col("vendas_calculado"))
    tol = F.lit(str(tolerance)).cast(money.AMOUNT_DECIMAL)
    bad = F.col("vendas").isNotNull() & F.col("vendas_calculado").isNotNull() & (F.abs(gap) > tol)
    out = clean.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(bad, 1)).alias("mismatched"),
        F.coalesce(F.round(F.sum(F.when(bad, gap)), 2).cast("double"), F.lit(0.0))
         .alias("net_difference"))
    return out.withColumn("mismatch_share", F.col("mismatched") / F.col("line_count"))


def calendar_mismatches(raw: DataFrame) -> DataFrame:
    """Raw lines whose reported year, month or quarter disagrees with the parsed date."""
    d = dates.order_date(F.col("ORDERDATE"), raw.schema["ORDERDATE"].dataType)
    parts = (("YEAR_ID", F.year(d)), ("MONTH_ID", F.month(d)), ("QTR_ID", F.quarter(d)))
    flags = [F.when(F.col(c).isNull() | (F.col(c) != v), F.lit(c)) for c, v in parts]
    listed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (raw.select("file_id", "ORDERNUMBER", "ORDERLINENUMBER", d.alias("order_date"),
                       "YEAR_ID", "MONTH_ID", "QTR_ID", listed.alias("mismatched"))
            .filter(F.col("order_date").isNotNull() & (F.size("mismatched") > 0)))


def unparsed_date_texts(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct order-date texts that do not parse: rows, files, first landing."""
    d = dates.order_date(F.col("ORDERDATE"), raw.schema["ORDERDATE"].dataType)
    per_file = (raw.filter(d.isNull()).groupBy("ORDERDATE", "file_id")
                .agg(F.count(F.lit(1)).alias("n")))
    stamped = per_file.join(files.select("file_id", "landed_at"), "file_id", "left")
    return stamped.groupBy("ORDERDATE").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct("file_id").alias("file_count"),
        F.min("landed_at").alias("first_landed"))


def unmapped_statuses(raw: DataFrame) -> DataFrame:
    """Status texts the recode leaves unchanged, with counts and their trimmed label."""
    s = F.col("STATUS")
    return (raw.filter(status.mapped_label(s).isNull()).groupBy("STATUS")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("near_label", status.trimmed_label(s)))


def _content(df: DataFrame, exclude=("file_id",)) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def conflicting_keys(raw: DataFrame) -> DataFrame:
    """(order, line) keys arriving in more than one version (file id ignored).

    The rows of a key are brought together once.  The first row of each version and that of each file
    are then marked and counted, which takes sorted rows but no table of all distinct ones in memory.
    """
    keys = ["ORDERNUMBER", "ORDERLINENUMBER"]
    keyed = dealt_by_key(raw.filter(F.col("ORDERNUMBER").isNotNull()), keys, raw.count())
    content = [c for c in raw.columns if c not in (*keys, "file_id")]
    of_version = F.row_number().over(Window.partitionBy(*keys, *content).orderBy("file_id"))
    of_file = F.row_number().over(Window.partitionBy(*keys, "file_id").orderBy(*keys))
    return (keyed.select(*keys, of_version.alias("of_version"), of_file.alias("of_file")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("of_version") == 1).alias("versions"),
        F.count_if(F.col("of_file") == 1).alias("file_count"))
        .filter(F.col("versions") > 1))


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows and exact repeats, for files with repeats."""
    return (raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(_content(raw, exclude=())).alias("distinct_rows"))
        .withColumn("repeated", F.col("row_count") - F.col("distinct_rows"))
        .filter(F.col("repeated") > 0))


def replays(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Re-uploaded files: later files under an earlier file's name.

    ``same_rows`` compares the two files' rows (file id excluded) as
    multisets: both sides are reduced to (content, copies) and matched
    with a full outer join per pair, so no file is ever collected.
    """
    first = (files.groupBy("file_name")
             .agg(F.min(F.struct("landed_at", "file_id")).alias("o"))
             .select("file_name", F.col("o.file_id").alias("original_file_id")))
    pairs = (files.join(first, "file_name")
             .filter(F.col("file_id") != F.col("original_file_id"))
             .select("file_id", "file_name", "original_file_id"))
    involved = pairs.select(F.col("file_id").alias("fid")).unionByName(
        pairs.select(F.col("original_file_id").alias("fid"))).distinct()
    counted = (raw.join(involved, raw.file_id == involved.fid, "left_semi")
               .groupBy("file_id", _content(raw).alias("content"))
               .agg(F.count(F.lit(1)).alias("copies")))
    present = counted.select("file_id").distinct()
    replay_side = counted.join(pairs.select("file_id", "original_file_id"), "file_id").select(
        F.col("file_id").alias("pair"), "content", F.col("copies").alias("r"))
    orig_side = (counted.withColumnRenamed("file_id", "original_file_id")
                 .join(pairs.select("file_id", "original_file_id"), "original_file_id")
                 .select(F.col("file_id").alias("pair"), "content", F.col("copies").alias("o")))
    diff = (replay_side.join(orig_side, ["pair", "content"], "full_outer")
            .filter(F.col("r").isNull() | F.col("o").isNull() | (F.col("r") != F.col("o")))
            .select("pair").distinct().withColumn("differs", F.lit(True)))
    has_r = present.select(F.col("file_id").alias("pair"), F.lit(True).alias("r_rows"))
    has_o = present.select(F.col("file_id").alias("original_file_id"), F.lit(True).alias("o_rows"))
    out = (pairs.join(has_r, pairs.file_id == has_r.pair, "left").drop("pair")
           .join(has_o, "original_file_id", "left")
           .join(diff, F.col("file_id") == diff.pair, "left"))
    same = F.when(F.col("r_rows") & F.col("o_rows"), F.col("differs").isNull())
    return out.select("file_id", "file_name", "original_file_id", same.alias("same_rows"))


def late_lines(raw: DataFrame, files: DataFrame, days: int = 30) -> DataFrame:
    """Per landing month: lines, dated lines, lines at least ``days`` late, largest lateness."""
    d = dates.order_date(F.col("ORDERDATE"), raw.schema["ORDERDATE"].dataType)
    per_day = raw.groupBy("file_id", d.alias("order_date")).agg(F.count(F.lit(1)).alias("n"))
    stamped = per_day.join(files.select("file_id", "landed_at"), "file_id")
    late = F.datediff(F.to_date("landed_at"), F.col("order_date"))
    return stamped.groupBy(F.to_date(F.trunc(F.to_date("landed_at"), "month")).alias("landing_month")).agg(
        F.sum("n").alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("order_date").isNotNull(), F.col("n"))), F.lit(0))
         .cast("bigint").alias("dated_lines"),
        F.coalesce(F.sum(F.when(late >= days, F.col("n"))), F.lit(0)).cast("bigint").alias("late_lines"),
        F.max(late).cast("int").alias("max_days_late"))


def file_profiles(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per loaded file: rows, missing keys, bad dates, distinct orders, reported vs computed totals."""
    d = dates.order_date(F.col("ORDERDATE"), raw.schema["ORDERDATE"].dataType)
    amount = money.line_amount(F.col("QUANTITYORDERED"), F.col("PRICEEACH"))
    per_file = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("ORDERNUMBER").isNull(), 1)).alias("null_order_numbers"),
        F.count(F.when(d.isNull(), 1)).alias("bad_dates"),
        F.count_distinct("ORDERNUMBER").alias("distinct_orders"),
        money.money_sum(F.col("SALES")).alias("reported_total"),
        money.money_sum(amount).alias("computed_total"))
    return per_file.join(files.select("file_id", "file_name", "landed_at"), "file_id").select(
        "file_id", "file_name", "landed_at", "row_count", "null_order_numbers", "bad_dates",
        "distinct_orders", "reported_total", "computed_total")
