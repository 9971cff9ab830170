"""Why the prototype's yearly revenue differs from production's, rule by rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import exact_line_amount
from ordermart.operators import clean as C
from ordermart.operators.dedup import dedup_date_line, dedup_order_line
from ordermart.plans.silver import prepared
from ordermart.sources.tables import landing_files, raw_lines

AMOUNT = "decimal(38,17)"


def revenue_bridge(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per order year: production revenue, the effect of each rule in which the prototype differs, and its revenue.

    The rules are changed one after the other: one row per date and line number instead of one per order line,
    amounts without rounding, and only lines whose reported and computed amounts are positive.  All
    sums are exact, so production revenue and the three effects add up to the prototype's.
    NULL amounts count as 0; orders without a date form a group of their own.
    """
    rows = prepared(raw)
    amount = exact_line_amount(F.col("QUANTITYORDERED"), F.col("PRICEEACH"))
    cents = F.round(amount, 2).cast(AMOUNT)
    positive = (F.col("SALES") > 0) & (F.col("SALES_CALCULADO") > 0)

    def measured(survivors: DataFrame, **amounts: Column) -> DataFrame:
        survivors = C.add_line_amount(survivors, rounded=False)
        none = F.lit(0).cast(AMOUNT)
        return survivors.groupBy(F.col("YEAR_ID").alias("ano")).agg(
            *[F.coalesce(F.sum(amounts[n]), none).alias(n) if n in amounts else none.alias(n)
              for n in ("production", "by_date", "unrounded", "prototype")])

    both = measured(dedup_order_line(rows, files), production=cents).union(measured(
        dedup_date_line(rows, files), by_date=cents, unrounded=amount, prototype=F.when(positive, amount)))
    years = both.groupBy("ano").agg(*[F.sum(c).alias(c) for c in both.columns[1:]])
    steps = {"production_revenue": F.col("production"), "dedup_effect": F.col("by_date") - F.col("production"),
             "rounding_effect": F.col("unrounded") - F.col("by_date"), "filter_effect": F.col("prototype") - F.col("unrounded"),
             "prototype_revenue": F.col("prototype")}
    return years.select("ano", *[v.cast("double").alias(k) for k, v in steps.items()])


def profile_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue bridge over all raw lines."""
    return revenue_bridge(raw_lines(spark, folder), landing_files(spark, folder))
