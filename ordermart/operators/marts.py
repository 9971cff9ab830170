"""Aggregates of the clean table.

Revenue is the exact decimal sum of the line amounts rounded half up to
cents; units are summed as integers.  NULL group keys form their own group.
All aggregates are partial (map-side) hash aggregates, and the exact
distinct-order count is planned by Spark as a two-level aggregate, so hot
groups never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.logs import EDGE_SPACE
from ordermart.functions.money import exact, money_sum

REVENUE = "vendas_calculado"
UNITS = "quantidade_pedida"
ORDER = "numero_pedido"
LINE = "numero_linha_pedido"


def revenue() -> Column:
    return money_sum(F.col(REVENUE)).alias("vendas_total")


def units() -> Column:
    return F.sum(F.col(UNITS).cast("bigint")).alias("quantidade_total")


def rows(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def distinct_orders(name: str) -> Column:
    return F.count_distinct(F.col(ORDER)).alias(name)


def non_null_lines(name: str = "linhas") -> Column:
    return F.count(F.col(LINE)).alias(name)


# Production marts.

def sales_by_year(clean: DataFrame) -> DataFrame:
    """Per year: revenue, units, rows; newest year first, NULL last."""
    return (clean.groupBy("ano").agg(revenue(), units(), rows("linhas"))
            .orderBy(F.col("ano").desc_nulls_last()))


def sales_by_status(clean: DataFrame) -> DataFrame:
    """Per stored status: revenue, units and rows (lines, not orders)."""
    return (clean.groupBy("status_pedido").agg(revenue(), units(), rows("total_pedidos"))
            .orderBy(F.col("total_pedidos").desc(), F.col("status_pedido").asc_nulls_last()))


def top_months_by_orders(clean: DataFrame) -> DataFrame:
    """Per year and month: distinct orders, revenue, units, non-NULL lines; most orders first."""
    return (clean.groupBy("ano", "mes")
            .agg(distinct_orders("top_pedidos"), revenue(), units(), non_null_lines())
            .orderBy(F.col("top_pedidos").desc(), F.col("ano").asc_nulls_last(),
                     F.col("mes").asc_nulls_last()))


def top_months_of_table(clean: DataFrame) -> DataFrame:
    """:func:`top_months_by_orders` of a stored table, which is read twice.

    Counting orders apart from the sums moves only the orders of each month between tasks, and no partial sums
    of every order.
    """
    orders = clean.select("ano", "mes", ORDER).distinct().groupBy("ano", "mes").agg(F.count(ORDER).alias("top_pedidos"))
    sums = clean.groupBy(F.col("ano").alias("_ano"), F.col("mes").alias("_mes")).agg(revenue(), units(), non_null_lines())
    same = F.col("ano").eqNullSafe(F.col("_ano")) & F.col("mes").eqNullSafe(F.col("_mes"))
    return orders.join(sums, same).drop("_ano", "_mes").orderBy(
        F.col("top_pedidos").desc(), F.col("ano").asc_nulls_last(), F.col("mes").asc_nulls_last())


# Prototype marts.

def sales_by_month(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ano", "mes").agg(revenue(), units())


def orders_by_status(clean: DataFrame) -> DataFrame:
    return clean.groupBy("status_pedido").agg(distinct_orders("total_pedidos"), revenue(), units())


def orders_by_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ano").agg(distinct_orders("top_pedidos"), revenue(), units(),
                                    non_null_lines())


# Further summaries of the clean table.

def sales_by_quarter(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ano", "trimestre").agg(revenue(), units(), rows("linhas"))


def sales_by_country(clean: DataFrame) -> DataFrame:
    country = F.upper(F.regexp_replace(F.col("COUNTRY"), EDGE_SPACE, "")).alias("country")
    return clean.groupBy("ano", country).agg(revenue(), units(), rows("linhas"))


def order_totals(clean: DataFrame) -> DataFrame:
    """One row per order: date range, lines, revenue, units, distinct statuses."""
    return clean.groupBy(ORDER).agg(
        F.min("data_pedido").alias("first_date"),
        F.max("data_pedido").alias("last_date"),
        rows("lines"),
        revenue(),
        units(),
        F.count_distinct(F.col("status_pedido")).alias("statuses"),
    )


# Target labels pivoted into columns, in output order: column name -> stored label.
PIVOT_LABELS = {
    "enviado": "ENVIADO",
    "cancelado": "CANCELADO",
    "em_processamento": "EM PROCESSAMENTO",
    "resolvido": "RESOLVIDO",
    "em_disputa": "EM DISPUTA",
    "em_espera": "EM ESPERA",
}


def status_revenue_by_year(clean: DataFrame) -> DataFrame:
    """Yearly revenue with one column per target label and one for the rest.

    A cell with rows but no amount is 0.0; a cell with no rows is NULL.
    Conditional sums in one aggregate replace a pivot, so the plan needs no
    extra pass to find the distinct labels.
    """
    amount = exact(F.col(REVENUE))
    status = F.col("status_pedido")
    known = status.isin(*PIVOT_LABELS.values())

    def cell(cond: Column, name: str) -> Column:
        total = F.sum(F.when(cond, F.coalesce(amount, F.lit(0).cast("decimal(30,10)"))))
        return F.round(total, 2).cast("double").alias(name)

    cells = [cell(status == label, name) for name, label in PIVOT_LABELS.items()]
    cells.append(cell(status.isNull() | ~known, "other"))
    return clean.groupBy("ano").agg(*cells)
