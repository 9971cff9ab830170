"""Marts (gold layer) over the clean table, and the queries that read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.functions.money import money_sum
from ordermart.operators import marts as M
from ordermart.plans.clean_sql import clean_sql, money_sum_sql
from ordermart.plans.report import RunReport
from ordermart.plans.silver import clean_lines, load_clean, read_clean
from ordermart.session import new_workspace, reliable_checkpoint
from ordermart.sources.store import TableStore
from ordermart.sources.tables import landing_files, raw_lines

STACK_COLUMNS = ("mart", "ano", "mes", "status_pedido", "pedidos", "vendas_total",
                 "quantidade_total", "linhas")
STACK_TYPES = {"ano": "int", "mes": "int", "status_pedido": "string", "pedidos": "bigint",
               "vendas_total": "double", "quantidade_total": "bigint", "linhas": "bigint"}

# Mart name -> (builder, column renamed to 'pedidos') for each rule set.
PIPELINE_MARTS = {
    "sales_by_year": (M.sales_by_year, None),
    "sales_by_status": (M.sales_by_status, "total_pedidos"),
    "top_months_by_orders": (M.top_months_of_table, "top_pedidos"),
}
NOTEBOOK_MARTS = {
    "sales_by_month": (M.sales_by_month, None),
    "orders_by_status": (M.orders_by_status, "total_pedidos"),
    "orders_by_year": (M.orders_by_year, "top_pedidos"),
}

MART_INPUT = ("ano", "mes", "status_pedido", M.ORDER, M.LINE, M.UNITS, M.REVENUE)


def stacked(name: str, mart: DataFrame, count_column: str | None) -> DataFrame:
    """A mart in the common stacked layout, absent columns NULL."""
    df = mart.withColumnRenamed(count_column, "pedidos") if count_column else mart
    cols = [F.lit(name).alias("mart")]
    for c in STACK_COLUMNS[1:]:
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(STACK_TYPES[c]).alias(c))
    return df.select(*cols)


def refresh_marts(store: TableStore, profile: str = "pipeline",
                  report: RunReport | None = None, merged: bool = False) -> dict[str, str]:
    """Read the clean table, rebuild each mart and replace its gold table.

    A table by order ranges leaves out replaced rows with a join on every read.  With ``merged`` that
    is done once for all marts, and the columns that they need are written in between.
    """
    report = report or RunReport(f"gold:{profile}")
    clean = read_clean(store, profile)
    if merged:
        clean = store.stage(clean.select(*MART_INPUT), "mart-lines")
    specs = PIPELINE_MARTS if profile == "pipeline" else NOTEBOOK_MARTS
    names = {}
    for name, (build, _) in specs.items():
        with report.stage(name):
            store.replace(report.watch(name, build(clean)), "gold", name)
        names[name] = store.name("gold", name)
    report.collect_watched()
    report.finish()
    return names


def read_stacked(store: TableStore, profile: str = "pipeline") -> DataFrame:
    specs = PIPELINE_MARTS if profile == "pipeline" else NOTEBOOK_MARTS
    parts = [stacked(name, store.read("gold", name), cnt) for name, (_, cnt) in specs.items()]
    return reduce(DataFrame.unionByName, parts)


def _refresh(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    store = TableStore(spark, new_workspace(spark, f"gold-{profile}"))
    load_clean(store, raw_lines(spark, folder), landing_files(spark, folder), profile)
    refresh_marts(store, profile)
    return read_stacked(store, profile)


# Queries.

def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Create the clean table, rebuild the three production marts, return them stacked."""
    return _refresh(spark, folder, "pipeline")


def gold_refresh_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Prototype clean table and its three marts, stacked."""
    return _refresh(spark, folder, "notebook")


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_by_year(clean_lines(spark, folder))


def sales_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_by_status(clean_lines(spark, folder))


def top_months_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_months_by_orders(clean_lines(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_by_month(clean_lines(spark, folder, "notebook"))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return M.orders_by_status(clean_lines(spark, folder, "notebook"))


def orders_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.orders_by_year(clean_lines(spark, folder, "notebook"))


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_by_quarter(clean_lines(spark, folder))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_by_country(clean_lines(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return M.order_totals(clean_lines(spark, folder))


def status_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.status_revenue_by_year(clean_lines(spark, folder))


def monthly_growth(clean: DataFrame) -> DataFrame:
    """Monthly revenue against the calendar month before.

    The previous month is found with an equi-join of the monthly totals on
    the computed previous (year, month), not with a global ``lag`` that
    would sort every month in one task.
    """
    monthly = (clean.filter(F.col("ano").isNotNull() & F.col("mes").isNotNull())
               .groupBy("ano", "mes").agg(M.revenue()))
    prev = monthly.select(
        F.when(F.col("mes") == 12, F.col("ano") + 1).otherwise(F.col("ano")).alias("ano"),
        F.when(F.col("mes") == 12, F.lit(1)).otherwise(F.col("mes") + 1).alias("mes"),
        F.col("vendas_total").alias("previous_total"))
    joined = monthly.join(prev, ["ano", "mes"], "left")
    growth = F.when(F.col("previous_total") != 0,
                    (F.col("vendas_total") - F.col("previous_total")) / F.col("previous_total"))
    return joined.select("ano", "mes", "vendas_total", "previous_total", growth.alias("growth"))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_growth(clean_lines(spark, folder))


def top_orders(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` orders by revenue within each year and month.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so each month ships at most k rows per partition.
    """
    per_order = clean.groupBy("ano", "mes", "numero_pedido").agg(
        money_sum(F.col("vendas_calculado")).alias("vendas_total"),
        M.units(), F.count(F.lit(1)).alias("itens"))
    w = Window.partitionBy("ano", "mes").orderBy(F.col("vendas_total").desc_nulls_last(),
                                                F.col("numero_pedido").asc_nulls_last())
    ranked = per_order.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("ano", "mes", "rank", "numero_pedido", "vendas_total",
                         "quantidade_total", "itens")


def top_orders_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_orders(clean_lines(spark, folder), k)


class MartMismatch(AssertionError):
    """Marts disagree with each other or with the clean table on units."""


def reconcile_marts(clean: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Units, revenue and line counts of the clean table and each production mart."""
    parts = [clean.agg(F.lit("clean").alias("source"),
                       F.sum(F.col("quantidade_pedida").cast("bigint")).alias("units"),
                       money_sum(F.col("vendas_calculado")).alias("revenue"),
                       F.count(F.lit(1)).alias("line_count"))]
    line_col = {"sales_by_year": "linhas", "sales_by_status": "total_pedidos",
                "top_months_by_orders": "linhas"}
    for name, mart in marts.items():
        parts.append(mart.agg(F.lit(name).alias("source"),
                              F.sum("quantidade_total").cast("bigint").alias("units"),
                              money_sum(F.col("vendas_total")).alias("revenue"),
                              F.sum(line_col[name]).cast("bigint").alias("line_count")))
    return reduce(DataFrame.unionByName, parts)


def mart_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per source; raises :class:`MartMismatch` when units disagree."""
    clean = reliable_checkpoint(clean_lines(spark, folder))
    marts = {name: build(clean) for name, (build, _) in PIPELINE_MARTS.items()}
    result = reliable_checkpoint(reconcile_marts(clean, marts))
    units = {r.units for r in result.select("units").collect()}
    if len(units) > 1:
        raise MartMismatch(f"units differ between clean table and marts: {sorted(map(str, units))}")
    return result


_REV = money_sum_sql()
_CLEAN = clean_sql("pipeline")
_CLEAN_NB = clean_sql("notebook")
SALES_BY_YEAR_SQL = _CLEAN + f"""
SELECT ano, {_REV} AS vendas_total, sum(quantidade_pedida) AS quantidade_total,
       count(*) AS linhas
FROM clean GROUP BY ano ORDER BY ano DESC NULLS LAST"""
SALES_BY_STATUS_SQL = _CLEAN + f"""
SELECT status_pedido, {_REV} AS vendas_total, sum(quantidade_pedida) AS quantidade_total,
       count(*) AS total_pedidos
FROM clean GROUP BY status_pedido ORDER BY total_pedidos DESC"""
TOP_MONTHS_BY_ORDERS_SQL = _CLEAN + f"""
SELECT ano, mes, count(DISTINCT numero_pedido) AS top_pedidos, {_REV} AS vendas_total,
       sum(quantidade_pedida) AS quantidade_total, count(numero_linha_pedido) AS linhas
FROM clean GROUP BY ano, mes ORDER BY top_pedidos DESC"""
SALES_BY_MONTH_SQL = _CLEAN_NB + f"""
SELECT ano, mes, {_REV} AS vendas_total, sum(quantidade_pedida) AS quantidade_total
FROM clean GROUP BY ano, mes"""
ORDERS_BY_STATUS_SQL = _CLEAN_NB + f"""
SELECT status_pedido, count(DISTINCT numero_pedido) AS total_pedidos, {_REV} AS vendas_total,
       sum(quantidade_pedida) AS quantidade_total
FROM clean GROUP BY status_pedido"""
ORDERS_BY_YEAR_SQL = _CLEAN_NB + f"""
SELECT ano, count(DISTINCT numero_pedido) AS top_pedidos, {_REV} AS vendas_total,
       sum(quantidade_pedida) AS quantidade_total, count(numero_linha_pedido) AS linhas
FROM clean GROUP BY ano"""
SALES_BY_QUARTER_SQL = _CLEAN + f"""
SELECT ano, trimestre, {_REV} AS vendas_total, sum(quantidade_pedida) AS quantidade_total,
       count(*) AS linhas
FROM clean GROUP BY ano, trimestre"""
SALES_BY_COUNTRY_SQL = _CLEAN + f"""
SELECT ano, upper(regexp_replace(COUNTRY, '^\\s+|\\s+$', '', 'g')) AS country, {_REV} AS vendas_total,
       sum(quantidade_pedida) AS quantidade_total, count(*) AS linhas
FROM clean GROUP BY 1, 2"""
ORDER_TOTALS_SQL = _CLEAN + f"""
SELECT numero_pedido, min(data_pedido) AS first_date, max(data_pedido) AS last_date,
       count(*) AS lines, {_REV} AS vendas_total, sum(quantidade_pedida) AS quantidade_total,
       count(DISTINCT status_pedido) AS statuses
FROM clean GROUP BY numero_pedido"""
STATUS_REVENUE_BY_YEAR_SQL = _CLEAN + """
SELECT ano""" + "".join(
    f""",
       CAST(round(sum(CASE WHEN status_pedido = '{label}'
                           THEN coalesce(CAST(vendas_calculado AS DECIMAL(30,10)), 0) END), 2)
            AS DOUBLE) AS {name}"""
    for name, label in M.PIVOT_LABELS.items()) + """,
       CAST(round(sum(CASE WHEN status_pedido IS NULL OR status_pedido NOT IN (""" + ", ".join(
    f"'{v}'" for v in M.PIVOT_LABELS.values()) + """)
                           THEN coalesce(CAST(vendas_calculado AS DECIMAL(30,10)), 0) END), 2)
            AS DOUBLE) AS other
FROM clean GROUP BY ano"""
MONTHLY_REVENUE_GROWTH_SQL = _CLEAN + f""", monthly AS (
  SELECT ano, mes, {_REV} AS vendas_total FROM clean
  WHERE ano IS NOT NULL AND mes IS NOT NULL GROUP BY ano, mes)
SELECT m.ano, m.mes, m.vendas_total, p.vendas_total AS previous_total,
       CASE WHEN p.vendas_total <> 0 THEN (m.vendas_total - p.vendas_total) / p.vendas_total END
         AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.ano * 12 + p.mes = m.ano * 12 + m.mes - 1"""
TOP_ORDERS_BY_REVENUE_SQL = _CLEAN + f""", per_order AS (
  SELECT ano, mes, numero_pedido, {_REV} AS vendas_total,
         sum(quantidade_pedida) AS quantidade_total, count(*) AS itens
  FROM clean GROUP BY ano, mes, numero_pedido)
SELECT ano, mes, rank, numero_pedido, vendas_total, quantidade_total, itens FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano, mes
              ORDER BY vendas_total DESC NULLS LAST, numero_pedido) AS INTEGER) AS rank
  FROM per_order) WHERE rank <= 10"""


def approx_distinct_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from ordermart.operators.estimates import approx_distinct_orders
    return approx_distinct_orders(clean_lines(spark, folder))


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from ordermart.operators.estimates import approx_amount_quantiles
    return approx_amount_quantiles(clean_lines(spark, folder))


def order_segments_kmeans(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    from ordermart.operators.estimates import order_segments
    return order_segments(clean_lines(spark, folder), k)


def revenue_forecast_monthly(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    from ordermart.operators.estimates import revenue_forecast
    return revenue_forecast(clean_lines(spark, folder), horizon)
