"""Single cleaning steps applied to the whole raw table, for inspection.

Each query shows one stage of the clean-table build on its own, so a
change of rules can be checked stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import clean as C
from ordermart.operators.dedup import dedup_date_line, dedup_order_line
from ordermart.plans.clean_sql import (LINE_AMOUNT_SQL, PARSED_DATE_SQL, STATUS_CASE_SQL,
                                       deduped_sql)
from ordermart.plans.silver import prepared
from ordermart.sources.tables import landing_files, raw_lines

RAW_SELECT = ("ORDERNUMBER, QUANTITYORDERED, PRICEEACH, ORDERLINENUMBER, SALES, {date}, {status},"
              " {qtr}, {month}, {year}, COUNTRY, file_id")


def parse_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the order date parsed; the count of unparsed dates is
    observed as metric ``unparsed_dates`` when the result is computed."""
    raw = raw_lines(spark, folder)
    parsed = C.parse_order_date(raw)
    watch = Observation("order_dates")
    return parsed.observe(watch, F.count(F.when(F.col("ORDERDATE").isNull(), 1)).alias("unparsed_dates"),
                          F.count(F.lit(1)).alias("rows"))


def recompute_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return C.recompute_calendar(C.parse_order_date(raw_lines(spark, folder)))


def drop_null_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_null_order_numbers(raw_lines(spark, folder))


def recode_status(spark: SparkSession, folder: str) -> DataFrame:
    return C.recode_status(raw_lines(spark, folder), unmapped="keep")


def recode_status_upper(spark: SparkSession, folder: str) -> DataFrame:
    return C.recode_status(raw_lines(spark, folder), unmapped="upper")


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    return C.add_line_amount(raw_lines(spark, folder), rounded=True)


def line_amount_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    return C.add_line_amount(raw_lines(spark, folder), rounded=False)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.rename_columns(C.add_line_amount(raw_lines(spark, folder), rounded=True))


def project_model(spark: SparkSession, folder: str) -> DataFrame:
    return C.project_model(C.add_line_amount(raw_lines(spark, folder), rounded=False))


def filter_positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return C.keep_positive(project_model(spark, folder))


def dedup_order_line_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (order, line) of the prepared raw lines, newest version winning."""
    return dedup_order_line(prepared(raw_lines(spark, folder)), landing_files(spark, folder))


def dedup_date_line_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (order date, line) of the prepared raw lines."""
    return dedup_date_line(prepared(raw_lines(spark, folder)), landing_files(spark, folder))


def _raw_sql(date="ORDERDATE", status="STATUS", qtr="QTR_ID", month="MONTH_ID", year="YEAR_ID",
             extra="", where="") -> str:
    cols = RAW_SELECT.format(date=date, status=status, qtr=qtr, month=month, year=year)
    return f"SELECT {cols}{extra} FROM order_lines_raw {where}"


PARSE_ORDER_DATE_SQL = _raw_sql(date=PARSED_DATE_SQL + " AS ORDERDATE")
RECOMPUTE_CALENDAR_SQL = f"""WITH p AS ({PARSE_ORDER_DATE_SQL})
SELECT * REPLACE (CAST(quarter(ORDERDATE) AS INTEGER) AS QTR_ID,
                  CAST(month(ORDERDATE) AS INTEGER) AS MONTH_ID,
                  CAST(year(ORDERDATE) AS INTEGER) AS YEAR_ID) FROM p"""
DROP_NULL_ORDER_NUMBERS_SQL = _raw_sql(where="WHERE ORDERNUMBER IS NOT NULL")
RECODE_STATUS_SQL = _raw_sql(
    status=f"coalesce({STATUS_CASE_SQL.format(c='STATUS')}, STATUS) AS STATUS")
RECODE_STATUS_UPPER_SQL = _raw_sql(
    status=f"coalesce({STATUS_CASE_SQL.format(c='STATUS')}, upper(STATUS)) AS STATUS")
LINE_AMOUNT_SQL_QUERY = _raw_sql(extra=f", {LINE_AMOUNT_SQL} AS SALES_CALCULADO")
LINE_AMOUNT_UNROUNDED_SQL = _raw_sql(
    extra=", CAST(QUANTITYORDERED AS DOUBLE) * PRICEEACH AS SALES_CALCULADO")
RENAME_COLUMNS_SQL = f"""SELECT ORDERNUMBER AS numero_pedido, QUANTITYORDERED AS quantidade_pedida,
  PRICEEACH AS preco_unitario, ORDERLINENUMBER AS numero_linha_pedido, SALES AS vendas,
  ORDERDATE AS data_pedido, STATUS AS status_pedido, QTR_ID AS trimestre, MONTH_ID AS mes,
  YEAR_ID AS ano, COUNTRY, file_id, {LINE_AMOUNT_SQL} AS vendas_calculado
FROM order_lines_raw"""
PROJECT_MODEL_SQL = """SELECT ORDERNUMBER AS numero_pedido, ORDERLINENUMBER AS numero_linha_pedido,
  ORDERDATE AS data_pedido, YEAR_ID AS ano, QTR_ID AS trimestre, MONTH_ID AS mes,
  STATUS AS status_pedido, QUANTITYORDERED AS quantidade_pedida, PRICEEACH AS preco_unitario,
  SALES AS vendas, CAST(QUANTITYORDERED AS DOUBLE) * PRICEEACH AS vendas_calculado
FROM order_lines_raw"""
FILTER_POSITIVE_AMOUNTS_SQL = (f"SELECT * FROM ({PROJECT_MODEL_SQL}) "
                               "WHERE vendas > 0 AND vendas_calculado > 0")
DEDUP_ORDER_LINE_SQL = ("WITH " + deduped_sql("ORDERNUMBER, ORDERLINENUMBER")
                        + "\nSELECT * FROM survivors")
DEDUP_DATE_LINE_SQL = ("WITH " + deduped_sql("ORDERDATE, ORDERLINENUMBER")
                       + "\nSELECT * FROM survivors")
