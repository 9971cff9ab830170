"""Data-quality queries over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import quality as Q
from ordermart.plans.clean_sql import LINE_AMOUNT_SQL, PARSED_DATE_SQL, clean_sql, money_sum_sql
from ordermart.plans.silver import clean_lines
from ordermart.sources.tables import landing_files, raw_lines


def reconcile_amounts(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    return Q.mismatched_amounts(clean_lines(spark, folder), tolerance)


def amount_mismatch_by_month(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    return Q.mismatch_by_month(clean_lines(spark, folder), tolerance)


def calendar_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.calendar_mismatches(raw_lines(spark, folder))


def unparseable_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unparsed_date_texts(raw_lines(spark, folder), landing_files(spark, folder))


def unmapped_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unmapped_statuses(raw_lines(spark, folder))


def conflicting_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.conflicting_keys(raw_lines(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_rows(raw_lines(spark, folder))


def replayed_files(spark: SparkSession, folder: str) -> DataFrame:
    return Q.replays(landing_files(spark, folder), raw_lines(spark, folder))


def late_arriving_lines(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    return Q.late_lines(raw_lines(spark, folder), landing_files(spark, folder), days)


def file_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.file_profiles(raw_lines(spark, folder), landing_files(spark, folder))


_GAP = "(CAST(vendas AS DECIMAL(30,10)) - CAST(vendas_calculado AS DECIMAL(30,10)))"
_BAD = f"(vendas IS NOT NULL AND vendas_calculado IS NOT NULL AND abs({_GAP}) > 0.01)"

RECONCILE_AMOUNTS_SQL = clean_sql() + f"""
SELECT numero_pedido, numero_linha_pedido, vendas, vendas_calculado,
       CAST({_GAP} AS DOUBLE) AS difference
FROM clean WHERE {_BAD}"""

AMOUNT_MISMATCH_BY_MONTH_SQL = clean_sql() + f"""
SELECT ano, mes, count(*) AS line_count, count(*) FILTER (WHERE {_BAD}) AS mismatched,
       coalesce(CAST(round(sum(CASE WHEN {_BAD} THEN {_GAP} END), 2) AS DOUBLE), 0.0)
         AS net_difference,
       (count(*) FILTER (WHERE {_BAD}))::DOUBLE / count(*) AS mismatch_share
FROM clean GROUP BY ano, mes"""

CALENDAR_MISMATCH_REPORT_SQL = f"""WITH d AS (
  SELECT file_id, ORDERNUMBER, ORDERLINENUMBER, {PARSED_DATE_SQL} AS order_date,
         YEAR_ID, MONTH_ID, QTR_ID FROM order_lines_raw)
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN YEAR_ID IS NULL OR YEAR_ID <> year(order_date) THEN 'YEAR_ID' END,
      CASE WHEN MONTH_ID IS NULL OR MONTH_ID <> month(order_date) THEN 'MONTH_ID' END,
      CASE WHEN QTR_ID IS NULL OR QTR_ID <> quarter(order_date) THEN 'QTR_ID' END],
      lambda x: x IS NOT NULL) AS mismatched
  FROM d WHERE order_date IS NOT NULL)
WHERE len(mismatched) > 0"""

UNPARSEABLE_ORDER_DATES_SQL = f"""
SELECT r.ORDERDATE, count(*) AS row_count, count(DISTINCT r.file_id) AS file_count,
       min(l.landed_at) AS first_landed
FROM order_lines_raw r LEFT JOIN landing_files l ON r.file_id = l.file_id
WHERE ({PARSED_DATE_SQL}) IS NULL
GROUP BY r.ORDERDATE"""

_MAP = """CASE upper({c}) WHEN 'SHIPPED' THEN 'ENVIADO' WHEN 'CANCELLED' THEN 'CANCELADO'
  WHEN 'IN PROCESS' THEN 'EM PROCESSAMENTO' WHEN 'RESOLVED' THEN 'RESOLVIDO'
  WHEN 'DISPUTED' THEN 'EM DISPUTA' WHEN 'ON HOLD' THEN 'EM ESPERA' END"""
UNMAPPED_STATUS_VALUES_SQL = f"""
SELECT STATUS, count(*) AS row_count,
       {_MAP.format(c="regexp_replace(STATUS, '^[\\s\\xA0]+|[\\s\\xA0]+$', '', 'g')")} AS near_label
FROM order_lines_raw WHERE ({_MAP.format(c='STATUS')}) IS NULL GROUP BY STATUS"""

_RAW_NO_FILE = ("ORDERNUMBER, QUANTITYORDERED, PRICEEACH, ORDERLINENUMBER, SALES, ORDERDATE, "
                "STATUS, QTR_ID, MONTH_ID, YEAR_ID, COUNTRY")
CONFLICTING_DUPLICATE_KEYS_SQL = f"""
SELECT ORDERNUMBER, ORDERLINENUMBER, count(*) AS row_count,
       count(DISTINCT ({_RAW_NO_FILE})) AS versions, count(DISTINCT file_id) AS file_count
FROM order_lines_raw WHERE ORDERNUMBER IS NOT NULL
GROUP BY ORDERNUMBER, ORDERLINENUMBER
HAVING count(DISTINCT ({_RAW_NO_FILE})) > 1"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT file_id, count(*) AS row_count, count(DISTINCT ({_RAW_NO_FILE}, file_id)) AS distinct_rows,
       count(*) - count(DISTINCT ({_RAW_NO_FILE}, file_id)) AS repeated
FROM order_lines_raw GROUP BY file_id
HAVING count(*) - count(DISTINCT ({_RAW_NO_FILE}, file_id)) > 0"""

LATE_ARRIVING_LINES_SQL = f"""WITH d AS (
  SELECT l.landed_at, {PARSED_DATE_SQL} AS order_date
  FROM order_lines_raw r JOIN landing_files l ON r.file_id = l.file_id)
SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landing_month, count(*) AS line_count,
       count(order_date) AS dated_lines,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) - order_date >= 30) AS late_lines,
       CAST(max(CAST(landed_at AS DATE) - order_date) AS INTEGER) AS max_days_late
FROM d GROUP BY 1"""

FILE_LOAD_PROFILE_SQL = f"""
SELECT r.file_id, l.file_name, l.landed_at, count(*) AS row_count,
       count(*) FILTER (WHERE ORDERNUMBER IS NULL) AS null_order_numbers,
       count(*) FILTER (WHERE ({PARSED_DATE_SQL}) IS NULL) AS bad_dates,
       count(DISTINCT ORDERNUMBER) AS distinct_orders,
       {money_sum_sql('SALES')} AS reported_total,
       {money_sum_sql(LINE_AMOUNT_SQL)} AS computed_total
FROM order_lines_raw r JOIN landing_files l ON r.file_id = l.file_id
GROUP BY r.file_id, l.file_name, l.landed_at"""
