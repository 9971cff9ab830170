"""The clean tables stated in SQL (DuckDB dialect) over ``order_lines_raw``
and ``landing_files``, used to check the DataFrame implementation.

``clean_sql(profile, where)`` returns a ``WITH`` prefix that defines a
relation named ``clean``; append a ``SELECT`` over it.
"""

from __future__ import annotations

PARSED_DATE_SQL = r"""CASE
      WHEN regexp_full_match(ORDERDATE, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN CAST(try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') AS DATE)
      WHEN regexp_full_match(ORDERDATE, '\d{4}-\d{2}-\d{2}')
        THEN CAST(try_strptime(ORDERDATE, '%Y-%m-%d') AS DATE)
    END"""

STATUS_CASE_SQL = """CASE upper({c})
      WHEN 'SHIPPED' THEN 'ENVIADO' WHEN 'CANCELLED' THEN 'CANCELADO'
      WHEN 'IN PROCESS' THEN 'EM PROCESSAMENTO' WHEN 'RESOLVED' THEN 'RESOLVIDO'
      WHEN 'DISPUTED' THEN 'EM DISPUTA' WHEN 'ON HOLD' THEN 'EM ESPERA' END"""

LINE_AMOUNT_SQL = ("CAST(round(CAST(PRICEEACH AS DECIMAL(22,6)) * CAST(QUANTITYORDERED AS DECIMAL(10,0)), 2)"
                   " AS DOUBLE)")

_SURVIVOR_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in (
        "_landed_at", "file_id", "SALES", "QUANTITYORDERED", "PRICEEACH", "ORDERNUMBER",
        "ORDERLINENUMBER", "ORDERDATE", "STATUS", "QTR_ID", "MONTH_ID", "YEAR_ID", "COUNTRY"))


def staged_sql(where: str = "TRUE", p: str = "") -> str:
    """CTEs ``{p}parsed`` (dates parsed, calendar recomputed, keys required,
    landing time attached) over raw rows selected by ``where``; without
    the leading ``WITH``."""
    return f"""{p}stamped AS (
  SELECT r.*, l.landed_at AS _landed_at
  FROM order_lines_raw r LEFT JOIN landing_files l ON r.file_id = l.file_id
  WHERE {where}
), {p}dated AS (
  SELECT * REPLACE ({PARSED_DATE_SQL} AS ORDERDATE) FROM {p}stamped
), {p}parsed AS (
  SELECT * REPLACE (CAST(quarter(ORDERDATE) AS INTEGER) AS QTR_ID,
                    CAST(month(ORDERDATE) AS INTEGER) AS MONTH_ID,
                    CAST(year(ORDERDATE) AS INTEGER) AS YEAR_ID)
  FROM {p}dated WHERE ORDERNUMBER IS NOT NULL
)"""


def deduped_sql(keys: str, where: str = "TRUE", p: str = "") -> str:
    """Adds CTE ``{p}survivors``: one row per ``keys``, newest version first."""
    return staged_sql(where, p) + f""", {p}survivors AS (
  SELECT * EXCLUDE (_rn, _landed_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {_SURVIVOR_ORDER}) AS _rn
    FROM {p}parsed) WHERE _rn = 1
)"""


def clean_sql(profile: str = "pipeline", where: str = "TRUE", p: str = "",
              with_keyword: bool = True) -> str:
    """CTEs ending in ``{p}clean``, the clean table of the selected raw rows."""
    head = "WITH " if with_keyword else ""
    if profile == "pipeline":
        return head + deduped_sql("ORDERNUMBER, ORDERLINENUMBER", where, p) + f""", {p}clean AS (
  SELECT ORDERNUMBER AS numero_pedido, QUANTITYORDERED AS quantidade_pedida,
         PRICEEACH AS preco_unitario, ORDERLINENUMBER AS numero_linha_pedido, SALES AS vendas,
         ORDERDATE AS data_pedido,
         coalesce({STATUS_CASE_SQL.format(c='STATUS')}, STATUS) AS status_pedido,
         QTR_ID AS trimestre, MONTH_ID AS mes, YEAR_ID AS ano, COUNTRY,
         {LINE_AMOUNT_SQL} AS vendas_calculado
  FROM {p}survivors
)"""
    return head + deduped_sql("ORDERDATE, ORDERLINENUMBER", where, p) + f""", {p}clean AS (
  SELECT * FROM (
    SELECT ORDERNUMBER AS numero_pedido, ORDERLINENUMBER AS numero_linha_pedido,
           ORDERDATE AS data_pedido, YEAR_ID AS ano, QTR_ID AS trimestre, MONTH_ID AS mes,
           coalesce({STATUS_CASE_SQL.format(c='STATUS')}, upper(STATUS)) AS status_pedido,
           QUANTITYORDERED AS quantidade_pedida, PRICEEACH AS preco_unitario, SALES AS vendas,
           CAST(QUANTITYORDERED AS DOUBLE) * PRICEEACH AS vendas_calculado
    FROM {p}survivors)
  WHERE vendas > 0 AND vendas_calculado > 0
)"""


MONEY_SUM_SQL = "CAST(round(sum(CAST({c} AS DECIMAL(30,10))), 2) AS DOUBLE)"


def money_sum_sql(c: str = "vendas_calculado") -> str:
    return MONEY_SUM_SQL.format(c=c)
