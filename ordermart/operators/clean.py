"""Cleaning steps of the raw order lines.

Each step is a pure ``DataFrame -> DataFrame`` function over the raw column
names, so the steps chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import dates, money, status

# Raw (landing) schema of an order line, in file order.
RAW_COLUMNS = (
    ("ORDERNUMBER", "bigint"),
    ("QUANTITYORDERED", "int"),
    ("PRICEEACH", "double"),
    ("ORDERLINENUMBER", "int"),
    ("SALES", "double"),
    ("ORDERDATE", "string"),
    ("STATUS", "string"),
    ("QTR_ID", "int"),
    ("MONTH_ID", "int"),
    ("YEAR_ID", "int"),
)
OPTIONAL_RAW_COLUMNS = (("COUNTRY", "string"),)

# Working column -> clean-table column.
MODEL_NAMES = {
    "ORDERNUMBER": "numero_pedido",
    "QUANTITYORDERED": "quantidade_pedida",
    "PRICEEACH": "preco_unitario",
    "ORDERLINENUMBER": "numero_linha_pedido",
    "SALES": "vendas",
    "ORDERDATE": "data_pedido",
    "STATUS": "status_pedido",
    "QTR_ID": "trimestre",
    "MONTH_ID": "mes",
    "YEAR_ID": "ano",
    "SALES_CALCULADO": "vendas_calculado",
}

# Column order of the prototype clean table (working names).
MODEL_ORDER = (
    "ORDERNUMBER", "ORDERLINENUMBER", "ORDERDATE", "YEAR_ID", "QTR_ID", "MONTH_ID",
    "STATUS", "QUANTITYORDERED", "PRICEEACH", "SALES", "SALES_CALCULADO",
)


def parse_order_date(df: DataFrame, column: str = "ORDERDATE") -> DataFrame:
    """Replace the order-date text by a DATE; unparseable text becomes NULL."""
    data_type = df.schema[column].dataType
    return df.withColumn(column, dates.order_date(column, data_type))


def recompute_calendar(df: DataFrame, date: str = "ORDERDATE", year: str = "YEAR_ID",
                       month: str = "MONTH_ID", quarter: str = "QTR_ID") -> DataFrame:
    """Overwrite reported year, month and quarter with those of the date."""
    d = F.col(date)
    return df.withColumns({year: F.year(d), month: F.month(d), quarter: F.quarter(d)})


def drop_null_order_numbers(df: DataFrame, key: str = "ORDERNUMBER") -> DataFrame:
    """Keep rows with an order number (NaN counts as missing for float keys)."""
    cond = F.col(key).isNotNull()
    if df.schema[key].dataType.typeName() in ("double", "float"):
        cond = cond & ~F.isnan(F.col(key))
    return df.filter(cond)


def recode_status(df: DataFrame, column: str = "STATUS", unmapped: str = "keep") -> DataFrame:
    """Recode statuses to the six target labels; see :func:`status.recode`."""
    return df.withColumn(column, status.recode(F.col(column), unmapped))


def add_line_amount(df: DataFrame, rounded: bool = True, quantity: str = "QUANTITYORDERED",
                    price: str = "PRICEEACH", out: str = "SALES_CALCULADO") -> DataFrame:
    """Append units x price, rounded half up to cents unless ``rounded`` is False."""
    scale = 2 if rounded else None
    return df.withColumn(out, money.line_amount(F.col(quantity), F.col(price), scale))


def rename_columns(df: DataFrame, mapping: dict[str, str] = MODEL_NAMES) -> DataFrame:
    """Rename in place; absent names are skipped and other columns are kept."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def project_model(df: DataFrame, order=MODEL_ORDER, mapping: dict[str, str] = MODEL_NAMES) -> DataFrame:
    """Select the model columns in a fixed order under clean names; drop the rest."""
    return df.select(*[F.col(c).alias(mapping[c]) for c in order])


def keep_positive(df: DataFrame, columns=("vendas", "vendas_calculado")) -> DataFrame:
    """Keep rows whose every listed amount is strictly positive (NULL fails)."""
    cond = None
    for c in columns:
        term = F.coalesce(F.col(c) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return df.filter(cond)
