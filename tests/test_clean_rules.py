"""Clean-table rules on hand-built edge cases, for both rule sets."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from ordermart.operators import clean as C
from ordermart.operators import marts as M
from ordermart.plans.silver import clean_table
from rows import files_frame, landed, raw_frame


def by_year(df):
    out = {}
    for r in M.orders_by_year(df).collect():
        out[r.ano] = (r.vendas_total, r.quantidade_total, r.linhas, r.top_pedidos)
    return out


def test_pipeline_rules_keep_nine_rows(spark):
    clean = clean_table(raw_frame(spark), files_frame(spark, [(1, landed(1))]), "pipeline")
    assert clean.count() == 9
    assert clean.columns == ["numero_pedido", "quantidade_pedida", "preco_unitario",
                             "numero_linha_pedido", "vendas", "data_pedido", "status_pedido",
                             "trimestre", "mes", "ano", "COUNTRY", "vendas_calculado"]
    years = {r.ano: (r.vendas_total, r.quantidade_total, r.linhas)
             for r in M.sales_by_year(clean).collect()}
    assert years == {2021: (236.5, 10, 4), 2022: (126.5, 11, 5)}
    ranked = {(r.ano, r.mes): r for r in M.top_months_by_orders(clean).collect()}
    assert sum(r.linhas for r in ranked.values()) == 8
    winner = clean.filter(F.col("numero_pedido") == 3).collect()
    assert len(winner) == 1 and winner[0].vendas == 100.0


def test_notebook_rules_keep_six_rows(spark):
    clean = clean_table(raw_frame(spark), files_frame(spark, [(1, landed(1))]), "notebook")
    assert clean.count() == 6
    assert by_year(clean) == {2021: (216.5, 8, 3, 3), 2022: (86.5, 5, 2, 3)}
    statuses = {r.status_pedido for r in clean.collect()}
    assert statuses == {"CANCELADO", "ENVIADO", "EM ESPERA", "RESOLVIDO", "EM DISPUTA", None}


def test_newer_file_wins_despite_lower_amount(spark):
    old = raw_frame(spark, file_id=1)
    fix = raw_frame(spark, [(1, 1, 10.00, 1, 10.00, "1/5/2021 0:00", "Shipped", 1, 1, 2021)],
                    file_id=2)
    files = files_frame(spark, [(1, landed(1)), (2, landed(2))])
    clean = clean_table(old.unionByName(fix), files)
    row = clean.filter((F.col("numero_pedido") == 1) & (F.col("numero_linha_pedido") == 1)).collect()
    assert [(r.quantidade_pedida, r.vendas) for r in row] == [(1, 10.0)]
    assert clean.count() == 9


def test_date_parsing_accepts_only_exact_layouts(spark):
    texts = ["12/31/2021 23:59", "2021-03-04", " 1/5/2021 0:00", "1/5/2021 0:00:00", "1/5/21 0:00",
             "2/30/2021 0:00", "1/37/2021 0:00", "13/1/2021 0:00", "1/5/2021 24:00", "N/A", "", None,
             "01/05/2021 7:05", "1/5/2021 0:00 "]
    df = spark.createDataFrame([(t,) for t in texts], "ORDERDATE string")
    got = [r.ORDERDATE for r in C.parse_order_date(df).collect()]
    import datetime as dt
    assert got[0] == dt.date(2021, 12, 31) and got[1] == dt.date(2021, 3, 4)
    assert got[12] == dt.date(2021, 1, 5)
    assert all(v is None for v in got[2:12]) and got[13] is None


def test_status_recode_keeps_or_uppercases_unmapped(spark):
    values = ["Shipped", "shipped", "ſhipped", " Shipped", "Shipped ", "İn Process",
              "Backorder", "on hold", None]
    df = spark.createDataFrame([(v,) for v in values], "STATUS string")
    keep = [r.STATUS for r in C.recode_status(df, unmapped="keep").collect()]
    upper = [r.STATUS for r in C.recode_status(df, unmapped="upper").collect()]
    assert keep == ["ENVIADO", "ENVIADO", "ENVIADO", " Shipped", "Shipped ", "İn Process",
                    "Backorder", "EM ESPERA", None]
    assert upper == ["ENVIADO", "ENVIADO", "ENVIADO", " SHIPPED", "SHIPPED ", "İN PROCESS",
                     "BACKORDER", "EM ESPERA", None]


def test_line_amount_rounds_half_up_on_decimal_form(spark):
    df = spark.createDataFrame([(3, 0.335), (-3, 0.335), (23, 100.0), (0, 5.5), (None, 1.0),
                                (3, None), (1, 1.005)], "QUANTITYORDERED int, PRICEEACH double")
    rounded = [r.SALES_CALCULADO for r in C.add_line_amount(df).collect()]
    assert rounded == [1.01, -1.01, 2300.0, 0.0, None, None, 1.01]
    raw = [r.SALES_CALCULADO for r in C.add_line_amount(df, rounded=False).collect()]
    assert abs(raw[0] - 1.005) < 1e-12 and raw[4] is None


def test_line_amount_keeps_every_digit_of_a_price(spark):
    df = spark.createDataFrame([(1, 1.0049995), (1_000_000, 0.0000004), (1, 1e17), (2, 1e25)], "QUANTITYORDERED int, PRICEEACH double")
    assert [r.SALES_CALCULADO for r in C.add_line_amount(df).collect()] == [1.0, 0.4, 1e17, 2e25]


def test_sums_reject_amounts_out_of_range(spark):
    df = spark.createDataFrame([(2020, "ENVIADO", 1e21, 1), (2020, "ENVIADO", 1.0, 1)],
                               "ano int, status_pedido string, vendas_calculado double, quantidade_pedida int")
    for mart in (M.sales_by_year, M.status_revenue_by_year):
        with pytest.raises(Exception, match="out of range"):
            mart(df).collect()


def test_rename_keeps_positions_and_extras(spark):
    df = raw_frame(spark).withColumn("SALES_CALCULADO", F.lit(1.0))
    renamed = C.rename_columns(df)
    assert renamed.columns[:3] == ["numero_pedido", "quantidade_pedida", "preco_unitario"]
    assert renamed.columns[10:] == ["COUNTRY", "file_id", "vendas_calculado"]
    assert C.rename_columns(df.drop("STATUS")).count() == df.count()


def test_positive_filter_drops_null_zero_negative(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (1.0, None), (-1.0, 2.0), (None, None)],
                               "vendas double, vendas_calculado double")
    assert C.keep_positive(df).count() == 1
