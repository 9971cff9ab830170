"""Merges by order ranges, and what follows from them, against plain rebuilds."""

from __future__ import annotations

import datetime as dt
import os
import random
import threading
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from ordermart.plans import cycle, gold, silver
from ordermart.sources.tables import landing_files, raw_lines

KEYS = ("numero_pedido", "numero_linha_pedido")
SCHEMA = ("numero_pedido bigint, numero_linha_pedido int, status_pedido string, ano int, mes int, quantidade_pedida int, "
          "vendas_calculado double")


def rows(df) -> list[str]:
    return sorted(repr(tuple(r)) for r in df.collect())


def made_up_lines(spark, draw: random.Random, orders: range, count: int):
    """Clean lines made up for the test; every third belongs to order 7."""
    found = {}
    for _ in range(count):
        order = 7 if draw.random() < 0.3 else draw.choice(orders)
        found[order, draw.choice([None, *range(60)])] = (
            draw.choice(["ENVIADO", "Pending", None]), draw.choice([2021, 2022, None]), draw.choice([1, 2, None]),
            draw.choice([None, 1, 5]), draw.choice([None, 10.25, -3.1]))
    return spark.createDataFrame([(*k, *v) for k, v in found.items()], SCHEMA)


def test_restatements_equal_one_rebuild_per_month(spark, small_dir):
    raw, files = raw_lines(spark, small_dir), landing_files(spark, small_dir)
    final = {(r.numero_pedido, r.numero_linha_pedido): r for r in silver.clean_table(raw, files).collect()}
    for found in cycle.revenue_restatements(spark, small_dir).collect():
        end = dt.datetime(found.ano + found.mes // 12, found.mes % 12 + 1, 1)
        month = (found.ano, found.mes)
        closing = {(r.numero_pedido, r.numero_linha_pedido): r.vendas_calculado or 0 for r in silver.clean_table(
            silver.raw_landed(raw, files, before=str(end)), files).collect() if (r.ano, r.mes) == month}
        now = {k: r.vendas_calculado or 0 for k, r in final.items() if (r.ano, r.mes) == month}
        expected = (sum(closing.values()), sum(v for k, v in now.items() if k not in closing),
                    sum(v for k, v in closing.items() if k not in now), sum(now[k] - closing[k] for k in now.keys() & closing), sum(now.values()))
        assert tuple(found)[2:] == pytest.approx(expected, abs=0.005)


def test_layers_report_rows_and_times(spark, small_dir):
    found = {(r.run, r.layer, r.stage): r.rows for r in cycle.run_metrics(spark, small_dir).collect()}
    assert len(found) == 12 and found[1, "silver", "read"] == raw_lines(spark, small_dir).count()
    assert found[1, "silver", "write"] == silver.clean_lines(spark, small_dir).count()
    assert found[2, "silver", "read"] == found[2, "bronze", "append"] <= found[2, "bronze", "read"]
    assert found[2, "gold", "sales_by_year"] == cycle.full_refresh_cycle(spark, small_dir).count()
