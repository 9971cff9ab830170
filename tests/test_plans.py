"""Physical plans: pruned scans, pushed filters, no Python evaluation."""

from __future__ import annotations

from ordermart.operators import marts
from ordermart.plans import gold, quality, silver
from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_plan_without_python_and_with_pruned_scan(spark):
    folder = data_dir("sf0.001")
    for df in (gold.sales_by_year(spark, folder), gold.top_months_by_orders(spark, folder),
               silver.clean_lines(spark, folder, "notebook"), quality.late_arriving_lines(spark, folder)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    text = plan_text(gold.sales_by_year(spark, folder))
    assert "ReadSchema" in text
    assert "HashAggregate" in text


def test_filter_reaches_the_scan(spark):
    folder = data_dir("sf0.001")
    text = plan_text(silver.clean_lines(spark, folder))
    assert "PushedFilters: [IsNotNull(ORDERNUMBER)" in text


def test_dedup_limits_each_key_before_the_shuffle(spark):
    folder = data_dir("sf0.001")
    text = plan_text(silver.clean_lines(spark, folder))
    limits = [line for line in text.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("row_number(), 1, Partial") for line in limits)
    assert any(line.rstrip().endswith("row_number(), 1, Final") for line in limits)


def test_monthly_orders_of_a_table_are_counted_without_partial_sums(spark):
    lines = spark.createDataFrame(
        [(2021, 1, 7, 1, 2, 1.5), (2021, 1, 7, None, 1, None), (2021, 1, 8, 1, None, 2.5), (2021, 2, 7, 2, 3, 1.0), (None, None, 9, 1, 1, 0.5)],
        "ano int, mes int, numero_pedido bigint, numero_linha_pedido int, quantidade_pedida int, vendas_calculado double")
    found = marts.top_months_of_table(lines)
    assert found.columns == marts.top_months_by_orders(lines).columns
    assert found.collect() == marts.top_months_by_orders(lines).collect()
    build, _ = gold.PIPELINE_MARTS["top_months_by_orders"]
    by_order = [line for line in plan_text(build(lines)).splitlines() if "Aggregate(keys=[" in line and "numero_pedido" in line.split("]")[0]]
    assert by_order and not any("sum(" in line for line in by_order)


def test_merge_reads_only_touched_buckets(spark):
    from pyspark.sql import functions as F

    from ordermart.plans.silver import BUCKET, CLEAN_TABLE, load_clean
    from ordermart.session import new_workspace
    from ordermart.sources.store import TableStore
    from rows import files_frame, landed, raw_frame
    store = TableStore(spark, new_workspace(spark, "test-prune"))
    load_clean(store, raw_frame(spark), files_frame(spark, [(1, landed(1))]), buckets=8)
    stored = store.read("silver", CLEAN_TABLE["pipeline"])
    text = plan_text(stored.filter(F.col(BUCKET).isin([3])))
    assert "PartitionFilters: [isnotnull(_bucket" in text and "IN (3)" in text.replace("= 3", "IN (3)")
