"""Keys that arrive in several versions, on made-up raw lines."""

from __future__ import annotations

from ordermart.operators.quality import conflicting_keys
from ordermart.sources.tables import dealt_by_key
from rows import raw_frame

LINE = (1, 2, 10.00, 1, 20.00, "1/5/2021 0:00", "Shipped", 1, 1, 2021)


def test_versions_and_files_of_each_key(spark):
    changed, without_line = (*LINE[:6], None, *LINE[7:]), (5, 2, 7.25, None, 14.50, None, None, 2, 4, 2022)
    raw = (raw_frame(spark, [LINE, LINE, changed, without_line], 1).unionByName(raw_frame(spark, [LINE, changed], 2))
           .unionByName(raw_frame(spark, [(*without_line[:1], 3, *without_line[2:]), (9, *LINE[1:]), (None, *LINE[1:])], 3))
           .unionByName(raw_frame(spark, [(9, *LINE[1:]), (None, *changed[1:])], 4)))
    assert sorted(map(tuple, conflicting_keys(raw).collect())) == [(1, 1, 5, 2, 2), (5, None, 2, 2, 2)]


def test_rows_are_brought_together_once(spark):
    plan = conflicting_keys(raw_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan


def test_larger_tables_get_more_partitions(spark):
    lines = spark.range(1000)
    assert dealt_by_key(lines, ["id"], 1000, rows_per_task=10).rdd.getNumPartitions() == 100
