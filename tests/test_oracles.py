"""Queries compared with the same computation stated in SQL and run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from ordermart.plans import  silver


def test_written_clean_tables_match_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(silver.silver_load(spark, folder), folder, silver.CLEAN_TABLE_SQL)
    assert_same(silver.silver_upsert(spark, folder), folder, silver.CLEAN_TABLE_SQL)
    assert_same(silver.silver_load_notebook(spark, folder), folder, silver.CLEAN_TABLE_NOTEBOOK_SQL)
