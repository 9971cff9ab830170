"""Upsert laws and the staged clean-table load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.operators.merge import DuplicateKeys, require_unique, schema_diff, upsert
from ordermart.plans.bronze import BRONZE_TABLE, load_landed
from ordermart.plans.silver import BUCKET, CLEAN_KEYS, CLEAN_TABLE, clean_table, load_clean, read_clean
from ordermart.session import new_workspace
from ordermart.sources.store import TableStore
from rows import files_frame, landed, raw_frame


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_update_insert_and_idempotence(spark):
    files = files_frame(spark, [(1, landed(1)), (2, landed(2))])
    target = clean_table(raw_frame(spark, file_id=1), files)
    src_raw = raw_frame(spark, [(1, 1, 10.0, 1, 10.0, "1/5/2021 0:00", "Shipped", 1, 1, 2021),
                                (9, 1, 1.0, 1, 1.0, "1/6/2021 0:00", "Shipped", 1, 1, 2021)], file_id=2)
    source = clean_table(src_raw, files)
    once = upsert(target, source, list(CLEAN_KEYS))
    assert once.count() == 10
    updated = once.filter((F.col("numero_pedido") == 1) & (F.col("numero_linha_pedido") == 1))
    assert [r.vendas for r in updated.collect()] == [10.0]
    twice = upsert(once, source, list(CLEAN_KEYS))
    assert sorted_rows(once) == sorted_rows(twice)


def test_null_line_matches_only_null_safely(spark):
    files = files_frame(spark, [(1, landed(1))])
    clean = clean_table(raw_frame(spark), files)
    assert upsert(clean, clean, list(CLEAN_KEYS)).count() == 9
    assert upsert(clean, clean, list(CLEAN_KEYS), null_safe=False).count() == 10


def test_merge_by_held_keys_equals_merge_by_all_keys(spark):
    target = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (3, 1, "c")], "o int, l int, v string")
    source = spark.createDataFrame([(1, None, "x"), (3, 1, "y"), (4, 1, "z")], "o int, l int, v string")
    held = spark.createDataFrame([(1, None), (3, 1)], "o int, l int")
    merged = upsert(target, source, ["o", "l"], held=held)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, upsert(target, source, ["o", "l"]).collect()))
    assert merged.count() == 4


def test_partitioned_writes_leave_rows_in_their_tasks(spark):
    store = TableStore(spark, new_workspace(spark, "test-written"))
    store.create_partitioned(spark.range(0, 30, 1, 3).selectExpr("id", "cast(id % 2 as int) AS part"), "silver", "t", "part")
    files = [f.rsplit("/", 2)[1] for f in store.read("silver", "t").inputFiles()]
    assert sorted(files) == ["part=0"] * 3 + ["part=1"] * 3
    assert sorted(r.id for r in store.read("silver", "t").collect()) == list(range(30))


def test_duplicate_source_keys_rejected(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "numero_pedido bigint, numero_linha_pedido int")
    try:
        require_unique(df, list(CLEAN_KEYS))
    except DuplicateKeys:
        return
    raise AssertionError("duplicate keys were accepted")


def test_schema_diff_names_types_only(spark):
    stored = spark.createDataFrame([], "x bigint, y string").schema
    incoming = spark.createDataFrame([], "y string, x int, z double").schema
    assert schema_diff(stored, incoming) == [("z", "added", None, "double")]
    assert schema_diff(stored, incoming, lossless_ok=False) == [("x", "type", "bigint", "int"),
                                                                ("z", "added", None, "double")]
    assert schema_diff(incoming, stored) == [("x", "type", "int", "bigint"),
                                             ("z", "missing", "double", None)]


def test_staged_loads_create_then_merge(spark):
    files = files_frame(spark, [(1, landed(1)), (2, landed(2))])
    store = TableStore(spark, new_workspace(spark, "test-merge"))
    load_clean(store, raw_frame(spark, file_id=1), files)
    first = sorted_rows(read_clean(store))
    load_clean(store, raw_frame(spark, file_id=2), files)
    again = sorted_rows(read_clean(store))
    assert len(first) == len(again) == 9
    assert first == again


def test_merge_rewrites_only_touched_buckets(spark):
    files = files_frame(spark, [(1, landed(1)), (2, landed(2))])
    store = TableStore(spark, new_workspace(spark, "test-buckets"))
    load_clean(store, raw_frame(spark, file_id=1), files, buckets=8)

    def listing():
        return store.partition_folders("silver", CLEAN_TABLE["pipeline"], BUCKET)

    before = listing()
    fix = raw_frame(spark, [(7, 5, 30.0, 1, 150.0, "10/3/2022 0:00", "Resolved", 4, 10, 2022)], file_id=2)
    load_clean(store, fix, files)
    after = listing()
    assert len(before) > 1 and before.keys() <= after.keys()
    assert len([d for d in after if after[d] != before.get(d)]) == 1
    row = read_clean(store).filter(F.col("numero_pedido") == 7).collect()
    assert [r.quantidade_pedida for r in row] == [5]
    assert read_clean(store).count() == 9


class Stopped(Exception):
    """Made up: the run ends here."""


def stop(*args, **kwargs):
    raise Stopped


def test_merge_that_stops_changes_nothing(spark, monkeypatch):
    files = files_frame(spark, [(1, landed(1)), (2, landed(2))])
    store = TableStore(spark, new_workspace(spark, "test-stop"))
    load_clean(store, raw_frame(spark, file_id=1), files, buckets=8)
    before = sorted_rows(read_clean(store))
    newer = raw_frame(spark, [(order, 5, 30.0, 1, 150.0, "10/3/2022 0:00", "Resolved", 4, 10, 2022)
                              for order in (1, 2, 3, 7, 20, 21)], file_id=2)
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stop)  # the new files are written, the table has not moved to them
        with pytest.raises(Stopped):
            load_clean(store, newer, files)
    assert sorted_rows(read_clean(store)) == before
    load_clean(store, newer, files)
    rows = {(r.numero_pedido, r.numero_linha_pedido): r.quantidade_pedida for r in read_clean(store).collect()}
    assert len(rows) == read_clean(store).count() == len(before) + 2
    assert [rows[order, 1] for order in (1, 2, 3, 7, 20, 21)] == [5] * 6


def test_raw_load_that_stops_adds_nothing(spark, monkeypatch):
    store = TableStore(spark, new_workspace(spark, "test-raw-stop"))
    store.create(raw_frame(spark, file_id=1), "bronze", BRONZE_TABLE)
    lines = spark.createDataFrame([(f, n, text) for f in (2, 3) for n, text in enumerate(
        ["ORDERNUMBER,DISCOUNT,country", "5,007,x", "6,,y"], 1)], "file_id bigint, line_no int, line string")
    with monkeypatch.context() as patch:
        patch.setattr(store, "_add_load", lambda layer, table, *rest: stop() if table == BRONZE_TABLE
                      else TableStore._add_load(store, layer, table, *rest))
        with pytest.raises(Stopped):
            load_landed(store, lines, skip_loaded=True)
    assert store.read("bronze", BRONZE_TABLE).count() == 12
    for _ in range(2):  # the second time, all files are there
        load_landed(store, lines, skip_loaded=True)
        raw = store.read("bronze", BRONZE_TABLE)
        assert raw.count() == 16
        new = raw.filter("file_id > 1").select("file_id", "ORDERNUMBER", "DISCOUNT", "country_", "COUNTRY")
        assert sorted_rows(new) == [(f, *rest) for f in (2, 3) for rest in ((5, "007", "x", None), (6, None, "y", None))]
        assert raw.filter("DISCOUNT is not null").count() == 2


def test_merge_adds_new_columns(spark):
    files = files_frame(spark, [(1, landed(1)), (2, landed(2))])
    store = TableStore(spark, new_workspace(spark, "test-columns"))
    load_clean(store, raw_frame(spark, file_id=1).drop("COUNTRY"), files, buckets=8)
    assert "COUNTRY" not in read_clean(store).columns
    newer = raw_frame(spark, [(7, 5, 30.0, 1, 150.0, "10/3/2022 0:00", "Resolved", 4, 10, 2022)], 2, "USA")
    load_clean(store, newer.withColumn("DISCOUNT", F.lit("7.50")), files)
    clean = read_clean(store)
    assert clean.count() == 9
    assert sorted_rows(clean.filter("COUNTRY is not null").select("numero_pedido", "COUNTRY", "DISCOUNT")) == [(7, "USA", "7.50")]
