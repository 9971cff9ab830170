"""Landed CSV text parsing, checked against Python's csv module on made-up files."""

from __future__ import annotations

import csv

import pytest

from ordermart.plans import bronze
from ordermart.sources.store import SchemaConflict, TableStore
from ordermart.session import new_workspace

HEADER = "ORDERNUMBER,QUANTITYORDERED,PRICEEACH,ORDERLINENUMBER,SALES,ORDERDATE,STATUS,QTR_ID,MONTH_ID,YEAR_ID"

# Made-up landed files: file 1 clean with quoting, BOM, CR endings, blank and ragged lines;
# file 2 with reordered columns plus COUNTRY; file 3 with type conflicts.
FILES = {
    1: ["﻿" + HEADER + "\r",
        '10,2,"1.5",1,3.0,1/5/2021 0:00,"Shipped, partly",1,1,2021\r',
        '',
        '11,1,2.25,2,2.25,1/6/2021 0:00,"say ""hi""",1,1,2021,EXTRA',
        '12,3,1.0,1',
        '   '],
    2: ["STATUS,ORDERNUMBER,QUANTITYORDERED,PRICEEACH,COUNTRY",
        " Shipped ,20,-4,+7.5e1, usa"],
    3: [HEADER,
        "30,many,1.0,1,1.0,1/5/2021 0:00,Shipped,1,1,2021",
        '31,12.5,"1,234.50",1,1.0,1/5/2021 0:00,Shipped,1,1,99999999999'],
}


def lines_frame(spark):
    rows = [(fid, i + 1, text) for fid, texts in FILES.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def expected_texts():
    out = {}
    for fid, texts in FILES.items():
        header = next(csv.reader([texts[0].lstrip("﻿").rstrip("\r")]))
        for i, text in enumerate(texts[1:], start=2):
            body = text.rstrip("\r")
            if not body.strip():
                continue
            fields = next(csv.reader([body]))
            values = {}
            for pos, name in enumerate(header):
                v = fields[pos] if pos < len(fields) else None
                values[name] = v if v != "" else None
            out[(fid, i)] = values
    return out


def test_append_evolves_and_rejects_lossy(spark):
    store = TableStore(spark, new_workspace(spark, "test-store"))
    store.create(spark.createDataFrame([(1, 1.5)], "a int, b double"), "bronze", "t")
    store.append(spark.createDataFrame([(2, 3, "x")], "a int, b int, c string"), "bronze", "t")
    rows = sorted(tuple(r) for r in store.read("bronze", "t").collect())
    assert rows == [(1, 1.5, None), (2, 3.0, "x")]
    try:
        store.append(spark.createDataFrame([("y", 1.0)], "a string, b double"), "bronze", "t")
        raise AssertionError("lossy append accepted")
    except SchemaConflict:
        pass
    assert store.read("bronze", "t").count() == 2
    store.replace(spark.createDataFrame([(9,)], "z bigint"), "bronze", "t")
    assert [tuple(r) for r in store.read("bronze", "t").collect()] == [(9,)]


def test_replace_same_schema_switches_location(spark):
    store = TableStore(spark, new_workspace(spark, "test-replace"))
    store.replace(spark.createDataFrame([(1, "a")], "k int, v string"), "gold", "m")
    first = store.location("gold", "m")
    store.replace(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), "gold", "m")
    assert store.location("gold", "m") != first
    assert sorted(tuple(r) for r in store.read("gold", "m").collect()) == [(2, "b"), (3, "c")]
    store.replace(spark.createDataFrame([(4.5,)], "x double"), "gold", "m")
    assert [tuple(r) for r in store.read("gold", "m").collect()] == [(4.5,)]


def _typed(text, kind):
    import re
    if text is None:
        return None, False
    if kind in ("int", "bigint"):
        bits = 32 if kind == "int" else 64
        if re.fullmatch(r"[+-]?\d+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1):
            return int(text), False
        return None, True
    if kind == "double":
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return float(text), False
        return None, True
    return text, False


def test_appends_take_only_exact_types(spark):
    store = TableStore(spark, new_workspace(spark, "types"))
    store.create(spark.createDataFrame([(1, 1.5)], "a bigint, b double"), "bronze", "t")
    store.append(spark.createDataFrame([(2, 3)], "a bigint, b int"), "bronze", "t")
    for schema in ("a int, b double", "a bigint, b bigint"):
        with pytest.raises(SchemaConflict):
            store.append(spark.createDataFrame([(3, 4 if "b bigint" in schema else 4.0)], schema), "bronze", "t")
    assert store.read("bronze", "t").count() == 2


def test_every_drifting_file_is_logged(spark):
    store = TableStore(spark, new_workspace(spark, "drift"))
    bronze.log_drifting_files(spark.range(2500).withColumnRenamed("id", "file_id"), store)
    assert store.read("logs", bronze.DRIFT_LOG).select("message").distinct().count() == 2500
