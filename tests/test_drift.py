"""Schema and header drift rules on made-up landed files."""

from __future__ import annotations

import datetime as dt

from ordermart.plans import bronze as B
from ordermart.sources.tables import spread
from rows import FILES_SCHEMA, HEADER

STORED = ("ORDERNUMBER bigint, QUANTITYORDERED int, PRICEEACH double, ORDERLINENUMBER int, "
          "SALES double, ORDERDATE string, STATUS string, QTR_ID int, MONTH_ID int, YEAR_ID int, "
          "COUNTRY string, file_id bigint")

# Made-up landed files: 1 has whole-number prices (int widens to double) and no COUNTRY;
# 2 adds DISCOUNT, has text units and a 64-bit year.
FILES = {
    1: [HEADER, "1,2,10,1,20.0,1/5/2021 0:00,Shipped,1,1,2021"],
    2: [HEADER + ",COUNTRY,DISCOUNT", "2,ten,1.5,1,1.5,1/5/2021 0:00,Shipped,1,1,99999999999,USA,0.1"],
}


def lines(spark):
    rows = [(f, i + 1, t) for f, ts in FILES.items() for i, t in enumerate(ts)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def test_header_drift(spark):
    t = dt.datetime(2024, 1, 1)
    reordered = "ORDERDATE,ORDERNUMBER,QUANTITYORDERED,PRICEEACH,ORDERLINENUMBER,SALES,STATUS,QTR_ID,MONTH_ID,YEAR_ID"
    no_status = HEADER.replace(",STATUS", "")
    files = spark.createDataFrame([
        (1, "a.csv", t, HEADER, "sftp"), (2, "b.csv", t, HEADER + ",COUNTRY", "sftp"),
        (3, "c.csv", t, reordered, "api"), (4, "d.csv", t, no_status, "api")], FILES_SCHEMA)
    got = sorted((r.file_id, r.column_name or "", r.change) for r in B.header_drift(files).collect())
    assert got == [(2, "COUNTRY", "added"), (3, "", "reordered"), (4, "STATUS", "missing")]


def test_spread_only_widens_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(narrow, ["id"]).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(wide, ["id"]).rdd.getNumPartitions() == wide.rdd.getNumPartitions()
    assert sorted(r.id for r in spread(narrow, ["id"]).collect()) == list(range(100))
