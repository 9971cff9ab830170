"""Small hand-built order lines covering the edge cases of the clean-table rules."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = ("ORDERNUMBER bigint, QUANTITYORDERED int, PRICEEACH double, ORDERLINENUMBER int, "
              "SALES double, ORDERDATE string, STATUS string, QTR_ID int, MONTH_ID int, "
              "YEAR_ID int, COUNTRY string, file_id bigint")
FILES_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, header string, source string"
HEADER = "ORDERNUMBER,QUANTITYORDERED,PRICEEACH,ORDERLINENUMBER,SALES,ORDERDATE,STATUS,QTR_ID,MONTH_ID,YEAR_ID"

# Twelve order lines made up for the tests: exact repeat, amount mismatch, NULL order
# number, conflicting versions of one key, zero and negative amounts, NULL line and status.
EDGE_LINES = [
    (1, 2, 10.00, 1, 20.00, "1/5/2021 0:00", "Shipped", 1, 1, 2021),
    (1, 3, 5.50, 2, 16.50, "1/5/2021 0:00", "shipped", 4, 12, 1999),
    (1, 3, 5.50, 2, 16.50, "1/5/2021 0:00", "shipped", 4, 12, 1999),
    (2, 1, 100.00, 1, 130.00, "1/5/2021 0:00", "Cancelled", 1, 1, 2021),
    (None, 9, 9.00, 1, 81.00, "2/1/2021 0:00", "Shipped", 1, 2, 2021),
    (3, 4, 25.00, 1, 100.00, "12/31/2021 23:59", "On Hold", 4, 12, 2021),
    (3, 1, 25.00, 1, 25.00, "12/31/2021 23:59", "On Hold", 4, 12, 2021),
    (4, 5, 0.00, 1, 0.00, "4/1/2022 9:30", "Backorder", 2, 4, 2022),
    (5, 2, 7.25, None, 14.50, "4/2/2022 0:00", None, 2, 4, 2022),
    (6, 1, 40.00, 1, -40.00, "7/15/2022 0:00", "In Process", 3, 7, 2022),
    (7, 2, 30.00, 1, 60.00, "10/3/2022 0:00", "Resolved", 4, 10, 2022),
    (8, 1, 12.00, 1, 12.00, "10/4/2022 0:00", "Disputed", 4, 10, 2022),
]


def raw_frame(spark, lines=EDGE_LINES, file_id: int = 1, country=None):
    return spark.createDataFrame([(*r, country, file_id) for r in lines], RAW_SCHEMA)


def files_frame(spark, ids_and_times):
    rows = [(fid, f"landing/f{fid}.csv", when, HEADER, "sftp") for fid, when in ids_and_times]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def landed(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 3, 0, 0)
