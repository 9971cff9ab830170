"""Reading real CSV files from a landing folder."""

from __future__ import annotations

import os
import tempfile
from ordermart.sources.csv_files import landed_lines, read_landing_csv

HEADER = "ORDERNUMBER,QUANTITYORDERED,PRICEEACH,ORDERLINENUMBER,SALES,ORDERDATE,STATUS,QTR_ID,MONTH_ID,YEAR_ID"
# Made-up landing files: one in the base layout with a quoted comma, one with
# reordered and missing columns plus COUNTRY and CRLF line ends.
FILES = {
    "a.csv": HEADER + "\n" + '1,2,10.5,1,21.0,1/5/2021 0:00,"Shipped, partly",1,1,2021\n',
    "b.csv": "STATUS,ORDERNUMBER,QUANTITYORDERED,PRICEEACH,COUNTRY\r\nOn Hold,2,3,1.25,USA\r\n",
}


def landing_folder() -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_uniform_layout_with_spark_csv(spark):
    folder = landing_folder()
    df = read_landing_csv(spark, os.path.join(folder, "a.csv"))
    [row] = df.collect()
    assert row.STATUS == "Shipped, partly" and row.PRICEEACH == 10.5 and row.YEAR_ID == 2021
    assert row.source_file.endswith("a.csv")
    inferred = read_landing_csv(spark, os.path.join(folder, "a.csv"), infer=True)
    types = dict((f.name, f.dataType.simpleString()) for f in inferred.schema.fields)
    assert types["ORDERNUMBER"] == "int" and types["PRICEEACH"] == "double"


def test_raw_load_from_folder_is_rerunnable(spark):
    from ordermart.plans.bronze import BRONZE_TABLE, load_landing_folder
    from ordermart.session import new_workspace
    from ordermart.sources.store import LAYER_COMMENTS, TableStore
    store = TableStore(spark, new_workspace(spark, "test-folder-load"))
    store.ensure_layers()
    comments = {}
    for layer in LAYER_COMMENTS:
        info = spark.sql(f"DESCRIBE NAMESPACE EXTENDED {store.namespace(layer)}").collect()
        comments[layer] = {r[0]: r[1] for r in info}.get("Comment")
    assert comments == LAYER_COMMENTS
    folder = landing_folder()
    first = load_landing_folder(store, folder)
    assert sorted(r.outcome for r in first.manifest.collect()) == ["loaded", "loaded"]
    again = load_landing_folder(store, folder)
    assert sorted(r.outcome for r in again.manifest.collect()) == ["skipped", "skipped"]
    rows = store.read("bronze", BRONZE_TABLE).collect()
    assert sorted(r.ORDERNUMBER for r in rows) == [1, 2]


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    texts = {name: [f"{name}{n}" + "x" * (n % 40) for n in range(1, size)] for name, size in (("a", 300), ("b", 2), ("c", 90))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = landed_lines(spark, str(tmp_path)).orderBy("file_id", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = {}
    for row in found:
        files.setdefault(row.file_id, []).append((row.line_no, row.line))
    assert sorted(files.values(), key=lambda f: f[0][1]) == [list(enumerate(lines, 1)) for lines in texts.values()]
