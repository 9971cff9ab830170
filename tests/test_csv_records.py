"""Records whose quoted fields hold line breaks, against Python's csv module on made-up files."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from ordermart.plans.bronze import BRONZE_TABLE, load_landed
from ordermart.session import new_workspace
from ordermart.sources.csv_files import landed_records
from ordermart.sources.store import TableStore

QUOTED = ['a\nb', '\n\n', 'say "hi"\nthere', ',\n"', '"', 'x\r\ny', '', '\n"\n",\n']
PLAIN = ["", "7", 'in"ch', 'two""x', "b c"]


def made_up_file(seed: int) -> str:
    draw = random.Random(seed)
    lines = ["A,B,C"]
    for _ in range(draw.randrange(1, 7)):
        fields = ['"' + draw.choice(QUOTED).replace('"', '""') + '"' if draw.random() < 0.5 else draw.choice(PLAIN) for _ in range(3)]
        lines.append(",".join(fields) + draw.choice(["", "\r"]))
        lines += [""] * draw.choice([0, 0, 2])
    return "\n".join(lines) + draw.choice(["", "\n", '\n1,"never closed\n2,3', '\n1,"never closed\n\n2,3\n'])


def expected(text: str) -> dict[int, list[str]]:
    reader, records, first = csv.reader(io.StringIO(text, newline="\n")), {}, 1
    for fields in reader:
        if fields and first > 1:
            records[first] = (fields + [""] * 3)[:3]
        first = reader.line_num + 1
    return records


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("records")
    for seed in range(12):
        with open(os.path.join(path, f"{seed}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(("﻿" if seed % 5 == 4 else "") + made_up_file(seed))
    return str(path)


def test_load_keeps_first_lines(spark, tmp_path):
    text = 'ORDERNUMBER,NOTE\n\n1,"a\n\nb"\n2,c\n'
    (tmp_path / "one.csv").write_text(text)
    (tmp_path / "bad.csv").write_text('ORDERNUMBER,NOTE\n1,"a\nb"\nx,c\n')
    store = TableStore(spark, new_workspace(spark, "test-records"))
    loaded = load_landed(store, landed_records(spark, str(tmp_path)), numbered=True)
    rows = store.read("bronze", BRONZE_TABLE).select("first_line", "ORDERNUMBER", "NOTE").orderBy("first_line").collect()
    assert [tuple(r) for r in rows] == [(3, 1, "a\n\nb"), (6, 2, "c")]
    assert [r.reason for r in loaded.manifest.filter("outcome = 'rejected'").collect()] == [
        "type conflict in ORDERNUMBER on line 4 (1 lines)"]
