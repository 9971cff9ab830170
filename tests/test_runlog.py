"""Run-log metrics on made-up console lines."""

from __future__ import annotations

import datetime as dt

from ordermart.operators import runlog as R

E = "\x1b"
# Made-up console output of three runs: finished, failed with a repeated line, stopped.
LINES = [
    (1, 1, f"[2024-01-01 10:00:00] {E}[94m[INFO]{E}[0m bronze: run started"),
    (1, 2, f"[2024-01-01 10:00:02] {E}[94m[INFO]{E}[0m bronze: read 7 rows"),
    (1, 3, f"[2024-01-01 10:00:05] {E}[94m[INFO]{E}[0m bronze: step 'read file' done"),
    (1, 4, f"[2024-01-01 10:00:06] {E}[93m[WARNING]{E}[0m bronze: step 'read file' took longer than expected"),
    (1, 5, f"[2024-01-01 10:00:09] {E}[94m[INFO]{E}[0m bronze: step 'append' done"),
    (1, 6, f"[2024-01-01 10:00:10] {E}[94m[INFO]{E}[0m bronze: finished in 10.25 s"),
    (2, 1, "[2024-01-02 10:00:00] [INFO] silver: run started"),
    (2, 2, "[2024-01-02 10:00:04] [ERROR] silver: step 'merge' failed: key: conflict"),
    (2, 3, "[2024-01-02 10:00:04] [ERROR] silver: step 'merge' failed: key: conflict"),
    (3, 1, "[2024-01-03 10:00:00] [INFO] gold: run started"),
]


def frame(spark):
    return spark.createDataFrame(LINES, "run_id bigint, seq int, line string")


def test_run_metrics(spark):
    got = {r.run_id: r for r in R.run_metrics(frame(spark)).collect()}
    assert got[1].layer == "bronze" and got[1].rows_read == 7 and got[1].seconds == 10.25
    assert got[1].warnings == 1 and got[1].state == "finished"
    assert got[2].errors == 1 and got[2].state == "failed" and got[2].rows_read is None
    assert got[3].state == "stopped" and got[3].ended_at == dt.datetime(2024, 1, 3, 10, 0, 0)


def test_step_timings_and_failures(spark):
    steps = sorted(tuple(r) for r in R.step_timings(frame(spark)).collect())
    assert steps == [(1, "bronze", "append", "done", 3), (1, "bronze", "read file", "done", 3),
                     (2, "silver", "merge", "failed", 4)]
    failed = R.failed_run_list(frame(spark)).collect()
    assert [(r.run_id, r.step, r.reason) for r in failed] == [(2, "merge", "key: conflict")]


def test_gaps_in_seq_keep_the_previous_line(spark):
    # Made-up run whose seq skips numbers; the repeat after the gap is still a repeat.
    lines = [
        (5, 1, "[2024-01-05 10:00:00] [INFO] gold: run started"),
        (5, 4, "[2024-01-05 10:00:07] [INFO] gold: step 'a' done"),
        (5, 9, "[2024-01-05 10:00:07] [INFO] gold: step 'a' done"),
        (5, 10, "[2024-01-05 10:00:12] [INFO] gold: step 'b' done"),
    ]
    df = spark.createDataFrame(lines, "run_id bigint, seq int, line string")
    prev = {r.seq: r.prev_line for r in R.with_previous_line(df).collect()}
    assert prev == {1: None, 4: lines[0][2], 9: lines[1][2], 10: lines[2][2]}
    steps = sorted(tuple(r) for r in R.step_timings(df).collect())
    assert steps == [(5, "gold", "a", "done", 7), (5, "gold", "b", "done", 5)]
