"""Micro-batch logic of the streaming jobs, checked on made-up batches."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from ordermart.session import new_workspace
from ordermart.sources.store import TableStore
from ordermart.streaming import jobs
from rows import RAW_SCHEMA

# Made-up arrivals: each batch is one landed file of (order, units, price, date text).
BATCHES = [
    [(1, 2, 10.0, "1/5/2021 0:00"), (2, 1, 0.335, "1/20/2021 0:00"), (None, 1, 5.0, "1/6/2021 0:00")],
    [(3, 3, 0.335, "3/15/2021 0:00"), (4, 1, 9.99, "bad date")],
    [(5, 1, 100.0, "1/31/2021 0:00"), (6, 2, 1.5, "2/27/2021 0:00"), (7, 1, 2.0, "3/2/2021 0:00")],
    [(8, 1, 1.0, "5/10/2021 0:00"), (9, 4, 2.5, "2/1/2021 0:00"), (10, 1, 3.0, "4/30/2021 0:00")],
]


def batch_frame(spark, lines, file_id):
    rows = [(o, q, p, 1, 0.0, d, "Shipped", None, None, None, None, file_id) for o, q, p, d in lines]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def brute_force(batches, days=30):
    """Replay the batches one by one in plain Python."""
    def parse(text):
        try:
            m, d, rest = text.split("/")
            return dt.date(int(rest.split()[0]), int(m), int(d))
        except (ValueError, IndexError):
            return None
    out, max_event = {}, None
    for lines in batches:
        wm = max_event - dt.timedelta(days=days) if max_event else None
        seen = []
        for o, q, p, text in lines:
            day = parse(text)
            if o is None or day is None:
                continue
            month = day.replace(day=1)
            end = (month.replace(year=month.year + 1, month=1) if month.month == 12
                   else month.replace(month=month.month + 1))
            rev, kept, late = out.get(month, (Decimal(0), 0, 0))
            if wm is not None and end <= wm:
                late += 1
            else:
                amount = (Decimal(q) * Decimal(str(p))).quantize(Decimal("0.01"), ROUND_HALF_UP)
                rev, kept = rev + amount, kept + 1
            out[month] = (rev, kept, late)
            seen.append(day)
        if seen:
            max_event = max([max_event] + seen) if max_event else max(seen)
    return {m: (float(r) if k else None, k, lt) for m, (r, k, lt) in out.items()}


def test_revenue_batches_match_replay_and_ignore_repeats(spark):
    store = TableStore(spark, new_workspace(spark, "test-revenue"))
    for i, lines in enumerate(BATCHES):
        jobs.apply_revenue_batch(store, batch_frame(spark, lines, i), i)
        if i == 1:
            jobs.apply_revenue_batch(store, batch_frame(spark, lines, i), i)
    got = {r.month: (r.revenue, r.kept_lines, r.late_lines)
           for r in jobs.revenue_result(store).collect()}
    want = brute_force(BATCHES)
    assert got == want
    assert any(late for _, _, late in want.values())


def test_revenue_batch_of_many_arrivals_equals_one_batch_each(spark):
    store = TableStore(spark, new_workspace(spark, "test-revenue-arrivals"))
    frames = [batch_frame(spark, lines, i) for i, lines in enumerate(BATCHES)]
    jobs.apply_revenue_batch(store, frames[1].union(frames[0]), 0, arrival="file_id")
    jobs.apply_revenue_batch(store, frames[2].union(frames[3]), 1, arrival="file_id")
    got = {r.month: (r.revenue, r.kept_lines, r.late_lines) for r in jobs.revenue_result(store).collect()}
    assert got == brute_force(BATCHES)


def test_alerts_once_per_run_across_batches(spark):
    store = TableStore(spark, new_workspace(spark, "test-alerts"))
    # Made-up console lines of two runs split across three batches.
    b1 = [(1, 1, "[2024-01-01 10:00:00] [INFO] silver: run started"),
          (2, 1, "[2024-01-02 09:00:00] [INFO] gold: run started")]
    b2 = [(2, 2, "[2024-01-02 09:00:03] [ERROR] gold: step 'write' failed: disk full")]
    b3 = [(2, 3, "[2024-01-02 09:00:04] [ERROR] gold: step 'retry' failed: again"),
          (1, 2, "[2024-01-01 10:00:09] [INFO] silver: finished in 9.00 s")]
    schema = "run_id bigint, seq int, line string"
    for b in (b1, b2, b3, b2):
        jobs.apply_alert_batch(store, spark.createDataFrame(b, schema))
    alerts = [tuple(r) for r in store.read("logs", jobs.ALERTS).collect()]
    assert alerts == [(2, "gold", dt.datetime(2024, 1, 2, 9, 0, 0), dt.datetime(2024, 1, 2, 9, 0, 3),
                       "write", "disk full")]
