"""Queries over the console run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import runlog as R
from ordermart.sources.tables import RUN_LOG, read_table


def stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.run_metrics(read_table(spark, folder, RUN_LOG))


def run_step_timings(spark: SparkSession, folder: str) -> DataFrame:
    return R.step_timings(read_table(spark, folder, RUN_LOG))


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.failed_run_list(read_table(spark, folder, RUN_LOG))


_LINES_SQL = r"""WITH plain AS (
  SELECT run_id, seq, line, regexp_replace(line, '\x1B\[\d+m', '', 'g') AS p FROM run_log
), f AS (
  SELECT run_id, seq, line,
    try_strptime(regexp_extract(p, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([A-Z]+)\] ([^:]*): (.*)$', 1),
                 '%Y-%m-%d %H:%M:%S') AS ts,
    regexp_extract(p, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([A-Z]+)\] ([^:]*): (.*)$', 2) AS level,
    regexp_extract(p, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([A-Z]+)\] ([^:]*): (.*)$', 3) AS layer,
    regexp_extract(p, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([A-Z]+)\] ([^:]*): (.*)$', 4) AS text
  FROM plain
), lines AS (
  SELECT * FROM (SELECT *, lag(line) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM f)
  WHERE prev IS NULL OR prev <> line
)"""

STAGE_METRICS_SQL = _LINES_SQL + r"""
SELECT run_id, arg_min(layer, seq) AS layer, arg_min(ts, seq) AS started_at, arg_max(ts, seq) AS ended_at,
  CAST(arg_min(TRY_CAST(regexp_extract(text, '^read (\d+) rows$', 1) AS BIGINT), seq)
       FILTER (WHERE regexp_full_match(text, 'read \d+ rows')) AS BIGINT) AS rows_read,
  arg_max(TRY_CAST(regexp_extract(text, '^finished in ([0-9]+(?:\.[0-9]+)?) s$', 1) AS DOUBLE), seq)
       FILTER (WHERE regexp_full_match(text, 'finished in [0-9]+(\.[0-9]+)? s')) AS seconds,
  count(*) FILTER (WHERE level = 'WARNING') AS warnings,
  count(*) FILTER (WHERE level = 'ERROR') AS errors,
  CASE WHEN bool_or(regexp_full_match(text, 'finished in [0-9]+(\.[0-9]+)? s')) THEN 'finished'
       WHEN count(*) FILTER (WHERE level = 'ERROR') > 0 THEN 'failed' ELSE 'stopped' END AS state
FROM lines GROUP BY run_id"""

RUN_STEP_TIMINGS_SQL = _LINES_SQL + r"""
SELECT run_id, layer, regexp_extract(text, '^step ''([^'']*)'' (done|failed: (.*))$', 1) AS step,
  CASE WHEN regexp_extract(text, '^step ''([^'']*)'' (done|failed: (.*))$', 2) = 'done'
       THEN 'done' ELSE 'failed' END AS outcome,
  CAST(epoch(ts) - epoch(prev_at) AS BIGINT) AS seconds
FROM (SELECT *, lag(ts) OVER (PARTITION BY run_id ORDER BY seq) AS prev_at FROM lines)
WHERE regexp_full_match(text, 'step ''([^'']*)'' (done|failed: (.*))')"""

FAILED_RUNS_SQL = _LINES_SQL + r""", firsts AS (
  SELECT run_id, arg_min(ts, seq) AS started_at FROM lines GROUP BY run_id
), errs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS rn
                 FROM lines WHERE level = 'ERROR') WHERE rn = 1)
SELECT e.run_id, e.layer, f.started_at, e.ts AS failed_at,
       nullif(regexp_extract(e.text, '^step ''([^'']*)'' failed: ', 1), '') AS step,
       CASE WHEN contains(e.text, 'failed: ')
            THEN substr(e.text, strpos(e.text, 'failed: ') + 8) END AS reason
FROM errs e JOIN firsts f USING (run_id)"""
