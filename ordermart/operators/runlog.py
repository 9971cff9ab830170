"""Metrics from console run logs.

A run-log line is ``[yyyy-MM-dd HH:mm:ss] [LEVEL] layer: text`` with the
level possibly wrapped in colour codes.  A line identical to the previous
line of its run is a repeat and counts once.  A repeat carries its
original's time, so the previous line's time is the same with or without
repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.functions.logs import (FINISHED_LINE, READ_LINE, STEP_LINE, failed_step,
                                      failure_reason, run_line_fields)


def with_previous_line(log: DataFrame) -> DataFrame:
    """Each line with the text of the line before it in its run (NULL for the first).

    The predecessor is found with an equi-join on (run, seq - 1), which hash
    partitions on both columns, so one very long run is spread over many
    tasks.  Where seq skips numbers, the lines just after a gap take the
    last line before it from a window over block boundaries only: the
    first and last line of each unbroken stretch of seq, a small set.
    """
    lines = log.select("run_id", "seq", "line")
    after = lines.select("run_id", (F.col("seq") + 1).alias("seq"), F.col("line").alias("prev_line"))
    joined = lines.join(after, ["run_id", "seq"], "left")
    starts = joined.filter(F.col("prev_line").isNull()).select(
        "run_id", "seq", F.lit(None).cast("string").alias("line"), F.lit(0).alias("kind"))
    successors = lines.select("run_id", (F.col("seq") - 1).alias("seq"))
    ends = lines.join(successors, ["run_id", "seq"], "left_anti").select(
        "run_id", "seq", "line", F.lit(1).alias("kind"))
    w = Window.partitionBy("run_id").orderBy("seq", "kind")
    bounds = (starts.unionByName(ends)
              .withColumn("_before", F.lag("line").over(w))
              .withColumn("_kind_before", F.lag("kind").over(w)))
    gap_prev = bounds.filter((F.col("kind") == 0) & (F.col("_kind_before") == 1)).select(
        "run_id", "seq", F.col("_before").alias("gap_prev"))
    return joined.join(gap_prev, ["run_id", "seq"], "left").select(
        "run_id", "seq", "line", F.coalesce("prev_line", "gap_prev").alias("prev_line"))


def parsed_lines(log: DataFrame) -> DataFrame:
    """Lines of each run with repeats removed, fields parsed and the previous
    line's time (``prev_at``); a repeat of the previous line is dropped."""
    fields = run_line_fields(F.col("line"))
    prev_at = run_line_fields(F.col("prev_line"))["at"]
    lines = with_previous_line(log)
    kept = lines.filter(F.col("prev_line").isNull() | (F.col("prev_line") != F.col("line")))
    return kept.select("run_id", "seq", "line", *[v.alias(k) for k, v in fields.items()],
                       prev_at.alias("prev_at"))


def run_metrics(log: DataFrame) -> DataFrame:
    """One row per run: layer, first/last time, rows read, duration, warnings, errors, state."""
    lines = parsed_lines(log)
    text = F.col("text")
    rows_read = F.when(text.rlike(READ_LINE), F.regexp_extract(text, READ_LINE, 1).cast("bigint"))
    secs = F.when(text.rlike(FINISHED_LINE),
                  F.regexp_extract(text, FINISHED_LINE, 1).cast("double"))
    agg = lines.groupBy("run_id").agg(
        F.min_by("layer", "seq").alias("layer"),
        F.min_by("at", "seq").alias("started_at"),
        F.max_by("at", "seq").alias("ended_at"),
        F.min_by(rows_read, F.when(rows_read.isNotNull(), F.col("seq"))).alias("rows_read"),
        F.max_by(secs, F.when(secs.isNotNull(), F.col("seq"))).alias("seconds"),
        F.count(F.when(F.col("level") == "WARNING", 1)).alias("warnings"),
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"),
        F.max(secs.isNotNull()).alias("_finished"))
    state = (F.when(F.col("_finished"), "finished")
             .when(F.col("errors") > 0, "failed").otherwise("stopped"))
    return agg.withColumn("state", state).drop("_finished")


def step_timings(log: DataFrame) -> DataFrame:
    """One row per step line: run, layer, step, outcome, seconds since the previous line."""
    steps = parsed_lines(log).filter(F.col("text").rlike(STEP_LINE))
    outcome = F.when(F.regexp_extract("text", STEP_LINE, 2) == "done", "done").otherwise("failed")
    secs = (F.unix_timestamp("at") - F.unix_timestamp("prev_at")).cast("bigint")
    return steps.select("run_id", "layer", F.regexp_extract("text", STEP_LINE, 1).alias("step"),
                        outcome.alias("outcome"), secs.alias("seconds"))


def failed_run_list(log: DataFrame) -> DataFrame:
    """Runs with an ERROR line: layer, start, first failure time, step and reason."""
    lines = parsed_lines(log)
    is_err = F.col("level") == "ERROR"
    err_seq = F.when(is_err, F.col("seq"))
    agg = lines.groupBy("run_id").agg(
        F.min_by("at", "seq").alias("started_at"),
        F.min_by(F.struct("layer", "at", "text"), err_seq).alias("e"),
        F.max(is_err).alias("_failed"))
    return agg.filter(F.col("_failed")).select(
        "run_id", F.col("e.layer").alias("layer"), "started_at",
        F.col("e.at").alias("failed_at"), failed_step(F.col("e.text")).alias("step"),
        failure_reason(F.col("e.text")).alias("reason"))
