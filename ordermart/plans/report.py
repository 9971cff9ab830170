"""Stage timing and row counts of a layer run, logged as it goes."""

from __future__ import annotations

import logging
import time
import uuid
from datetime import datetime
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("ordermart")

METRICS_TABLE = "run_metrics"


class RunReport:
    """Collects (layer, stage, rows, seconds) for one layer of a run and logs each entry.

    Stages that read or write rows carry their number, which is counted in the read or write itself.
    """

    def __init__(self, layer: str, run: int = 1):
        self.layer = layer
        self.run = run
        self.entries: list[dict] = []
        self.started = time.perf_counter()
        self.run_id = uuid.uuid4().hex
        self.started_at = datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        self._watched: list[tuple[str, Observation]] = []

    @contextmanager
    def stage(self, name: str):
        t0 = time.perf_counter()
        try:
            yield
        except Exception:
            self._add(name, None, time.perf_counter() - t0, "ERROR")
            raise
        self._add(name, None, time.perf_counter() - t0, "INFO")

    def rows(self, name: str, df: DataFrame) -> int:
        """Count ``df`` and record it."""
        t0 = time.perf_counter()
        n = df.count()
        self._add(name, n, time.perf_counter() - t0, "INFO")
        return n

    def watch(self, name: str, df: DataFrame, rows: Column | None = None) -> DataFrame:
        """``df`` counting its rows (or taking the aggregate ``rows``) as they flow through the next action."""
        obs = Observation(f"{self.layer}:{name}:{len(self._watched)}")
        self._watched.append((name, obs))
        return df.observe(obs, (F.count(F.lit(1)) if rows is None else rows).alias("rows"))

    def collect_watched(self) -> None:
        """Record the counts observed by completed actions, with the stage of their name if there is one."""
        for name, obs in self._watched:
            rows = obs.get.get("rows") or 0
            timed = next((e for e in self.entries if e["stage"] == name and e["rows"] is None), None)
            if timed is None:
                self._add(name, rows, 0.0, "INFO")
            else:
                timed["rows"] = rows
                log.info("%s: %s rows=%s", self.layer, name, rows)
        self._watched = []

    def record(self, name: str, rows: int | None) -> None:
        self._add(name, rows, 0.0, "INFO")

    def _add(self, stage: str, rows, seconds: float, level: str) -> None:
        entry = {"layer": self.layer, "stage": stage, "rows": rows,
                 "seconds": round(seconds, 3), "level": level}
        self.entries.append(entry)
        log.log(logging.ERROR if level == "ERROR" else logging.INFO,
                "%s: %s rows=%s %.2fs", self.layer, stage, rows, seconds)

    def finish(self) -> float:
        total = time.perf_counter() - self.started
        self._add("finished", None, total, "INFO")
        return total

    def as_frame(self, spark: SparkSession) -> DataFrame:
        schema = ("run_id string, started string, run int, layer string, stage string, rows bigint, "
                  "seconds double, level string")
        rows = [(self.run_id, self.started_at, self.run, *e.values()) for e in self.entries]
        return spark.createDataFrame(rows, schema)

    def save(self, store) -> None:
        save_reports(store, [self])


def save_reports(store, reports: list[RunReport]) -> None:
    """Append the entries of all ``reports`` to the metrics table of the logs layer."""
    store.append(reduce(DataFrame.unionByName, [r.as_frame(store.spark) for r in reports]).coalesce(1), "logs", METRICS_TABLE)
