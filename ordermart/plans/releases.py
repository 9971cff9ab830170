"""Marts that are published together.

Every mart keeps its releases in one table, a partition each.  Which release counts is a row in a table of
its own, written last: with it all marts change at once, and a refresh that stops earlier changes none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import money_sum
from ordermart.plans.gold import PIPELINE_MARTS
from ordermart.plans.merges import BrokenOff
from ordermart.plans.report import log
from ordermart.plans.silver import UPSERT_SPLIT, clean_table, raw_landed
from ordermart.session import new_workspace
from ordermart.sources.store import LOAD, TableStore
from ordermart.sources.tables import landing_files, raw_lines

RELEASES = "releases"


def current_release(store: TableStore) -> str | None:
    """The latest release; reading several marts by it gives marts of one age, whatever is published meanwhile."""
    if not store.exists("gold", RELEASES):
        return None
    return store.read("gold", RELEASES).agg(F.max_by("release", "number")).first()[0]


def read_released(store: TableStore, mart: str, release: str) -> DataFrame:
    return store.read_loads("gold", f"{mart}_releases", [release])


def publish_marts(store: TableStore, clean: DataFrame, written: Callable[[str], None] = lambda mart: None) -> str:
    """Build the production marts from ``clean`` and publish them as one release; return its id.

    ``written`` is called after each mart is written, before the release takes effect.  Also makes a view per mart,
    under the mart's name, that shows the latest release.
    """
    release = uuid.uuid4().hex
    clean = store.stage(clean, "release")
    for mart, (build, _) in PIPELINE_MARTS.items():
        store.append(build(clean), "gold", f"{mart}_releases", load=release)
        written(mart)
    number = F.lit(0)
    if store.exists("gold", RELEASES):
        number = F.lit(store.read("gold", RELEASES).agg(F.max("number")).first()[0] + 1)
    store.append(store.spark.range(1).select(number.cast("bigint").alias("number"), F.lit(release).alias("release")), "gold", RELEASES)
    for mart in PIPELINE_MARTS:
        columns = ", ".join(store.read("gold", f"{mart}_releases").columns)
        store.spark.sql(f"CREATE VIEW IF NOT EXISTS {store.name('gold', mart)} AS SELECT {columns} FROM {store.name('gold', f'{mart}_releases')} "
                        f"WHERE {LOAD} = (SELECT max_by(release, number) FROM {store.name('gold', RELEASES)})")
    return release


def gold_publish_together(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marts of older files, break off a refresh from all files, run it again, and report every mart as a
    new reader finds it at each of these moments."""
    raw, files = raw_lines(spark, folder), landing_files(spark, folder)
    store = TableStore(spark, new_workspace(spark, "releases"))

    def totals(moment: str) -> DataFrame:
        parts = [store.read("gold", mart).agg(
            F.lit(moment).alias("moment"), F.lit(mart).alias("mart"), F.count("*").alias("group_count"),
            F.sum("quantidade_total").alias("units"), money_sum(F.col("vendas_total")).alias("revenue")) for mart in PIPELINE_MARTS]
        return store.stage(reduce(DataFrame.unionByName, parts), moment)

    def stop(mart: str) -> None:
        raise BrokenOff(f"stopped after {mart} was written")

    publish_marts(store, clean_table(raw_landed(raw, files, before=UPSERT_SPLIT), files))
    moments = [totals("before")]
    clean = clean_table(raw, files)
    try:
        publish_marts(store, clean, written=stop)
    except BrokenOff as stopped:
        log.error("marts: %s", stopped)
    moments.append(totals("stopped"))
    publish_marts(store, clean)
    return reduce(DataFrame.unionByName, [*moments, totals("rerun")])
