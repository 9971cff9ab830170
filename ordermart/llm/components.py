"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b), where the
    component is the smallest node that links lead to.

    Each pass links every node's larger neighbours to its smallest neighbour, then every
    node's smaller neighbours likewise (Kiveris et al. 2014); a pass never enlarges the
    table.  It ends when a pass changes nothing, after about log(longest path) passes.
    Every pass is written to the shared checkpoint folder, so plans stay short and a lost
    executor costs a re-read.  Rows with a NULL end and self-links are ignored.
    """
    edges = reliable_checkpoint(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = reliable_checkpoint(small.union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
