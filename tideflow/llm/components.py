"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` that has a smaller one in reach.

    ``component`` is the smallest node reachable. Each round points every node's larger
    and then its smaller neighbours at the smallest of them, which at least halves the
    distances; no task sees more than the links it joins.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
                   "component-links")
    while not _settled(links):
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        links = stored(
            larger.join(least, "hi").select(F.explode(F.array(
                F.struct("hi", F.col("m").alias("lo")),
                F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("x"))
            .select("x.*").where("hi <> lo").distinct(), "component-links")
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and that one has none."""
    ends = links.select(F.col("hi").alias("u"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select("lo", F.lit(0), F.lit(1)))
    return ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1").isEmpty()
