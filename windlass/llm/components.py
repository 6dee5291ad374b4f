"""Connected components of an edge list, computed without collecting it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.llm.frames import join_lookup
from windlass.storage import ScratchScope


def connected_components(links: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Return each ``node``'s ``component``, given materialized edges to a smaller ``parent``.

    A component is identified by its smallest node, which is omitted from the output. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star, which takes a
    logarithmic number of iterations. Each step is a min aggregation and a lookup join, so a
    high-degree node never overloads a single task.
    """
    while not _has_converged(links):
        for step in (_large_star, _small_star):
            min_parents = scratch.store(_min_parents(links), "lowest-parents")
            links = scratch.store(step(links, min_parents), "stars")
    return links.select("node", F.col("parent").alias("component"))


def _has_converged(links: DataFrame) -> bool:
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("parents")),
        F.struct(F.col("parent").alias("end"), F.lit(0).alias("parents")),
    )
    degrees = (
        links.select(F.inline(endpoints))
        .groupBy("end")
        .agg(F.sum("parents").alias("parents"), F.count("*").alias("links"))
    )
    return degrees.filter("parents > 0 AND links > 1").count() == 0


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = join_lookup(
        links, lowest.withColumnRenamed("node", "parent"), "parent", how="left"
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_lookup(links, lowest, "node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()
