"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step: each node's neighbours are linked to the smallest node around it.

    The large star moves the neighbours above the node, the small star those below it and
    the node itself. Smallest nodes are found by a pre-aggregated sum over links, so a node
    with very many links is never gathered in one place. The join is a merge join, as a
    broadcast would pass a table that grows with the links through the driver.
    """
    if larger:
        both = links.select("u", "v").unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    joined = both.join(smallest.hint("merge"), "u")
    if larger:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(smallest.select("u", F.col("low").alias("v")))
    return moved.where("u != v").distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node reachable from each linked node: columns u and v, one row per node but the smallest.

    ``links`` has long columns u and v in any direction, repeated or not. Each round is
    written to the scratch folder; rounds grow with the logarithm of the longest path.
    """
    run = uuid.uuid4().hex
    links = scratch.store(links.where("u != v").distinct(), f"links-{run}-0")
    seen, step = None, 0
    while True:
        step += 1
        links = scratch.store(_star(_star(links, larger=True), larger=False), f"links-{run}-{step}")
        scratch.drop(f"links-{run}-{step - 1}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
