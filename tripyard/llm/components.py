"""Connected components of a graph by alternating large-star and small-star.

Each round re-links every node to its smallest neighbour, written as joins
and minimum aggregates only, so no task ever holds the neighbours of a
node. Rounds are written below the shared checkpoint folder, which cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.storage import write_and_read
from tripyard.session import fresh_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for
    every node of ``edges`` (two columns of ids) except the smallest node of
    each component. Self-links, repeated links and links with a null end
    change nothing; no links give no rows."""
    spark, folder = edges.sparkSession, fresh_folder(edges.sparkSession, "components")
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    links = edges.where(F.col("high") > F.col("low")).where(edges["low"].isNotNull()).distinct()
    seen, turn = None, 0
    while True:
        links = write_and_read(links, f"{folder}/{turn}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or state[0] == 0:
            return links.toDF("node", "component")
        seen, turn = state, turn + 1
        links = _small_star(_large_star(links).distinct()).distinct()
