"""Connected components of a link table, by alternating star steps.

Links are kept as pairs ``(node, towards)`` with ``node > towards``.  A *large-star* step
points every node at the smallest neighbour of the node it points to; a *small-star* step
links all smaller neighbours of a node to the smallest one.  Alternating both turns every
component into one star around its smallest node in about log(n) rounds, even for a long
chain, and the number of links never grows.

Smallest neighbours are written before they are joined, so both sides of each join are
plain shuffles that adaptive execution can split when one node has a large share of the
links.  Every round is written to the shared folder, and the folders of the round before
are then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.sources.workspace import intermediate_folders, materialize, remove_folders


def _smallest(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("node").agg(F.min("towards").alias("smallest")), "component_minima"
    )


def _large_star(links: DataFrame) -> DataFrame:
    minima = _smallest(links).withColumnRenamed("node", "towards")
    return materialize(
        links.join(minima, "towards", "left")
        .select("node", F.coalesce("smallest", "towards").alias("towards"))
        .distinct(),
        "component_links",
    )


def _small_star(links: DataFrame) -> DataFrame:
    minima = _smallest(links)
    others = (
        links.join(minima, "node")
        .where(F.col("towards") != F.col("smallest"))
        .select(F.col("towards").alias("node"), F.col("smallest").alias("towards"))
    )
    roots = minima.select("node", F.col("smallest").alias("towards"))
    return materialize(others.union(roots).distinct(), "component_links")


def _all_stars(links: DataFrame) -> bool:
    """True if every node points at one node that itself points nowhere."""
    ends = links.select(F.col("node").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("towards", F.lit(0), F.lit(1))
    )
    per_node = ends.groupBy("n").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return per_node.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))).isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link, where ``component`` is the
    smallest node it can reach (itself included).

    ``a`` and ``b`` name the two ends, of one orderable type.  Links with a NULL end and
    links of a node to itself are ignored; repeated links and their direction don't matter.
    """
    spark = links.sparkSession
    current = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("towards")
    )
    with intermediate_folders() as made:
        current = materialize(current.distinct(), "component_links")
        while not _all_stars(current):
            before = list(made)
            current = _small_star(_large_star(current))
            remove_folders(spark, before + made[len(before) : -1])
            del made[:-1]
    centres = current.select(F.col("towards").alias("node"), F.col("towards").alias("component")).distinct()
    return current.select("node", F.col("towards").alias("component")).union(centres)
