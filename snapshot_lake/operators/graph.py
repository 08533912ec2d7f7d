"""Connected components by alternating star steps.

Each round replaces every link by links to the least neighbour: first among
all neighbours of a node (large star), then among its smaller ones (small
star).  Components end as stars around their least node after a number of
rounds that grows with the logarithm of the longest chain, and no node's
neighbours are ever gathered in one place: a step is a grouped minimum,
combined in every task before the shuffle, and an equi-join.  Every round's
links are checkpointed to the cluster's shared folder, so lineage stays short
and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every node of the undirected links between columns `a` and `b`.

    The component is its least id.  Links with a null end are ignored; a link
    of a node with itself keeps the node as a component of its own.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    stars, seen = ends.where("a <> b"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint()
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component"))
    alone = ends.where("a = b").select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("id").agg(F.min("component").alias("component"))


def duplicate_clusters(silver: DataFrame) -> DataFrame:
    """Ids sharing a phone (as stored) or a website (lower case), clustered transitively.

    One row per id in a cluster of two or more: its cluster id (least id)
    and the cluster's size.  Ids that share a key are each linked to the
    key's least id, so a key shared by many ids costs one link per id.
    """
    rows = silver.where(F.col("id").isNotNull())
    phone = rows.where(F.col("phone").isNotNull()).select(F.concat(F.lit("p:"), "phone").alias("key"), "id")
    site = rows.where(F.col("website_url").isNotNull()).select(
        F.concat(F.lit("w:"), F.lower("website_url")).alias("key"), "id"
    )
    keys = phone.unionByName(site).distinct()
    least = keys.groupBy("key").agg(F.min("id").alias("first_id"))
    comp = components(keys.join(least, "key"), "id", "first_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes.where("cluster_size >= 2"), "component")
        .select("id", F.col("component").alias("cluster_id"), "cluster_size")
    )
