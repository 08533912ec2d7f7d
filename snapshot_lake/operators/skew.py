"""Joins of rows with the summary of their group when a few groups are huge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is hot when it holds more than one row in this many, so there are fewer hot groups than this.
HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of `rows` with `groups`, which has one row per `key` and its number of rows in `size`.

    Rows of hot groups meet their group in a broadcast join and stay where
    they are; the others shuffle, and none of their groups is large.  The
    broadcast side has fewer than `HOT_GROUPS` rows at any input size.  Both
    inputs are read more than once and are best written or checkpointed.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * HOT_GROUPS > F.lit(total)))
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups, key))
