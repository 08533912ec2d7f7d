"""Exact k nearest neighbours on the sphere with a multi-resolution grid join.

Points become unit vectors; the straight-line (chord) distance between two
unit vectors grows with their great-circle distance.  At a level with cell
side s (growing fourfold per level), a query looks at the points of its own and the 26 surrounding cells.
Any point outside that block is more than s away, so when the query's k-th
nearest candidate lies within s, its answer is exact; otherwise the query
moves on to the next, coarser level.  The coarsest level's block covers the
whole sphere, so every query is answered exactly.  Cells of the block that miss
the sphere or lie more than s away, two thirds of them, are never asked.

Where points crowd, as in a dense city, their cells are too full to pair at
the usual finest level.  Queries in such cells start at finer levels, as many
as it takes until no cell holds more than `crowd` points.

Points sharing exact coordinates are reduced to the k + 1 smallest ids per
location before pairing: any other point there is never among anyone's k
nearest (the same distance with a larger id), so a location holding a huge
number of rows still adds at most k + 1 candidates to any query.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance in km on a sphere of radius EARTH_RADIUS_KM."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _unit_vector(df: DataFrame) -> DataFrame:
    phi, lmb = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(phi) * F.cos(lmb), "y": F.cos(phi) * F.sin(lmb), "z": F.sin(phi)})


def _cells(df: DataFrame, s: float) -> DataFrame:
    return df.withColumns({f"c{a}": F.floor(F.col(a) / F.lit(s)).cast("long") for a in "xyz"})


def _neighbour_cells() -> F.Column:
    offsets = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.explode(
        F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz")) for i, j, k in offsets])
    )


#: Relative allowance for rounding wherever a cell or a point is left out by its distance.
MARGIN = 1e-6


def _in_reach(s: float) -> F.Column:
    """Whether the cell (cx, cy, cz) of side s meets the unit sphere within s of the point (x, y, z); no other can hold an answer."""
    away, least, most = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for a in "xyz":
        low, high = F.col(f"c{a}") * F.lit(s), (F.col(f"c{a}") + 1) * F.lit(s)
        away += F.pow(F.greatest(low - F.col(a), F.col(a) - high, F.lit(0.0)), 2)
        least += F.pow(F.greatest(low, -high, F.lit(0.0)), 2)
        most += F.pow(F.greatest(F.abs(low), F.abs(high)), 2)
    slack = MARGIN * s
    return (away <= (s + slack) ** 2) & (least <= (1 + slack) ** 2) & (most >= (1 - slack) ** 2)


DEEPEST = 14  # cells of about two centimetres


def _crowded_cells(reps: DataFrame, level: int, crowd: int) -> DataFrame:
    cells = _cells(reps, 4.0 ** -level).groupBy("cx", "cy", "cz").agg(F.count(F.lit(1)).alias("n"))
    return cells.where(F.col("n") > crowd).select("cx", "cy", "cz")


def nearest_neighbours(points: DataFrame, k: int = 3, finest: int = 7, crowd: int = 128) -> DataFrame:
    """(id, rank, neighbor_id, distance_km) for points(id, lat, lon); ids unique."""
    ensure_checkpoint_dir(points.sparkSession)
    pts = _unit_vector(points.select("id", F.col("lat").cast("double"), F.col("lon").cast("double"))).checkpoint()
    loc = Window.partitionBy("lat", "lon").orderBy("id")
    reps = pts.withColumn("_r", F.row_number().over(loc)).where(F.col("_r") <= k + 1).drop("_r").checkpoint()
    pending = pts
    answers = []
    # Cell sides 4^-finest .. 1/4 of the unit sphere's chord, then one level
    # whose block holds every point (cells of side 2).
    start = finest
    while start < DEEPEST and not _crowded_cells(reps, start, crowd).isEmpty():
        start += 1
    for level in range(start, -1, -1):
        s = 4.0 ** -level if level else 2.0
        last = s >= 2.0
        asked = pending
        if level > finest:
            full = _crowded_cells(reps, level - 1, crowd)
            asked = _cells(pending, 4.0 ** -(level - 1)).join(full, ["cx", "cy", "cz"], "left_semi")
        q = _cells(asked, s).select("*", _neighbour_cells().alias("o"))
        q = q.withColumns({f"c{a}": F.col(f"c{a}") + F.col(f"o.d{a}") for a in "xyz"}).where(_in_reach(s))
        q = q.select(F.col("id").alias("qid"), F.col("lat").alias("qlat"), F.col("lon").alias("qlon"), "cx", "cy", "cz")
        c = _cells(reps, s).select("id", "lat", "lon", "cx", "cy", "cz")
        pairs = q.join(c, ["cx", "cy", "cz"]).where(F.col("qid") != F.col("id"))
        scored = pairs.select("qid", F.col("id").alias("neighbor_id"), haversine_km("qlat", "qlon", "lat", "lon").alias("distance_km"))
        if not last:  # points farther than s may lack nearer ones outside the block
            scored = scored.where(F.col("distance_km") <= 2 * EARTH_RADIUS_KM * math.asin(s / 2) * (1 - MARGIN))
        of_query = Window.partitionBy("qid")
        top = scored.withColumn("rank", F.row_number().over(of_query.orderBy("distance_km", "neighbor_id"))).where(F.col("rank") <= k)
        done = top.withColumn("n", F.count(F.lit(1)).over(of_query)).where(F.lit(last) | (F.col("n") >= k)).checkpoint()
        answers.append(done.select(F.col("qid").alias("id"), F.col("rank").cast("int"), "neighbor_id", "distance_km"))
        pending = pending.join(done.where("rank = 1").select(F.col("qid").alias("id")), "id", "left_anti").checkpoint()
        if last or pending.limit(1).count() == 0:
            break
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out


def located(silver: DataFrame) -> DataFrame:
    """Rows with an id and coordinates inside the valid ranges."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return silver.where(F.col("id").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)).select(
        "id", lat.alias("lat"), lon.alias("lon")
    )


