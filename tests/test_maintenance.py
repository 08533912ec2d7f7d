import glob
import os
import random

from pyspark.sql import functions as F

from snapshot_lake.operators.classify import fit_type_model, predict_types
from snapshot_lake.operators.graph import duplicate_clusters
from snapshot_lake.plans import maintenance
from snapshot_lake.plans.history import SILVER_BACKFILL_SQL
from snapshot_lake.plans.lake_tables import lake_tables
from tests.oracle import assert_same


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, phone, site in rows:
        if i is None:
            continue
        find(i)
        for k in ([f"p:{phone}"] if phone is not None else []) + ([f"w:{site.lower()}"] if site is not None else []):
            by_key.setdefault(k, []).append(i)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in list(parent):
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_clusters_match_union_find(spark):
    # Made-up ids, phones and websites for the test.
    rng = random.Random(7)
    rows = []
    for n in range(400):
        phone = f"555-{rng.randrange(60)}" if rng.random() < 0.5 else None
        site = f"HTTP://Site{rng.randrange(80)}.example" if rng.random() < 0.5 else None
        if rng.random() < 0.3 and site:
            site = site.lower()
        rows.append((f"id{n:04d}", phone, site))
    rows += [(None, "555-1", None), ("hot-a", "555-HOT", None), ("hot-b", "555-HOT", None), ("hot-c", None, None)]
    df = spark.createDataFrame(rows, "id string, phone string, website_url string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(df).collect()}
    assert got == _union_find(rows)


def test_compaction_keeps_rows_and_bounds_files(spark, sf001, scratch_dir):
    source = lake_tables(spark, sf001)["silver"]
    target = f"{scratch_dir}/compacted"
    maintenance.compact(spark, source, target, max_files=1)
    assert_same(spark.read.schema(maintenance.spec.SILVER_SCHEMA).parquet(target).select(*maintenance.spec.SILVER_COLUMNS), sf001, SILVER_BACKFILL_SQL)
    per_dir = {}
    for f in glob.glob(f"{target}/**/*.parquet", recursive=True):
        per_dir[os.path.dirname(f)] = per_dir.get(os.path.dirname(f), 0) + 1
    assert per_dir and max(per_dir.values()) == 1
    maintenance.publish(spark, "silver_current", target)
    assert spark.table("silver_current").count() == spark.read.parquet(target).count()


def test_classifier_learns_a_signal(spark):
    # Made-up names: the type is written in the name for most rows.
    rng = random.Random(3)
    kinds = {"micro": "Micro Works", "brewpub": "Brewpub Kitchen", "taproom": "Taproom Bar", "nano": "Nano Cellar"}
    rows = []
    for n in range(2000):
        t = rng.choice(list(kinds))
        label = kinds[t] if rng.random() < 0.9 else rng.choice(list(kinds.values()))
        rows.append((f"id{n}", f"Name{rng.randrange(500)} {label}", t, "US", rng.choice(["CA", "TX"]), None, None, 1.0))
    df = spark.createDataFrame(rows, "id string, name string, brewery_type string, country string, state string, phone string, website_url string, latitude double")
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = fit_type_model(df.where(~held), reg=0.01)
    scored = predict_types(model, df.where(held))
    accuracy = scored.select(F.avg((F.col("predicted_type") == F.col("brewery_type")).cast("double"))).first()[0]
    assert accuracy > 0.8


def test_classifier_held_out_accuracy_on_lake_rows(spark, sf001):
    """The directory's names carry little type signal, so the model must at least
    stay close to always answering the most common type."""
    from snapshot_lake.operators.clean import silver_history
    from snapshot_lake.sources.tables import brewery_records

    silver = silver_history(brewery_records(spark, sf001)).where(F.col("brewery_type").isNotNull())
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    train, test = silver.where(~held), silver.where(held)
    scored = predict_types(fit_type_model(train), test)
    accuracy = scored.select(F.avg((F.col("predicted_type") == F.col("brewery_type")).cast("double"))).first()[0]
    majority = test.groupBy("brewery_type").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy >= majority - 0.05


def _brute_knn(rows, k):
    import math

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dphi = p2 - p1
        dl = math.radians(b[2]) - math.radians(a[2])
        h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))

    out = {}
    for a in rows:
        cands = sorted(((hav(a, b), b[0]) for b in rows if b[0] != a[0]), key=lambda t: (round(t[0], 9), t[1]))
        for r, (d, nid) in enumerate(cands[:k], start=1):
            out[(a[0], r)] = (nid, d)
    return out


def test_nearest_matches_brute_force_on_odd_points(spark):
    from snapshot_lake.operators.geo import nearest_neighbours

    rng = random.Random(11)
    rows = [(f"p{i:03d}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    rows += [(f"d{i:03d}", 10.0, 20.0) for i in range(8)]  # one location holding many rows
    rows += [("pole-n", 90.0, 0.0), ("pole-n2", 89.999, 120.0), ("east", 0.0, 179.9999), ("west", 0.0, -179.9999)]
    rows += [("c1", 48.0, 11.0), ("c2", 48.0001, 11.0001), ("c3", 48.00005, 11.00005)]
    df = spark.createDataFrame(rows, "id string, lat double, lon double")
    got = {(r.id, r.rank): (r.neighbor_id, r.distance_km) for r in nearest_neighbours(df, k=3).collect()}
    want = _brute_knn(rows, 3)
    assert set(got) == set(want)
    for key, (nid, d) in want.items():
        assert got[key][0] == nid, key
        assert abs(got[key][1] - d) < 1e-6


def test_nearest_asks_only_cells_that_can_hold_an_answer(spark):
    from snapshot_lake.operators import geo

    points = spark.range(500).select("id", (F.rand(3) * 180 - 90).alias("lat"), (F.rand(4) * 360 - 180).alias("lon"))
    for level in (2, 7, 14):
        cells = geo._cells(geo._unit_vector(points), 4.0 ** -level).select("*", geo._neighbour_cells().alias("o"))
        asked = cells.withColumns({f"c{a}": F.col(f"c{a}") + F.col(f"o.d{a}") for a in "xyz"}).where(geo._in_reach(4.0 ** -level))
        own = asked.where("o.dx = 0 AND o.dy = 0 AND o.dz = 0").count()
        assert own == 500 and asked.count() < 500 * 14


def test_nearest_within_a_crowded_place(spark):
    import numpy as np

    from snapshot_lake.operators.geo import nearest_neighbours

    rng = np.random.default_rng(5)
    at = np.concatenate([rng.uniform(0, 0.001, (1500, 2)) + [48.0, 11.0], rng.uniform(0, 1, (50, 2)) + [48.0, 11.0]])
    df = spark.createDataFrame([(n, float(a), float(b)) for n, (a, b) in enumerate(at)], "id long, lat double, lon double")
    got = {(r.id, r.rank): r.neighbor_id for r in nearest_neighbours(df, k=2, crowd=100).collect()}
    phi, lmb = np.radians(at).T
    h = np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lmb[:, None] - lmb) / 2) ** 2
    np.fill_diagonal(h, 9)
    nearest = np.argsort(h, axis=1)[:, :2]
    assert got == {(n, r + 1): int(nearest[n, r]) for n in range(len(at)) for r in range(2)}


def test_nearest_matches_oracle(spark, sf001):
    assert_same(maintenance.run_nearest_breweries(spark, sf001), sf001, maintenance.NEAREST_BREWERIES_SQL)
