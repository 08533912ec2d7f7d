import math

import pytest

from snapshot_lake.plans import analytics
from tests.oracle import assert_same, duck

CASES = [
    ("run_brewery_type_share", "BREWERY_TYPE_SHARE_SQL"),
    ("run_country_summary", "COUNTRY_SUMMARY_SQL"),
    ("run_city_rankings_all_states", "CITY_RANKINGS_ALL_STATES_SQL"),
    ("run_state_type_matrix", "STATE_TYPE_MATRIX_SQL"),
    ("run_geo_grid_density", "GEO_GRID_DENSITY_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, func, sql, tables):
    tables_dir = f"{data_root}/{tables}"
    assert_same(getattr(analytics, func)(spark, tables_dir), tables_dir, getattr(analytics, sql))


def _exact(tables_dir, sql):
    return duck(tables_dir, sql)[1]


def test_distinct_ids_estimate_within_bound(spark, sf001):
    got = {(r.country, r.state): r for r in analytics.run_approx_distinct_ids_per_state(spark, sf001).collect()}
    exact = _exact(sf001, f"SELECT country, state, count(*), count(DISTINCT id) FROM {analytics._SILVER_ALL} WHERE id IS NOT NULL GROUP BY ALL")
    assert len(got) == len(exact)
    for country, state, rows, distinct in exact:
        r = got[(country, state)]
        assert r.rows == rows
        assert abs(r.distinct_ids_estimate - distinct) <= (1 if distinct < 20 else 0.05 * distinct)


def test_city_quantiles_within_rank_bound(spark, sf001):
    got = {(r.country, r.state): r for r in analytics.run_approx_city_size_quantiles(spark, sf001).collect()}
    sizes = _exact(sf001, f"SELECT country, state, list(n ORDER BY n) FROM (SELECT country, state, city, count(*) n FROM {analytics._SILVER_D} WHERE city IS NOT NULL GROUP BY ALL) GROUP BY ALL")
    assert len(got) == len(sizes)
    for country, state, ns in sizes:
        r, n = got[(country, state)], len(ns)
        assert r.cities == n
        for value, p in ((r.median, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ns) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_cities_thresholds(spark, sf001):
    got = {(r.country, r.state, r.city): r.rows_estimate for r in analytics.run_approx_top_cities(spark, sf001).collect()}
    rows = _exact(sf001, f"SELECT country, state, city, count(*), sum(count(*)) OVER () FROM {analytics._SILVER_ALL} GROUP BY ALL")
    n = rows[0][4]
    for country, state, city, c, _ in rows:
        if city is None:
            continue
        key = (country, state, city)
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - c) <= 0.005 * n


def test_stratified_sample_is_reproducible_and_bounded(spark, sf001):
    a = analytics.run_stratified_sample(spark, sf001).collect()
    b = analytics.run_stratified_sample(spark, sf001).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    silver = {tuple(r) for r in analytics.silver_of(spark, sf001).collect()}
    assert all(tuple(r) in silver for r in a) and len({tuple(r) for r in a}) == len(a)
    strata = {}
    for r in silver:
        strata.setdefault((r[11], r[12]), [0, 0])[0] += 1
    for r in a:
        strata[(r.country, r.state)][1] += 1
    for n, k in strata.values():
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_name_duplicates_groups(spark):
    from snapshot_lake import spec
    from snapshot_lake.operators.analytics import name_duplicates

    rows = [
        ("1", "Big  Bear\tBrewing", "Davis", "CA", "US"),
        ("2", " big bear brewing ", "Davis", "CA", "US"),
        ("3", "BIG BEAR BREWING", "Davis", "CA", "US"),
        ("4", "Big Bear Brewing", "Austin", "TX", "US"),
        ("5", "Other", "Davis", "CA", "US"),
        ("6", None, "Davis", "CA", "US"),
    ]
    df = spark.createDataFrame(rows, "id string, name string, city string, state string, country string")
    out = name_duplicates(df).collect()
    assert len(out) == 1
    assert out[0].ids == ["1", "2", "3"] and out[0].size == 3 and out[0].normalized_name == "big bear brewing"
    assert spec.KNOWN_TYPES[0] == "micro"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_name_duplicate_groups_match_oracle(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    assert_same(analytics.run_name_duplicate_groups(spark, tables_dir), tables_dir, analytics.NAME_DUPLICATE_GROUPS_SQL)
