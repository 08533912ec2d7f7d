import uuid

from pyspark.sql import functions as F

from snapshot_lake.plans import daily, jobs, layers, queries, sql_queries
from snapshot_lake.sources import catalog
from snapshot_lake.sources.tables import brewery_records


def _tables(spark, sf001, scratch_dir):
    silver_root, gold_root = f"{scratch_dir}/silver", f"{scratch_dir}/gold"
    jobs.bronze_to_silver(spark, brewery_records(spark, sf001), silver_root)
    jobs.silver_to_gold(spark, silver_root, gold_root)
    tag = uuid.uuid4().hex[:8]
    silver = catalog.register_silver(spark, silver_root, table=f"s_{tag}")
    gold = catalog.register_gold(spark, gold_root, table=f"g_{tag}")
    return silver, gold, layers.read_silver(spark, silver_root), layers.read_gold(spark, gold_root)


def test_sql_matches_dataframe_queries(spark, sf001, scratch_dir):
    silver, gold, silver_df, gold_df = _tables(spark, sf001, scratch_dir)
    p = {"d": daily.SNAPSHOT_DATE, "country": daily.COUNTRY, "state": daily.STATE, "states": F.array(*map(F.lit, daily.LISTED_STATES))}

    def same(statement, df, ordered=True):
        got = [tuple(r) for r in sql_queries.run_sql(spark, statement, silver, gold, **p).collect()]
        want = [tuple(r) for r in df.collect()]
        assert (got == want) if ordered else (sorted(got, key=repr) == sorted(want, key=repr))

    same(sql_queries.TOP_SEGMENTS, queries.top_segments(gold_df, daily.SNAPSHOT_DATE))
    same(sql_queries.TOP_STATES, queries.top_states(gold_df, daily.SNAPSHOT_DATE, daily.COUNTRY, daily.LISTED_STATES))
    same(sql_queries.TOP_CITIES, queries.top_cities(silver_df, daily.SNAPSHOT_DATE, daily.COUNTRY, daily.STATE))
    same(sql_queries.TYPES_PER_STATE, queries.types_per_state(gold_df, daily.SNAPSHOT_DATE, daily.COUNTRY))
    preview = sql_queries.run_sql(spark, sql_queries.SILVER_SLICE_PREVIEW, silver, gold, **p).collect()
    whole = {tuple(r) for r in silver_df.collect()}
    assert len(preview) == 10 and all(tuple(r) in whole for r in preview)
