"""Landed pages that are not exactly one JSON array, and other rare inputs; all rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapshot_lake.functions.json import json_value, page_element_values, page_elements
from snapshot_lake.functions.text import is_iso_date, parse_decimal
from snapshot_lake.operators.graph import components

PAGES = "object_key string, run_date string, page int, landed_at timestamp, body string"


@pytest.mark.parametrize(
    "body,latitudes",
    [
        ('[{"id":"a","latitude":38.50},{"latitude": 1e2},{"latitude":-0.10 }]', ["38.50", "1e2", "-0.10"]),
        ('[{"name":"x\\": 5, \\"latitude\\": 7","latitude":"8.0"}]', ["8.0"]),
        ('  [{"latitude":null},{}]\n', [None, None]),
        ("[]", []),
        ('[{"id":"b"}][{"id":"c"}]', None),
        ('[{"id":"b"}] and more', None),
        ('[{"id":"b"}]}{"x":1', None),
        ("[{'id':'b'}]", None),
        ('[{"id":"b","latitude":1.', None),
        ('{"id":"b"}', None),
        ('[{"id":"a"}],"page":[{"id":"b"}]', None),
        ('[{"id":"a"}],"x":1', None),
        ('[{"id":"a"}],[{"id":"b"}]', None),
        ('[],[{"id":"24"}]] and so', None),
        ("", None),
        (None, None),
    ],
)
def test_only_whole_arrays_are_pages(spark, body, latitudes):
    found = spark.createDataFrame([(body,)], "body string").select(page_elements("body").alias("e")).first().e
    assert (found if found is None else [r.latitude for r in found]) == latitudes


def test_both_readers_of_pages_take_the_same_bodies(spark):
    bodies = ['[{"id":"a"},{"id":null}]', "[]", '[{"id":"a"}],"page":[{"id":"b"}]', '[{"id":"a"}],"x":1', '[{"id":"a"}', '[{"id":{"x":[1]}}]', None]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.size(page_elements("body")), F.size(page_element_values("body")))
    assert [tuple(r) for r in found.collect()] == [(2, 2), (0, 0), (None, None), (None, None), (None, None), (1, 1), (None, None)]


def test_a_value_with_more_behind_it_is_none(spark):
    bodies = ['{"a":1}', ' "x" ', '{"a":1},5', '1,"x"] more', "", None]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(json_value("body").isNotNull().alias("ok"))
    assert [r.ok for r in found.collect()] == [True, True, False, False, False, False]


def test_text_that_ends_in_a_line_break_is_no_number_or_date(spark):
    row = spark.createDataFrame([("1.5\n", "2025-08-16\n")], "n string, d string").select(parse_decimal("n"), is_iso_date("d")).first()
    assert tuple(row) == (None, False)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain.unionByName(spark.sql("SELECT 9000L AS a, 9000L AS b")))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 3001), (9000, 1)}
