import pytest

from snapshot_lake.plans import  steps


def test_single_cleaning_steps(spark, odd):
    from pyspark.sql import functions as F

    trimmed = steps.run_trim_strings(spark, odd)
    assert trimmed.where(F.col("name").startswith(" ") | F.col("name").endswith(" ")).count() == 0
    filled = steps.run_fill_unknown(spark, odd)
    assert filled.where(F.col("country").isNull() | F.col("state").isNull()).count() == 0
    cast = steps.run_cast_coordinates(spark, odd)
    assert dict(cast.dtypes)["latitude"] == "double"
    assert steps.run_select_present(spark, odd).columns == [
        "id", "name", "brewery_type", "street", "city", "state", "postal_code", "country",
        "longitude", "latitude", "phone", "website_url",
    ]


def test_layer_counts_add_up(spark, sf001):
    rows = {r.layer: r.rows for r in steps.run_layer_row_counts(spark, sf001).collect()}
    assert rows["silver"] > 0 and rows["gold"] > 0 and rows["bronze_records"] >= rows["silver"]
