"""Cleaning checked against a plain-Python statement of its rules on generated records."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapshot_lake import spec
from snapshot_lake.operators.aggregate import gold_counts
from snapshot_lake.operators.clean import as_stored, silver_transform, stamp

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

# Made-up field values: padded, blank, tab-led, non-ASCII, numeric and junk text.
TEXT = st.one_of(st.none(), st.sampled_from(["a", " a", "a ", "  ", "", "\tb", "Bräu", "B", "b", "z z"]))
COORD = st.one_of(st.none(), st.sampled_from(["1.5", " -2", "n/a", "", "999.0", ".5", "3.", "1e3"]))
UPDATED = st.one_of(st.none(), st.sampled_from(["2025-01-01", "2025-01-01 00:00:00", "2025-02-01T00:00:00.000Z"]))
RECORD = st.fixed_dictionaries(
    {
        "id": st.one_of(st.none(), st.sampled_from(["x", " x", "y", "y ", "z"])),
        "name": TEXT,
        "brewery_type": TEXT,
        "city": TEXT,
        "state": TEXT,
        "country": TEXT,
        "longitude": COORD,
        "latitude": COORD,
        "updated_at": UPDATED,
    }
)


def _trim(v):
    return None if v is None else v.strip(" ")


def _num(v):
    t = _trim(v)
    return float(t) if t is not None and DECIMAL.fullmatch(t) else None


def _clean(rec):
    out = {c: _trim(rec.get(c)) for c in spec.CLEAN_COLUMNS if c not in ("longitude", "latitude")}
    out["longitude"], out["latitude"] = _num(rec.get("longitude")), _num(rec.get("latitude"))
    for c in ("country", "state"):
        if out[c] is None:
            out[c] = "Unknown"
    return out


def _key(value):
    # Greater first, NULL last: sort ascending on (is present, value) and take the last.
    return (value is not None, value if value is not None else "")


def _expected(records):
    best = {}
    for rec in records:
        row = _clean(rec)
        order = [rec.get("updated_at")] + [row[c] for c in spec.CLEAN_COLUMNS if c != "id"]
        k = tuple(_key(v) for v in order)
        if row["id"] not in best or k > best[row["id"]][0]:
            best[row["id"]] = (k, row)
    return {i: r for i, (_, r) in best.items()}


def _frame(spark, records):
    rows = [tuple(rec.get(f) for f in spec.BRONZE_FIELDS) for rec in records]
    return spark.createDataFrame(rows, spec.BRONZE_SCHEMA)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=12))
def test_cleaning_matches_rules_and_ignores_order(spark, records):
    got = {r.id: r.asDict() for r in silver_transform(_frame(spark, records)).collect()}
    assert got == _expected(records)
    backwards = {r.id: r.asDict() for r in silver_transform(_frame(spark, records[::-1])).collect()}
    assert backwards == got
    silver = as_stored(stamp(silver_transform(_frame(spark, records)), "2025-08-16"))
    assert sum(r.breweries_count for r in gold_counts(silver).collect()) == len(got)
