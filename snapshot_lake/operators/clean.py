"""Cleaning of one Bronze snapshot into Silver rows.

The chain is: empty-input guard, trim text, parse coordinates, default the
place, keep the latest row per id, project the Silver columns.  It is one
projection plus one aggregation, so Catalyst collapses it into a single scan,
a partial aggregate before the shuffle on id and a final aggregate after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.functions.text import is_iso_date, parse_decimal, trim_spaces
from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.operators import bloom


def is_empty_frame(df: DataFrame | None) -> bool:
    """True for a missing input or one with no columns (nothing to clean)."""
    return df is None or len(df.columns) == 0


def trim_strings(df: DataFrame, cols: Iterable[str] = spec.TRIMMED_FIELDS) -> DataFrame:
    """Cast to text and trim U+0020 at both ends for each listed column present."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: trim_spaces(c) for c in present}) if present else df


def cast_coordinates(df: DataFrame, cols: Iterable[str] = spec.COORDINATE_FIELDS) -> DataFrame:
    """Coordinates as double; text that is not a decimal number becomes NULL."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_decimal(c) for c in present}) if present else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = spec.PLACE_DEFAULTS) -> DataFrame:
    """Replace NULL (not blank text) by a default, per present column."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()}) if present else df


def select_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in wanted if c in df.columns])


def keep_latest(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """One row per key: the greatest by `order`, compared column by column.

    Each order column is compared greatest first with NULL last, and `keep`
    columns break remaining ties the same way.  It is a max over a struct,
    so every map task pre-aggregates its rows: a key that holds a large share
    of the input (a hot id) still reaches the shuffle as one row per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ranked: list[str] = []
    for c in [*order, *keep]:
        if c not in keys and c not in ranked:
            ranked.append(c)
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(ranked)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    flat = best.select(*keys, *[F.col(f"_best.o{i}").alias(c) for i, c in enumerate(ranked)])
    return flat.select(*keep, *[k for k in keys if k not in keep])


def silver_transform(
    df: DataFrame | None, version_col: str = "updated_at", snapshot_cols: Sequence[str] = ()
) -> DataFrame | None:
    """Clean Bronze records into one row per trimmed id (per snapshot).

    Winner per id: greatest `version_col` as raw text, then greatest trimmed
    name, then the other output columns in order; NULL loses each comparison.
    Without a version column the greatest name wins.  All NULL ids are one group.
    `snapshot_cols` (such as run_date) clean many snapshots in one pass, each
    on its own rows only; they are kept after the output columns.
    """
    if is_empty_frame(df):
        return df
    missing = [c for c in ("id", "name", "country", "state", "longitude", "latitude") if c not in df.columns]
    if missing:
        raise ValueError(f"Bronze input lacks required columns: {missing}")
    cleaned = fill_defaults(cast_coordinates(trim_strings(df)))
    out_cols = [c for c in spec.CLEAN_COLUMNS if c in cleaned.columns]
    order = [version_col, "name"] if version_col in cleaned.columns else ["name"]
    return keep_latest(cleaned, [*snapshot_cols, "id"], order, out_cols)


def dedup_by_name(df: DataFrame) -> DataFrame:
    """Clean a snapshot whose records carry no version time: greatest name per id."""
    return silver_transform(df.drop("updated_at"))


def stamp(df: DataFrame, ingestion_date: str) -> DataFrame:
    """Add the snapshot date as the text column ingestion_date."""
    return df.withColumn("ingestion_date", F.lit(ingestion_date))


def as_stored(df: DataFrame) -> DataFrame:
    """Silver rows as a partitioned Parquet read returns them.

    A blank partition value is written to the default partition and reads back
    as NULL, so '' country or state becomes NULL; the 13 columns take table order.
    """
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("country", "state")}).select(
        *spec.SILVER_COLUMNS
    )


def silver_rows(records: DataFrame, ingestion_date: str) -> DataFrame:
    """Silver of one date from Bronze records, as the Silver table stores it."""
    snapshot = records.where(F.col("run_date") == F.lit(ingestion_date)).select(*spec.BRONZE_FIELDS)
    return as_stored(stamp(silver_transform(snapshot), ingestion_date))


def silver_history(records: DataFrame) -> DataFrame:
    """Silver of every well-formed run date, each snapshot cleaned on its own rows."""
    dated = records.where(is_iso_date("run_date")).select("run_date", *spec.BRONZE_FIELDS)
    cleaned = silver_transform(dated, snapshot_cols=["run_date"])
    return as_stored(cleaned.withColumnRenamed("run_date", "ingestion_date"))


def silver_history_of_stored(records: DataFrame) -> DataFrame:
    """What `silver_history` gives, for records that can be read again for little, such as a table.

    A first pass over two columns finds the ids that come more than once on a
    date, and keeps them in a Bloom filter.  Only their records are shuffled to
    find the latest; all others are cleaned where they are read.
    """
    ensure_checkpoint_dir(records.sparkSession)
    dated = records.where(is_iso_date("run_date")).select("run_date", *spec.BRONZE_FIELDS)
    h = F.xxhash64("run_date", trim_spaces("id"))
    repeated = dated.groupBy(h.alias("h")).count().where("count > 1").select("h").checkpoint()
    blocks = bloom.blocks_for(repeated.count())
    block, bits = bloom.places(F.col("h"), blocks)
    filter = bloom.bitmaps(repeated.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit")))
    tested = bloom.with_test(dated, h, filter, blocks, "repeated")
    alone = fill_defaults(cast_coordinates(trim_strings(tested.where("NOT repeated")))).select(*spec.CLEAN_COLUMNS, "run_date")
    latest = silver_transform(tested.where("repeated").drop("repeated"), snapshot_cols=["run_date"])
    return as_stored(alone.unionByName(latest).withColumnRenamed("run_date", "ingestion_date"))


def silver_partition_weights(records: DataFrame, dated: bool = True) -> DataFrame:
    """One row per Bronze record with the Silver partition it will land in.

    Before de-duplication, so it over-counts repeated rows; it only sizes files.
    """
    place = {
        c: F.nullif(F.coalesce(trim_spaces(c), F.lit(v)), F.lit("")) for c, v in spec.PLACE_DEFAULTS.items()
    }
    rows = records.where(is_iso_date("run_date")) if dated else records
    return rows.select(F.col("run_date").alias("ingestion_date"), place["country"].alias("country"), place["state"].alias("state"))
