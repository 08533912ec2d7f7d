"""Schemas, column lists and constants of the brewery-directory dataset."""

from __future__ import annotations

from pyspark.sql import types as T

DATASET = "brewery_directory"

# The 17 fields of a Bronze record, in the order of the declared all-text schema.
BRONZE_FIELDS = [
    "id", "name", "brewery_type", "street", "address_1", "address_2", "address_3",
    "city", "state", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "updated_at",
]

# Columns of a Bronze record row once its landing is known.
RECORD_COLUMNS = ["run_date", "page", "landed_at", *BRONZE_FIELDS]

# Text columns trimmed by cleaning (the coordinates are parsed, updated_at is
# compared as raw text).
TRIMMED_FIELDS = [
    "id", "name", "brewery_type", "street", "address_1", "address_2", "address_3",
    "city", "state", "state_province", "postal_code", "country", "phone", "website_url",
]

COORDINATE_FIELDS = ["longitude", "latitude"]

# Place columns whose NULL becomes UNKNOWN_PLACE.
PLACE_DEFAULTS = {"country": "Unknown", "state": "Unknown"}

# Output of cleaning one snapshot, in order; also the tie-break order of the dedup.
CLEAN_COLUMNS = [
    "id", "name", "brewery_type", "street", "city", "state", "postal_code",
    "country", "longitude", "latitude", "phone", "website_url",
]

# Silver table: ten data columns then the three partition keys.
SILVER_DATA_COLUMNS = [
    "id", "name", "brewery_type", "street", "city", "postal_code",
    "longitude", "latitude", "phone", "website_url",
]
PARTITION_KEYS = ["ingestion_date", "country", "state"]
SILVER_COLUMNS = [*SILVER_DATA_COLUMNS, *PARTITION_KEYS]

# Attributes that define a brewery version when comparing snapshots.
ATTRIBUTE_COLUMNS = [
    "name", "brewery_type", "street", "city", "postal_code", "longitude",
    "latitude", "phone", "website_url", "country", "state",
]

GOLD_COLUMNS = ["brewery_type", "breweries_count", *PARTITION_KEYS]

# Brewery types the directory documents; anything else is reported as "other".
KNOWN_TYPES = [
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar",
    "contract", "proprietor", "closed", "taproom", "location",
]

PER_PAGE = 200

BRONZE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in BRONZE_FIELDS])

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        *BRONZE_SCHEMA.fields,
    ]
)

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in COORDINATE_FIELDS else T.StringType()) for c in SILVER_COLUMNS]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("brewery_type", T.StringType()),
        T.StructField("breweries_count", T.LongType()),
        *[T.StructField(k, T.StringType()) for k in PARTITION_KEYS],
    ]
)

LANDED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_EVENT_DETAIL = T.StructType(
    [
        T.StructField("execution_arn", T.StringType()),
        T.StructField("state_machine_arn", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_date", T.LongType()),
        T.StructField("stop_date", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("cause", T.StringType()),
    ]
)

RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("resources", T.ArrayType(T.StringType())),
        T.StructField("detail", RUN_EVENT_DETAIL),
        T.StructField("received_at", T.TimestampType()),
    ]
)

OBJECT_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

# Run events of the pipeline's state machine, as the event bus labels them.
STATES_SOURCE = "aws.states"
STATUS_CHANGE = "Step Functions Execution Status Change"
FAILURE_STATUSES = ["FAILED", "TIMED_OUT", "ABORTED"]
TERMINAL_STATUSES = ["SUCCEEDED", "FAILED", "TIMED_OUT", "ABORTED"]
PIPELINE_ARN = "arn:aws:states:us-east-1:100200300400:stateMachine:breweries-refresh-dev"
JOBS_SOURCE = "aws.glue"
JOB_CHANGE = "Glue Job State Change"
JOB_FAILURES = ["FAILED", "TIMEOUT"]
ALERT_LABEL = "Breweries"

# Lake buckets of the development environment.
BRONZE_BUCKET = "lake-bronze-dev"
SILVER_BUCKET = "lake-silver-dev"
GOLD_BUCKET = "lake-gold-dev"
