"""Column names and types of the source files and of the three layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a monthly trip file, with the types the files use.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
SOURCE_NAMES = [n for n, _ in SOURCE_COLUMNS]
SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_COLUMNS])
SOURCE_TABLE_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)]
)

# Source names that change in the raw layer; all other names are kept.
RAW_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

# Raw data columns: source columns renamed, retyped, NaN read as NULL.
RAW_DATA_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.ShortType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("rate_code_id", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
RAW_DATA_NAMES = [n for n, _ in RAW_DATA_COLUMNS]
# Columns a user sees in the raw layer, in order.
RAW_NAMES = RAW_DATA_NAMES + ["source_file", "ingested_at"]
# Stored raw layout: the user columns plus the row's position in its file,
# which keeps the trip key repeatable across reloads.
RAW_STORED_NAMES = RAW_NAMES + ["source_row"]
RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_DATA_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("source_row", T.LongType(), True),
    ]
)

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

TRUSTED_NAMES = [
    "trip_id",
    "vendor_id",
    "start_ts",
    "end_ts",
    "start_date",
    "end_date",
    "passenger_count",
    "distance_miles",
    "distance_km",
    "duration_minutes",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    *MONEY_COLUMNS,
    "source_file",
]
# Trusted columns that may never be NULL.
TRUSTED_REQUIRED = [
    "trip_id",
    "start_ts",
    "end_ts",
    "start_date",
    "end_date",
    "distance_miles",
    "distance_km",
    "duration_minutes",
    "source_file",
]

# Columns of one trip in the question-3 reports.
TRIP_SUMMARY_NAMES = [
    "trip_id",
    "start_date",
    "start_ts",
    "end_ts",
    "distance_miles",
    "distance_km",
    "duration_minutes",
    "total_amount",
]
