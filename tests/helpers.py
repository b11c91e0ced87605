"""Building small trip tables in tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.schema import SOURCE_NAMES, SOURCE_TABLE_SCHEMA


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text)


def trip(start, end, miles, total, source_file="yellow_tripdata_2022-06.parquet", **extra):
    row = {n: None for n in SOURCE_NAMES}
    row.update(
        VendorID=1,
        tpep_pickup_datetime=ts(start),
        tpep_dropoff_datetime=ts(end),
        trip_distance=miles,
        total_amount=total,
        passenger_count=1.0,
        PULocationID=132,
        DOLocationID=7,
        payment_type=1,
        fare_amount=total,
    )
    row.update(extra)
    row["source_file"] = source_file
    return row


def trip_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Source-shaped rows with their position as source_row."""
    from pyspark.sql import types as T

    names = SOURCE_TABLE_SCHEMA.fieldNames()
    ordered = [tuple(r[n] for n in names) + (i,) for i, r in enumerate(rows)]
    schema = T.StructType(SOURCE_TABLE_SCHEMA.fields + [T.StructField("source_row", T.LongType(), True)])
    return spark.createDataFrame(ordered, schema)


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write a source-shaped table as <folder>/<name>.parquet (without source_row)."""
    path = f"{folder}/{name}.parquet"
    df.drop("source_row").coalesce(1).write.mode("overwrite").parquet(path)
    return path
