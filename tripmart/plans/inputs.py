"""Layers built on the fly from the delivered trip table.

``trip_records`` holds every row of the monthly files with the name of the
file each row came in.  Reports that need no stored layer derive raw rows and
trusted trips from it lazily, so Spark prunes columns and pipelines the
cleaning into the report's own aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.operators.trusted import to_trusted
from tripmart.sources.conform import to_raw
from tripmart.sources.trips import read_trip_table

TRIP_TABLE = "trip_records"
REDELIVERY_TABLE = "trip_redeliveries"
LATE_TABLE = "late_trips"
LANDING_TABLE = "landing_files"
STAGED_TABLE = "staging_manifest"
ZONE_TABLE = "taxi_zones"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_rows(spark: SparkSession, data_dir: str, table: str = TRIP_TABLE) -> DataFrame:
    """The delivered rows exactly as given."""
    return spark.read.parquet(table_path(data_dir, table))


def raw_rows(spark: SparkSession, data_dir: str, table: str = TRIP_TABLE, positions: bool = False) -> DataFrame:
    """Raw-layout rows of a trip table; ``positions`` adds each row's place in its file."""
    return to_raw(read_trip_table(spark, table_path(data_dir, table), positions=positions))


def trusted_trips(
    spark: SparkSession,
    data_dir: str,
    table: str = TRIP_TABLE,
    with_ids: bool = False,
    cfg: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Trusted trips of a trip table; ``with_ids`` also assigns the trip key."""
    return to_trusted(raw_rows(spark, data_dir, table, positions=with_ids), cfg, with_ids=with_ids)
