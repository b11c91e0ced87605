"""The stored layers: raw, trusted (with its quarantine) and refined, as Parquet.

A warehouse is one root folder::

    <root>/raw/trips            partitioned by source_file
    <root>/trusted/trips        partitioned by source_file, long trips first, each part by start_date
    <root>/trusted/discarded    partitioned by source_file
    <root>/refined/<table>      one small table per report
    <root>/loads/file_numbers   a number per delivered file, for its trips' keys
    <root>/loads/months         what became of each month that was loaded alone

Loading a file replaces that file's partition and nothing else: the new rows
are written with dynamic partition overwrite, which swaps partitions in only
when the job commits, so a failed load keeps the file's previous rows.  A
requested file that now has no rows at all is emptied explicitly afterwards.
Reruns therefore never duplicate rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.descriptions import described
from tripmart.operators.constraints import ConstraintViolation
from tripmart.schema import RAW_SCHEMA, TRUSTED_NAMES

log = logging.getLogger("tripmart")

REFINED_DESCRIPTIONS = {
    "volume_summary": "Question 1: raw, trusted and discarded counts and the discard rate.",
    "day_activity": "Question 2: trips started, ended and both on the reference day.",
    "longest_trips": "Question 3: the longest trip by distance and by duration.",
    "distance_stats": "Question 4: mean, deviation, extremes and quartiles of trip distance.",
    "daily_series": "Daily volume, distance and revenue, for validation and seasonality.",
}
LAYER_DESCRIPTIONS = {
    ("raw", "trips"): "Every delivered row, renamed and typed, with its file and load time.",
    ("trusted", "trips"): "Trips passing the eight plausibility rules, typed, with derived measures.",
    ("trusted", "discarded"): "Raw rows failing a plausibility rule, tagged with the first one.",
}


# Trusted columns that reports filter, group or order on; their statistics are refreshed after loads.
STATISTICS_COLUMNS = [
    "start_date", "end_date", "start_ts", "distance_miles", "distance_km", "duration_minutes",
    "pickup_location_id", "total_amount",
]


#: Miles from which trips are stored before the others of their file. About one in thirty is as long.
LONG_TRIP_MILES = 20


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def raw(self) -> str:
        return self.path("raw", "trips")

    @property
    def trusted(self) -> str:
        return self.path("trusted", "trips")

    @property
    def discarded(self) -> str:
        return self.path("trusted", "discarded")

    @property
    def file_numbers(self) -> str:
        return self.path("loads", "file_numbers")

    @property
    def ledger(self) -> str:
        return self.path("loads", "months")

    def refined(self, table: str) -> str:
        return self.path("refined", table)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def partition_dir(spark: SparkSession, table_path: str, column: str, value: str) -> str:
    """The folder Spark uses for ``column=value`` (with Spark's own escaping)."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{table_path}/{column}={utils.escapePathName(value)}"


def write_empty(spark: SparkSession, schema: T.StructType, path: str, partition_by=None) -> None:
    """Replace the table at ``path`` with an empty one of ``schema`` (Spark overwrite)."""
    writer = spark.createDataFrame([], schema).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    files: list[str] | None = None,
    column: str = "source_file",
    sort_within: list | None = None,
    whole_table: bool = False,
    required: Sequence[str] = (),
) -> list[str]:
    """Write ``df`` partitioned by ``column``, replacing exactly the partitions it holds.

    ``files`` names partitions that must be replaced even if ``df`` has no
    row for them; those are emptied after the write commits.  With
    ``whole_table`` the table is replaced entirely instead (a full rebuild).
    NULLs in ``required`` columns are counted as the rows are written, and raise
    an error afterwards, so that nothing is built on such a table.
    Returns the partition values that received rows.
    """
    spark = df.sparkSession
    seen = Observation(f"written-{uuid.uuid4().hex[:8]}")
    nulls = [F.count_if(F.col(name).isNull()).alias(f"null_{name}") for name in required]
    observed = df.observe(seen, F.collect_set(F.col(column)).alias("values"), *nulls)
    if sort_within:
        observed = observed.sortWithinPartitions(column, *sort_within)
    writer = observed.write.mode("overwrite").partitionBy(column)
    if not whole_table:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    written = list(seen.get.get("values") or [])
    missing = {name: seen.get[f"null_{name}"] for name in required if seen.get.get(f"null_{name}")}
    if missing:
        raise ConstraintViolation(f"NULL in required columns of {path}: " + ", ".join(f"{name}={n}" for name, n in missing.items()))
    for value in sorted(set(files or []) - set(written)):
        schema = T.StructType([f for f in df.schema.fields if f.name != column])
        write_empty(spark, schema, partition_dir(spark, path, column, value))
        log.info("emptied %s=%s in %s", column, value, path)
    return written


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored table, with ``schema`` when it is known."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_layer(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Scan a stored table by layer and name, e.g. ``("refined", "volume_summary")``."""
    return read_table(spark, Warehouse(root).path(layer, table))


def read_raw(spark: SparkSession, wh: Warehouse, files: list[str] | None = None) -> DataFrame:
    """Stored raw rows; ``files`` prunes the scan to those partitions."""
    df = read_table(spark, wh.raw, RAW_SCHEMA)
    return df.filter(F.col("source_file").isin(files)) if files is not None else df


def read_trusted(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh.trusted, trusted_schema(spark)).select(*TRUSTED_NAMES)


def trusted_schema(spark: SparkSession) -> T.StructType:
    from tripmart.operators.trusted import cast_trusted

    empty = spark.createDataFrame([], RAW_SCHEMA)
    return cast_trusted(empty.withColumn("trip_id", F.lit(None).cast("long"))).schema


def discarded_schema(spark: SparkSession) -> T.StructType:
    from tripmart.operators.cleaning import discarded_rows

    return discarded_rows(spark.createDataFrame([], RAW_SCHEMA)).schema


def read_discarded(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Stored quarantine rows, none if every row was trusted."""
    return read_table(spark, wh.discarded, discarded_schema(spark))


def create_layers(spark: SparkSession, wh: Warehouse, reset: bool = True) -> None:
    """Create the layer folders; with ``reset``, recreate raw and trusted empty."""
    targets = [
        (wh.raw, RAW_SCHEMA),
        (wh.trusted, trusted_schema(spark)),
        (wh.discarded, discarded_schema(spark)),
    ]
    for path, schema in targets:
        if reset or not exists(spark, path):
            write_empty(spark, schema, path, "source_file")


def write_refined(df: DataFrame, wh: Warehouse, name: str) -> int:
    """Rewrite one refined table whole and return its stored row count."""
    df.repartition(1).write.mode("overwrite").parquet(wh.refined(name))
    return df.sparkSession.read.parquet(wh.refined(name)).count()


def trusted_order() -> list:
    """How trips are ordered within a data file, so that reads of one start date or of the longest trips skip most pages."""
    return [F.col("distance_miles") < LONG_TRIP_MILES, F.col("start_date")]


def run_concurrently(tasks: list) -> list:
    """Run independent Spark actions from threads so their jobs share the cluster."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def optimize_layout(spark: SparkSession, wh: Warehouse, database: str = "tripmart") -> None:
    """Refresh what date and distance queries rely on after a load.

    Trusted is already written in the order of :func:`trusted_order`, so
    Parquet statistics let date and distance filters skip data; this registers
    the layers and refreshes the trusted table and column statistics used by
    the optimizer.
    """
    register_tables(spark, wh, database, refined=False)


def register_tables(
    spark: SparkSession,
    wh: Warehouse,
    database: str = "tripmart",
    analyze: tuple[str, ...] = ("trusted_trips", *REFINED_DESCRIPTIONS),
    layers: bool = True,
    refined: bool = True,
) -> None:
    """Register the stored tables in the session catalog, with descriptions of tables and columns.

    Tables are external (they point at the warehouse folders), so dropping a
    registration never touches data.  Tables named in ``analyze`` also get
    fresh table and column statistics for the optimizer.  ``layers`` and
    ``refined`` choose which tables to register; call it for a table only
    after that table's write has finished.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    entries = []
    if layers:
        schemas = {"raw_trips": ("raw", RAW_SCHEMA), "trusted_trips": ("trusted", trusted_schema(spark)), "trusted_discarded": ("raw", discarded_schema(spark))}
        entries += [
            (f"{layer}_{table}", wh.path(layer, table), text, *schemas[f"{layer}_{table}"]) for (layer, table), text in LAYER_DESCRIPTIONS.items()
        ]
    if refined:
        entries += [(name, wh.refined(name), text, name, None) for name, text in REFINED_DESCRIPTIONS.items()]
    statements = []
    for name, path, text, described_as, schema in entries:
        if not exists(spark, path):
            continue
        partitioned = schema is not None
        full = f"{database}.{name}"
        comment = text.replace("'", "''")
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        columns = described(described_as, schema or spark.read.parquet(path).schema)
        by_file = "PARTITIONED BY (source_file) " if partitioned else ""
        spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {by_file}LOCATION '{path}' COMMENT '{comment}'")
        if partitioned:
            spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        if name in analyze:
            cols = f"COLUMNS {', '.join(STATISTICS_COLUMNS)}" if partitioned else "ALL COLUMNS"
            statements.append(f"ANALYZE TABLE {full} COMPUTE STATISTICS FOR {cols}")
    run_concurrently([lambda s=statement: spark.sql(s) for statement in statements])
