"""Jobs that store layers, each a function of (spark, data_dir).

Each call builds its layers in a new folder under the session's shared
checkpoint folder (see :mod:`tripmart.plans.workspace`) and returns what it
reads back from storage.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import cleaning, constraints, profiling, reports
from tripmart.operators.trusted import to_trusted
from tripmart.sources.conform import to_raw
from tripmart.operators.stats import distance_summary
from tripmart.plans import loads
from tripmart.plans.monthly import load_months
from tripmart.plans.revisions import CORRECTED, record_deliveries
from tripmart.plans.revisions import answer_revisions as revisions
from tripmart.streaming.late import late_batch_writer
from tripmart.plans.dictionary import data_dictionary
from tripmart.plans.file_numbers import file_numbers
from tripmart.plans.inputs import LANDING_TABLE, LATE_TABLE, REDELIVERY_TABLE, TRIP_TABLE, source_rows, table_path, trusted_trips
from tripmart.plans.warehouse import (
    Warehouse,
    create_layers,
    read_discarded,
    read_raw,
    read_table,
    read_trusted,
    register_tables,
    replace_partitions,
    write_refined,
    trusted_order,
)
from tripmart.plans.workspace import fresh_root
from tripmart.schema import RAW_NAMES, TRUSTED_NAMES
from tripmart.sources.trips import read_trip_table, read_with_positions


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(fresh_root(spark, purpose))


def delivered(spark: SparkSession, data_dir: str, table: str = TRIP_TABLE) -> DataFrame:
    """A delivered trip table with each row's position in its file."""
    return read_trip_table(spark, table_path(data_dir, table), positions=True)


def built_layers(spark: SparkSession, data_dir: str, purpose: str, trusted: bool = True) -> Warehouse:
    """A new warehouse with raw (and trusted) loaded from the delivered trip table."""
    wh = new_warehouse(spark, purpose)
    counts = loads.load_raw(spark, delivered(spark, data_dir), wh, whole_table=True)
    if trusted:
        files = [r[0] for r in counts.select("source_file").collect()]
        loads.load_trusted(spark, wh, files, whole_table=True)
    return wh


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered trip table into raw; rows per file."""
    wh = new_warehouse(spark, "load-raw")
    create_layers(spark, wh, reset=True)
    return loads.load_raw(spark, delivered(spark, data_dir), wh)


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw layer."""
    wh = built_layers(spark, data_dir, "raw", trusted=False)
    return read_raw(spark, wh).select(*RAW_NAMES)


def load_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw, then rebuild trusted per file from it; trusted trips per file."""
    wh = built_layers(spark, data_dir, "load-trusted", trusted=False)
    return loads.load_trusted(spark, wh)


def stored_trusted(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A new warehouse whose trusted table is built straight from the delivered rows.

    Raw rows are conformed on the fly, so jobs that only need trusted skip
    storing raw and the quarantine.
    """
    wh = new_warehouse(spark, purpose)
    rows = delivered(spark, data_dir)
    numbers = file_numbers(spark, wh.file_numbers, [r[0] for r in rows.select("source_file").distinct().collect()])
    trusted = to_trusted(to_raw(rows), with_ids=True, numbers=numbers)
    replace_partitions(trusted, wh.trusted, sort_within=trusted_order(), whole_table=True)
    return wh


def trusted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trusted layer."""
    return read_trusted(spark, stored_trusted(spark, data_dir, "trusted"))


def discarded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quarantine beside trusted."""
    wh = new_warehouse(spark, "discarded")
    quarantine = cleaning.discarded_rows(to_raw(delivered(spark, data_dir)))
    replace_partitions(quarantine, wh.discarded, whole_table=True)
    return read_discarded(spark, wh).select(
        "first_rule", *[c for c in RAW_NAMES if c not in ("source_file", "ingested_at")], "source_file"
    )


def stored_refined(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    wh = new_warehouse(spark, name.replace("_", "-"))
    write_refined(df, wh, name)
    return read_table(spark, wh.refined(name))


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1's stored answer: counts and percent discarded."""
    from tripmart.plans.inputs import raw_rows as lazy_raw

    return stored_refined(spark, "volume_summary", reports.volume_summary_from_raw(lazy_raw(spark, data_dir)))


def day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2's stored answer for the reference day."""
    return stored_refined(spark, "day_activity", reports.day_activity(trusted_trips(spark, data_dir)))


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3's stored answer: the longest trip by distance and by duration."""
    return stored_refined(spark, "longest_trips", reports.longest_trips(trusted_trips(spark, data_dir, with_ids=True)))


def distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4's stored answer."""
    stats = distance_summary(trusted_trips(spark, data_dir)).withColumn("computed_at", F.current_timestamp())
    return stored_refined(spark, "distance_stats", stats)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily series (its date is checked unique before publishing)."""
    series = reports.daily_series(trusted_trips(spark, data_dir))
    wh = new_warehouse(spark, "daily-series")
    write_refined(series, wh, "daily_series")
    stored = read_table(spark, wh.refined("daily_series"))
    constraints.enforce(constraints.unique_violations(stored, "date"))
    return stored


def materialize_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw and trusted, then rewrite the five refined tables; rows per table."""
    wh = built_layers(spark, data_dir, "refined")
    out = loads.materialize_refined(spark, wh)
    register_tables(spark, wh, analyze=())
    return out


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run from the delivered files to refined tables; the per-file audit."""
    return loads.full_rebuild(spark, delivered(spark, data_dir), new_warehouse(spark, "rebuild"))


def landing_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year loaded month by month from the landing objects; what became of each month."""
    wh = new_warehouse(spark, "landing-rebuild")
    outcome = load_months(spark, source_rows(spark, data_dir, LANDING_TABLE), wh.path("landing", "staged"), wh)
    return outcome.select("source_file", "loaded", "raw_rows", "trusted_rows")


def answer_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries of the year loaded in order, and the answers as they stood after each."""
    wh = new_warehouse(spark, "revisions")
    first, corrected = delivered(spark, data_dir), delivered(spark, data_dir, REDELIVERY_TABLE)
    loads.full_rebuild(spark, first, wh, register=False)
    record_deliveries(spark, wh, "first", first)
    late = read_with_positions(spark, table_path(data_dir, LATE_TABLE))
    late_batch_writer(wh, "late")(late, 0)
    record_deliveries(spark, wh, "late", late)
    loads.reload_files(spark, corrected, wh, register=False)
    record_deliveries(spark, wh, CORRECTED, corrected)
    return revisions(spark, wh)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary of a fully loaded warehouse, from tables registered under a name of their own."""
    database = f"tripmart_{uuid.uuid4().hex[:12]}"
    loads.full_rebuild(spark, delivered(spark, data_dir), new_warehouse(spark, "catalog"), database=database)
    return data_dictionary(spark, database)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint counts on stored trusted and daily series; fails on any violation."""
    return loads.check_layers(spark, stored_trusted(spark, data_dir, "constraints"))


def trusted_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per trusted column, after storing trusted sorted and analysing it."""
    wh = stored_trusted(spark, data_dir, "column-stats")
    register_tables(spark, wh)
    return profiling.column_stats(read_trusted(spark, wh), [c for c in TRUSTED_NAMES if c != "trip_id"])


def reload_redelivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load, then replace every re-delivered file; final counts for every file."""
    wh = new_warehouse(spark, "reload")
    loads.full_rebuild(spark, delivered(spark, data_dir), wh, register=False)
    redelivered = delivered(spark, data_dir, REDELIVERY_TABLE)
    files = loads.reload_files(spark, redelivered, wh, register=False)
    raw = read_raw(spark, wh).groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    trusted = read_trusted(spark, wh).groupBy("source_file").agg(F.count(F.lit(1)).alias("trusted_rows"))
    out = raw.join(trusted, "source_file", "left").select(
        "source_file",
        F.col("source_file").isin(files).alias("reloaded"),
        F.col("raw_rows").cast("long"),
        F.coalesce(F.col("trusted_rows"), F.lit(0)).cast("long").alias("trusted_rows"),
    )
    return spark.createDataFrame(out.collect(), out.schema)


def answer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers to the four questions, as (answer_set, field, value) text rows."""
    wh = new_warehouse(spark, "answers")
    loads.full_rebuild(spark, delivered(spark, data_dir), wh, register=False)
    parts = []
    for name, df in loads.answers(spark, wh).items():
        fields = df.columns
        parts.append(
            df.select(
                F.inline(
                    F.array(*[
                        F.struct(F.lit(name).alias("answer_set"), F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                        for c in fields
                    ])
                )
            )
        )
    return reduce(DataFrame.unionByName, parts)


def print_answers(spark: SparkSession, data_dir: str) -> None:
    """Print the answers to the four questions."""
    for r in answer_sets(spark, data_dir).collect():
        print(f"{r['answer_set']:>22}  {r['field']:<20} {r['value']}")
