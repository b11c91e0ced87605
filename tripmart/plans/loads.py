"""Loading jobs: raw and trusted per file, refined tables, full rebuild and reloads.

Each job is a few ordinary Spark actions.  Per-file loads are narrow (scan,
project, filter, partitioned write); only the constraint check and the
refined reports shuffle, and those reduce the data first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.descriptions import REQUIRED
from tripmart.operators import cleaning, constraints, reports
from tripmart.operators.stats import distance_summary
from tripmart.operators.trusted import to_trusted
from tripmart.plans.warehouse import (
    Warehouse,
    read_raw,
    read_discarded,
    read_table,
    read_trusted,
    register_tables,
    replace_partitions,
    run_concurrently,
    write_refined,
    trusted_order,
)
from tripmart.plans.file_numbers import file_numbers
from tripmart.plans.partials import refresh_refined
from tripmart.plans.workspace import fresh_root
from tripmart.sources.conform import to_raw

log = logging.getLogger("tripmart")


def counts_per_file(df: DataFrame, files: list[str] | None = None, name: str = "rows") -> DataFrame:
    """Rows per source file of a stored table, pruned to ``files``; 0 for a file with none."""
    spark = df.sparkSession
    counted = df.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
    if files is None:
        return counted
    wanted = spark.createDataFrame([(f,) for f in files], "source_file string")
    return wanted.join(F.broadcast(counted.filter(F.col("source_file").isin(files))), "source_file", "left").select(
        "source_file", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    )


def load_raw(
    spark: SparkSession,
    source: DataFrame,
    wh: Warehouse,
    files: list[str] | None = None,
    whole_table: bool = False,
) -> DataFrame:
    """Replace the raw rows of every delivered file in ``source``; rows per file.

    ``source`` has the source columns, ``source_file`` and ``source_row``.
    No row is rejected, but one without its file's name stops the load before anything
    is built on it.  ``whole_table`` replaces the entire raw layer.
    """
    written = replace_partitions(to_raw(source), wh.raw, files, whole_table=whole_table, required=REQUIRED["raw"])
    loaded = sorted(set(written) | set(files or []))
    return counts_per_file(read_raw(spark, wh, loaded), loaded)


def load_trusted(
    spark: SparkSession,
    wh: Warehouse,
    files: list[str] | None = None,
    cfg: RuleConfig = DEFAULT_RULES,
    whole_table: bool = False,
    numbers_path: str | None = None,
) -> DataFrame:
    """Rebuild the trusted rows (and the quarantine) of ``files`` from raw; trips per file.

    Only the raw partitions of ``files`` are read.  A file with no valid trip
    ends with no trusted rows.  The discard reasons of the load are logged.
    Trip keys come from the files' numbers, stored in this warehouse or at ``numbers_path``.
    """
    if files is None:
        files = [r[0] for r in read_raw(spark, wh).select("source_file").distinct().collect()]
    raw = read_raw(spark, wh, files)
    numbers = file_numbers(spark, numbers_path or wh.file_numbers, files)
    trusted = to_trusted(raw, cfg, with_ids=True, numbers=numbers)
    run_concurrently([
        lambda: replace_partitions(trusted, wh.trusted, files, sort_within=trusted_order(), whole_table=whole_table),
        lambda: replace_partitions(cleaning.discarded_rows(raw, cfg), wh.discarded, files, whole_table=whole_table),
    ])
    reasons = cleaning.discards_by_rule(read_discarded(spark, wh).filter(F.col("source_file").isin(files)))
    for r in reasons.orderBy("source_file", "first_rule").collect():
        log.info("discarded %s rows of %s by rule %s", r["discarded"], r["source_file"], r["first_rule"])
    return counts_per_file(read_trusted(spark, wh).filter(F.col("source_file").isin(files)), files)


def refined_tables(spark: SparkSession, wh: Warehouse, cfg: RuleConfig = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The five refined reports computed from the stored layers."""
    raw = read_raw(spark, wh)
    trusted = read_trusted(spark, wh)
    return {
        "volume_summary": reports.volume_summary(raw, trusted),
        "day_activity": reports.day_activity(trusted, cfg.reference_day),
        "longest_trips": reports.longest_trips(trusted),
        "distance_stats": distance_summary(trusted).withColumn("computed_at", F.current_timestamp()),
        "daily_series": reports.daily_series(trusted),
    }


def check_layers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Constraint counts for trusted and the daily series; raises on any violation."""
    trusted = read_trusted(spark, wh)
    report = constraints.check_constraints(trusted, reports.daily_series(trusted))
    return constraints.enforce(report)


def materialize_refined(spark: SparkSession, wh: Warehouse, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Rewrite the five refined tables whole; one row per table with its stored rows."""
    tables = refined_tables(spark, wh, cfg)
    written = run_concurrently([(lambda n=n, df=df: write_refined(df, wh, n)) for n, df in tables.items()])
    counts = list(zip(tables, written))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def full_rebuild(
    spark: SparkSession,
    source: DataFrame,
    wh: Warehouse,
    cfg: RuleConfig = DEFAULT_RULES,
    register: bool = True,
    database: str = "tripmart",
) -> DataFrame:
    """Files to raw, trusted and refined, from scratch; the per-file load audit.

    Resets raw and trusted, loads every file, validates the layers (failing
    before anything is published), rewrites the refined tables, and registers
    the tables with descriptions and fresh column statistics.
    """
    # Per-file counts have one row per delivered file: fetched once and reused.
    raw_counts = load_raw(spark, source, wh, whole_table=True).collect()
    files = [r["source_file"] for r in raw_counts]
    trusted_counts = {r["source_file"]: r["rows"] for r in load_trusted(spark, wh, files, cfg, whole_table=True).collect()}
    check_layers(spark, wh)
    run_concurrently(
        [lambda: materialize_refined(spark, wh, cfg)]
        + ([lambda: register_tables(spark, wh, database, refined=False)] if register else [])
    )
    if register:
        register_tables(spark, wh, database, layers=False)
    counts = spark.createDataFrame(
        [(r["source_file"], r["rows"], trusted_counts.get(r["source_file"], 0)) for r in raw_counts],
        "source_file string, raw_rows bigint, trusted_rows bigint",
    )
    rows = reports.load_audit_from_counts(counts, with_total=False).collect()
    raw_total = sum(r["raw_rows"] for r in rows)
    trusted_total = sum(r["trusted_rows"] for r in rows)
    log.info("loaded %s raw rows, %s trusted, %s discarded", raw_total, trusted_total, raw_total - trusted_total)
    return spark.createDataFrame(rows, "source_file string, raw_rows bigint, trusted_rows bigint, "
                                 "discarded_rows bigint, discarded_pct decimal(5,2)")


def reload_files(
    spark: SparkSession,
    source: DataFrame,
    wh: Warehouse,
    cfg: RuleConfig = DEFAULT_RULES,
    register: bool = True,
) -> list[str]:
    """Replace raw and trusted rows of every file delivered in ``source``; refresh refined.

    The new rows are loaded and checked in a folder of their own first.  A row that
    can't be loaded or a violated constraint therefore leaves every layer as it was.
    Each file has its own range of trip keys, so the trips of other files need no
    check, and the refined tables take their part of the reports from storage (see
    :mod:`tripmart.plans.partials`).  Files absent from ``source`` keep their rows.  Returns the reloaded files.
    """
    files = sorted(r[0] for r in source.select("source_file").distinct().collect())
    incoming = Warehouse(fresh_root(spark, "incoming"))
    load_raw(spark, source, incoming, files, whole_table=True)
    load_trusted(spark, incoming, files, cfg, whole_table=True, numbers_path=wh.file_numbers)
    check_layers(spark, incoming)
    run_concurrently([
        lambda: replace_partitions(read_raw(spark, incoming), wh.raw, files),
        lambda: replace_partitions(read_trusted(spark, incoming), wh.trusted, files, sort_within=trusted_order()),
        lambda: replace_partitions(read_discarded(spark, incoming), wh.discarded, files),
    ])
    refresh_refined(spark, wh, cfg)
    if register:
        register_tables(spark, wh)
    return files


def answers(spark: SparkSession, wh: Warehouse, cfg: RuleConfig = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The published answers from the stored layers, one result set per question."""
    trusted = read_trusted(spark, wh)
    stats = read_table(spark, wh.refined("distance_stats"))
    return {
        "total_trips": reports.total_trips(trusted),
        "volume_summary": read_table(spark, wh.refined("volume_summary")),
        "day_activity": reports.day_activity(trusted, cfg.reference_day).drop("computed_at"),
        "longest_by_distance": reports.longest_by_distance(trusted).drop("trip_id"),
        "longest_by_duration": reports.longest_by_duration(trusted).drop("trip_id", "distance_km", "total_amount"),
        "distance_stats": stats.select(
            "trips", "mean_miles", "stddev_miles", "min_miles", "q1_miles", "median_miles", "q3_miles", "max_miles"
        ),
    }


def staged_months(spark: SparkSession, staging_folder: str, year: int, months) -> list[int]:
    """The requested months whose monthly file is present in ``staging_folder``."""
    from tripmart.sources.trips import monthly_file_name

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for m in months:
        path = jvm.org.apache.hadoop.fs.Path(f"{staging_folder.rstrip('/')}/{monthly_file_name(year, m)}")
        if path.getFileSystem(conf).exists(path):
            present.append(int(m))
    return present


def load_from_landing(
    spark: SparkSession,
    objects: DataFrame,
    staged: DataFrame,
    staging_folder: str,
    wh: Warehouse,
    year: int = 2022,
    months=range(1, 13),
    cfg: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Stage landing objects, then rebuild every layer from the staged monthly files.

    Objects are staged once (see :func:`tripmart.plans.landing.stage`); each
    monthly file present in the staging folder is then read and conformed on
    its own and the layers are rebuilt.  Returns the per-file load audit.
    """
    from tripmart.plans.landing import stage
    from tripmart.sources.trips import scan_monthly_files

    stage(spark, objects, staged, staging_folder)
    present = staged_months(spark, staging_folder, year, months)
    if not present:
        raise FileNotFoundError(f"no monthly file of {year} is staged in {staging_folder}")
    return full_rebuild(spark, scan_monthly_files(spark, staging_folder, year, present), wh, cfg)


def reload_month(
    spark: SparkSession,
    staging_folder: str,
    wh: Warehouse,
    year: int,
    month: int,
    cfg: RuleConfig = DEFAULT_RULES,
) -> list[str]:
    """Reprocess one staged month: replace its raw and trusted rows, refresh refined."""
    from tripmart.sources.trips import scan_monthly_files

    return reload_files(spark, scan_monthly_files(spark, staging_folder, year, [month]), wh, cfg)
