"""Refined tables from stored partial results, so that a reload reads only the files that changed.

For each delivered file the warehouse keeps what its trips add to every report: a table of distances, sums by day, counts
and its longest trips. The reports are merged from these and are the same as if all trips were read again. A
file's partial results carry the names of the data files they came from. However those change, by a reload,
a full rebuild or late trips, the file's results are made anew at the next refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.functions.exact import WHOLE, cents
from tripmart.operators import reports
from tripmart.operators.percentiles import frequency_table, summarise_cumulative, with_cumulative_counts
from tripmart.operators.stats import summary_expressions
from tripmart.plans.warehouse import Warehouse, exists, read_raw, read_trusted, replace_partitions, run_concurrently, write_refined
from tripmart.streaming.reports import finish_daily, finish_day, finish_volume

FILE = ("source_file",)
VERSIONS = "version string, source_file string"


def _distances(trusted: DataFrame) -> DataFrame:
    extras, _, _ = summary_expressions((), True, True)
    return frequency_table(trusted, "distance_miles", FILE, extras)


def _days(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy(*FILE, "start_date").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(cents(F.col("distance_miles"))).cast(WHOLE).alias("_s_miles"),
        F.sum("distance_miles").alias("_miles"),
        F.sum(cents(F.col("duration_minutes"))).cast(WHOLE).alias("_s_minutes"),
        F.sum("total_amount").alias("_revenue"),
    )


def _counts(raw: DataFrame, trusted: DataFrame, cfg: RuleConfig) -> DataFrame:
    """Rows of both layers, and trips on the reference day, in one aggregate over both."""
    started, ended = (F.col(name) == F.lit(cfg.reference_day) for name in ("start_date", "end_date"))
    flags = {"_trusted": F.lit(True), "started": started, "ended": ended, "started_and_ended": started & ended}
    both = raw.select(*FILE, F.lit(1).alias("_raw"), *[F.lit(0).alias(name) for name in flags]).unionByName(
        trusted.select(*FILE, F.lit(0).alias("_raw"), *[flag.cast("int").alias(name) for name, flag in flags.items()])
    )
    return both.groupBy(*FILE).agg(*[F.sum(name).alias(name) for name in ("_raw", *flags)])


def _parts(raw: DataFrame, trusted: DataFrame, cfg: RuleConfig) -> dict[str, DataFrame]:
    """Everything that is stored for each file."""
    return {"distances": _distances(trusted), "days": _days(trusted), "longest": reports.longest_trips(trusted, FILE), "counts": _counts(raw, trusted, cfg)}


def _versions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """A hash of the names of the data files that hold each delivered file; no column is read for it."""
    names = [df.select("source_file", F.col("_metadata.file_name").alias("name")) for df in (read_raw(spark, wh), spark.read.schema(read_trusted(spark, wh).schema).parquet(wh.trusted))]
    found = names[0].unionByName(names[1]).distinct().groupBy("source_file")
    return found.agg(F.sha2(F.array_join(F.array_sort(F.collect_list("name")), "/"), 256).alias("version"))


def _path(wh: Warehouse, part: str) -> str:
    return wh.path("partial", part)


def changed_files(spark: SparkSession, wh: Warehouse) -> dict[str, str]:
    """Delivered files whose partial results are missing or outdated, with their versions now."""
    now = {r["source_file"]: r["version"] for r in _versions(spark, wh).collect()}  # a row per delivered file
    path = _path(wh, "versions")
    before = {r["source_file"]: r["version"] for r in spark.read.schema(VERSIONS).parquet(path).collect()} if exists(spark, path) else {}
    gone = {name: "" for name, version in before.items() if version and name not in now}
    return {name: version for name, version in now.items() if before.get(name) != version} | gone


def refresh_partials(spark: SparkSession, wh: Warehouse, cfg: RuleConfig = DEFAULT_RULES) -> list[str]:
    """Make the partial results of changed files anew; returns these files. Only their rows are read."""
    changed = changed_files(spark, wh)
    files, first = sorted(changed), not exists(spark, _path(wh, "versions"))
    if not files and not first:
        return []
    parts = _parts(read_raw(spark, wh, files), read_trusted(spark, wh).where(F.col("source_file").isin(files)), cfg)

    def write(df: DataFrame, part: str) -> None:
        replace_partitions(df.repartition("source_file"), _path(wh, part), files, whole_table=first)

    run_concurrently([lambda part=part, df=df: write(df, part) for part, df in parts.items()])
    # Last, so that a refresh that fails is made again.
    write(spark.createDataFrame([(changed[name], name) for name in files], VERSIONS), "versions")
    return files


def merged_reports(spark: SparkSession, wh: Warehouse, cfg: RuleConfig = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The five refined tables, merged from the partial results of all files."""
    schemas = {part: df.schema for part, df in _parts(read_raw(spark, wh), read_trusted(spark, wh), cfg).items()}
    read = {part: spark.read.schema(schema).parquet(_path(wh, part)) for part, schema in schemas.items()}
    _, totals, columns = summary_expressions((), True, True)
    distances = read["distances"].groupBy("distance_miles").agg(
        *[F.sum(name).alias(name) for name in ("_n", "_ky", "_kyy")], F.min("_kmin").alias("_kmin"), F.max("_kmax").alias("_kmax")
    )
    stats = summarise_cumulative(with_cumulative_counts(distances, "distance_miles"), (), totals).select(*columns)
    sums = [name for name in read["days"].columns if name.startswith("_")]
    counts = read["counts"].agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in read["counts"].columns if name != "source_file"])
    return {
        "volume_summary": finish_volume(counts),
        "day_activity": finish_day(cfg.reference_day)(counts),
        "longest_trips": reports.longest_trips(read["longest"]),
        "distance_stats": stats.withColumn("computed_at", F.current_timestamp()),
        "daily_series": finish_daily(read["days"].groupBy("start_date").agg(*[F.sum(name).alias(name) for name in sums])),
    }


def refresh_refined(spark: SparkSession, wh: Warehouse, cfg: RuleConfig = DEFAULT_RULES) -> list[str]:
    """Bring the refined tables up to date with the layers; returns the files that were read for it."""
    files = refresh_partials(spark, wh, cfg)
    run_concurrently([lambda name=name, df=df: write_refined(df, wh, name) for name, df in merged_reports(spark, wh, cfg).items()])
    return files
