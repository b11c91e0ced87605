"""Raw rows to trusted trips: the eight rules, typing and derived measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.functions import rules
from tripmart.functions.memo import per_jvm
from tripmart.functions.measures import (
    calendar_day,
    km_2dp,
    miles_2dp,
    minutes_2dp,
    money_2dp,
    whole_short,
)
from tripmart.schema import MONEY_COLUMNS
from tripmart.session import keep_generated_code_compiled
from tripmart.sources.trips import file_month_key

# trip_id = number of the delivered file * ROW_SPAN + the row's position in it.
ROW_SPAN = 10**12


def clean_trips(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Raw rows for which all eight rules hold (one filter over their conjunction)."""
    return raw.filter(clean_condition(cfg))


@per_jvm
def clean_condition(cfg: RuleConfig) -> Column:
    """The conjunction of the eight rules; a NULL outcome drops the row."""
    cond = None
    for r in rules.RULES:
        p = r.predicate(cfg)
        cond = p if cond is None else cond & p
    return cond


def with_trip_id(df: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """A key unique across independently loaded files: ``file number * 10^12 + source_row``.

    ``numbers`` has each file's (source_file, file_number). Without it a file's month is its
    number, which tells files of different months apart.
    """
    row = F.col("source_row")
    checked = F.when(
        row.isNull() | (row < 0) | (row >= ROW_SPAN),
        F.raise_error(F.lit("source_row missing or beyond 10^12 rows per file")).cast("long"),
    ).otherwise(row)
    if numbers is None:
        return df.withColumn("trip_id", file_month_key(F.col("source_file")) * ROW_SPAN + checked)
    unknown = F.raise_error(F.concat(F.lit("source file without number: "), "source_file")).cast("long")
    numbered = df.join(F.broadcast(numbers), "source_file", "left")  # a row per delivered file, which the driver lists too
    return numbered.withColumn("trip_id", F.coalesce("file_number", unknown) * ROW_SPAN + checked).drop("file_number")


def cast_trusted(df: DataFrame, with_ids: bool = True) -> DataFrame:
    """Typed trusted columns from cleaned raw rows.

    Miles, kilometres and minutes are rounded half away from zero from the
    unrounded values; codes and passenger counts become whole numbers; amounts
    become decimal(10,2), and one that does not fit fails the job.
    """
    return df.select(*trusted_columns(with_ids))


@per_jvm
def trusted_columns(with_ids: bool) -> list:
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    trip_id = F.col("trip_id") if with_ids else F.lit(None).cast("long")
    return [
        trip_id.alias("trip_id"),
        F.col("vendor_id").cast("short").alias("vendor_id"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        calendar_day(start).alias("start_date"),
        calendar_day(end).alias("end_date"),
        whole_short(F.col("passenger_count")).alias("passenger_count"),
        miles_2dp(F.col("trip_distance")).alias("distance_miles"),
        km_2dp(F.col("trip_distance")).alias("distance_km"),
        minutes_2dp(start, end).alias("duration_minutes"),
        whole_short(F.col("rate_code_id")).alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        F.col("pu_location_id").alias("pickup_location_id"),
        F.col("do_location_id").alias("dropoff_location_id"),
        whole_short(F.col("payment_type")).alias("payment_type"),
        *[money_2dp(F.col(m)).alias(m) for m in MONEY_COLUMNS],
        F.col("source_file"),
    ]


def to_trusted(
    raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES, with_ids: bool = True, numbers: DataFrame | None = None
) -> DataFrame:
    """Trusted trips from raw rows: rules, key, typing and derived measures.

    ``numbers`` are those of the files, see :func:`with_trip_id`.
    ``with_ids=False`` leaves ``trip_id`` NULL and skips the key, for reports
    that never look at it.
    """
    keep_generated_code_compiled(raw.sparkSession)
    kept = clean_trips(raw, cfg)
    if with_ids:
        kept = with_trip_id(kept, numbers)
    return cast_trusted(kept, with_ids)


def with_trip_dates(df: DataFrame, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Adds ``start_date`` and ``end_date``, the calendar days of the wall-clock times."""
    return df.withColumns({"start_date": calendar_day(F.col(start)), "end_date": calendar_day(F.col(end))})


def with_distance_km(df: DataFrame, miles: str = "trip_distance", factor=None) -> DataFrame:
    """Adds ``distance_km`` from the unrounded miles, rounded half up to 2 places."""
    km = km_2dp(F.col(miles)) if factor is None else km_2dp(F.col(miles), factor)
    return df.withColumn("distance_km", km)


def with_duration_minutes(
    df: DataFrame, start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime"
) -> DataFrame:
    """Adds ``duration_minutes``: elapsed wall-clock minutes rounded half up to 2 places."""
    return df.withColumn("duration_minutes", minutes_2dp(F.col(start), F.col(end)))


def derive_trip_measures(raw: DataFrame) -> DataFrame:
    """Days, kilometres and minutes for every raw row with both times and a distance."""
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    present = start.isNotNull() & end.isNotNull() & F.col("trip_distance").isNotNull()
    return raw.filter(present).select(
        "source_file",
        start.alias("start_ts"),
        end.alias("end_ts"),
        "trip_distance",
        calendar_day(start).alias("start_date"),
        calendar_day(end).alias("end_date"),
        miles_2dp(F.col("trip_distance")).alias("distance_miles"),
        km_2dp(F.col("trip_distance")).alias("distance_km"),
        minutes_2dp(start, end).alias("duration_minutes"),
    )
