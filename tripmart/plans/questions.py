"""Reports over the delivered trip table, each a function of (spark, data_dir).

``data_dir`` is the folder holding the delivered tables as
``<name>.parquet``.  Nothing here writes; the jobs that store layers live in
:mod:`tripmart.plans.loads`.
"""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES
from tripmart.operators import cleaning, forecast, model, outliers, profiling, reports
from tripmart.operators.percentiles import approx_percentiles, exact_percentiles, prob_label
from tripmart.operators.sensitivity import answer_sensitivity as sensitivity
from tripmart.operators.stats import distance_summary
from tripmart.operators.trusted import derive_trip_measures as derive_measures
from tripmart.plans.inputs import (
    LATE_TABLE,
    REDELIVERY_TABLE,
    TRIP_TABLE,
    ZONE_TABLE,
    raw_rows,
    source_rows,
    table_path,
    trusted_trips,
)
from tripmart.sources.trips import scan_monthly


def answer_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four answers with each plausibility rule left out in turn, to see which answer hangs on which rule."""
    return sensitivity(raw_rows(spark, data_dir))


def total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: how many trusted trips there are."""
    return reports.total_trips(trusted_trips(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and trusted rows per delivered file, with a total row and percent discarded."""
    return reports.load_audit_from_counts(reports.counts_by_file(raw_rows(spark, data_dir)))


def trips_touching_day(spark: SparkSession, data_dir: str, day: date = DEFAULT_RULES.reference_day) -> DataFrame:
    """Trusted trips that start or end on ``day``."""
    return reports.trips_touching_day(trusted_trips(spark, data_dir, with_ids=True), day)


def distance_quartiles(
    spark: SparkSession, data_dir: str, probs: Sequence[float] = DEFAULT_RULES.quartile_probs
) -> DataFrame:
    """Exact interpolated percentiles of trusted miles, one row per probability."""
    wide = exact_percentiles(trusted_trips(spark, data_dir), "distance_miles", probs)
    rows = [
        F.struct(F.lit(float(p)).alias("prob"), F.col(prob_label(p)).cast("decimal(14,4)").alias("miles"))
        for p in probs
    ]
    return wide.select(F.inline(F.array(*rows)))


def odometer_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips far longer than the others between the same two zones, as a faulty meter reports them."""
    return outliers.odometer_suspects(trusted_trips(spark, data_dir))


def distance_km_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of trusted kilometres."""
    probs = (0.25, 0.5, 0.75)
    wide = exact_percentiles(trusted_trips(spark, data_dir), "distance_km", probs)
    return wide.select(
        *[
            F.col(prob_label(p)).cast("decimal(14,4)").alias(name)
            for p, name in zip(probs, ("q1_km", "median_km", "q3_km"))
        ]
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start date: trips, mean and total miles, mean minutes and revenue."""
    return reports.daily_series(trusted_trips(spark, data_dir))


def daily_series_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series in ascending date order."""
    return daily_series(spark, data_dir).orderBy("date")


def rule_split(rule_name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return cleaning.rule_split(raw_rows(spark, data_dir), rule_name)

    run.__name__ = f"rule_{rule_name}"
    run.__doc__ = f"Rows per source file kept and dropped by the {rule_name} rule alone."
    return run


rule_timestamps_present = rule_split("timestamps_present")
rule_end_after_start = rule_split("end_after_start")
rule_start_in_period = rule_split("start_in_period")
rule_positive_distance = rule_split("positive_distance")
rule_max_distance = rule_split("max_distance")
rule_duration_between = rule_split("duration_between")
rule_nonnegative_total = rule_split("nonnegative_total")
rule_max_speed = rule_split("max_speed")


def discards_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discarded rows per source file and first failing rule."""
    return cleaning.discards_by_rule(raw_rows(spark, data_dir))


def discarded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing a rule, tagged with the first rule they fail."""
    return cleaning.discarded_rows(raw_rows(spark, data_dir))


def longest_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: the trip with the greatest distance and the day it started."""
    return reports.longest_by_distance(trusted_trips(spark, data_dir, with_ids=True))


def longest_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest trip by duration and the day it started."""
    return reports.longest_by_duration(trusted_trips(spark, data_dir, with_ids=True))


def top10_longest_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest trusted trips by distance, ranked."""
    return reports.top_longest_by_distance(trusted_trips(spark, data_dir, with_ids=True), 10)


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each start day, the trip with the greatest distance."""
    return reports.longest_trip_per_day(trusted_trips(spark, data_dir, with_ids=True))


def speed_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty fastest rows that pass rules 1-7."""
    return cleaning.speed_rule_candidates(raw_rows(spark, data_dir))


def day_activity_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started, ended and both, for every day some trusted trip touches."""
    return reports.day_activity_all_days(trusted_trips(spark, data_dir))


def monthly_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4 per delivered file."""
    return distance_summary(trusted_trips(spark, data_dir), groups=["source_file"], with_km=False)


def zone_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distance quartiles per pickup zone (a heavily skewed key)."""
    s = distance_summary(trusted_trips(spark, data_dir), groups=["pickup_location_id"], with_km=False)
    return s.select("pickup_location_id", "trips", "mean_miles", "q1_miles", "median_miles", "q3_miles")


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean miles, mean speed and revenue per weekday and start hour."""
    return reports.hourly_profile(trusted_trips(spark, data_dir))


def zone_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips, mean miles and minutes, and revenue per pickup and drop-off zone pair."""
    return reports.zone_pair_volume(trusted_trips(spark, data_dir))


def zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups, drop-offs and revenue by named zone, with totals per borough and for the city."""
    return reports.zone_report(trusted_trips(spark, data_dir), source_rows(spark, data_dir, ZONE_TABLE))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each payment type among each delivered file's trusted trips."""
    return reports.payment_mix(trusted_trips(spark, data_dir))


def airport_flat_fare_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-rate trips that charge another fare than the flat one, late trips included."""
    late = trusted_trips(spark, data_dir, LATE_TABLE)
    return reports.airport_flat_fare_check(trusted_trips(spark, data_dir).unionByName(late))


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a share of fares per payment type and month."""
    return reports.tip_rate_by_payment(trusted_trips(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: totals charged against their itemised amounts."""
    return reports.revenue_reconciliation(trusted_trips(spark, data_dir))


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose figures change once the re-delivered files replace their first versions."""
    first = trusted_trips(spark, data_dir)
    replaced = source_rows(spark, data_dir, REDELIVERY_TABLE).select("source_file").distinct()
    corrected = first.join(replaced, "source_file", "left_anti").unionByName(trusted_trips(spark, data_dir, REDELIVERY_TABLE))
    return reports.restated_days(reports.daily_series(first), reports.daily_series(corrected))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """December's daily pickups per zone, forecast from the year so far, beside what happened."""
    return forecast.zone_demand_forecast(trusted_trips(spark, data_dir))


def days_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the period on which no trusted trip started."""
    return reports.days_without_trips(spark, trusted_trips(spark, data_dir))


def _approx(groups: list[str], probs=(0.25, 0.5, 0.75), names=("q1_miles", "median_miles", "q3_miles")):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        trusted = trusted_trips(spark, data_dir)
        if groups == ["date"]:
            trusted = trusted.withColumnRenamed("start_date", "date")
        q = approx_percentiles(trusted, "distance_miles", probs, groups)
        return q.select(
            *groups,
            F.col("trips").cast("long"),
            *[F.col(prob_label(p)).cast("decimal(10,2)").alias(n) for p, n in zip(probs, names)],
        )

    return run


approx_distance_quartiles = _approx([])
approx_distance_quartiles.__doc__ = "Approximate quartiles of trusted miles (rank error well under 1%)."
approx_monthly_quartiles = _approx(["source_file"])
approx_monthly_quartiles.__doc__ = "Approximate quartiles of trusted miles per delivered file."
approx_daily_median_distance = _approx(["date"], probs=(0.5,), names=("median_miles",))
approx_daily_median_distance.__doc__ = "Approximate median trusted miles per start day."


def fare_plausibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of total charged on distance and duration."""
    from tripmart.deploy import ship_package

    ship_package(spark)
    return model.fare_plausibility_model(trusted_trips(spark, data_dir))


def derive_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, kilometres and minutes for every raw row with both times and a distance."""
    return derive_measures(raw_rows(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per delivered file and raw column."""
    return profiling.raw_null_profile(raw_rows(spark, data_dir))


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows that occur more than once, with their number of copies."""
    return profiling.repeated_raw_rows(source_rows(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose start month differs from their file's month."""
    return profiling.misfiled_trips(source_rows(spark, data_dir))


def scan_months(spark: SparkSession, data_dir: str, year: int = 2022, months=range(1, 13)) -> DataFrame:
    """Rows of the requested monthly files, unchanged."""
    return scan_monthly(spark, table_path(data_dir, TRIP_TABLE), year, months)


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each re-delivered file: raw and trusted counts before and after the correction."""
    before = reports.counts_by_file(raw_rows(spark, data_dir, TRIP_TABLE))
    after = reports.counts_by_file(raw_rows(spark, data_dir, REDELIVERY_TABLE))
    b = before.select(
        "source_file", F.col("raw_rows").alias("raw_before"), F.col("trusted_rows").alias("trusted_before")
    )
    a = after.select("source_file", F.col("raw_rows").alias("raw_after"), F.col("trusted_rows").alias("trusted_after"))
    joined = a.join(b, "source_file", "left")
    return joined.select(
        "source_file",
        F.coalesce("raw_before", F.lit(0)).cast("long").alias("raw_before"),
        F.coalesce("trusted_before", F.lit(0)).cast("long").alias("trusted_before"),
        F.col("raw_after").cast("long"),
        F.col("trusted_after").cast("long"),
    )


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: raw rows, trusted trips, and how many of each are extra copies.

    An extra copy is each occurrence of an identical row beyond its first.
    Repeated rows come from the two-phase hash detection, so full rows are
    never shuffled; the plausibility rules run once per repeated row and are
    weighted by its copies.
    """
    from tripmart.functions import rules
    from tripmart.functions.exact import WHOLE, round_ratio
    from tripmart.sources.conform import coerce_raw_types, rename_columns

    counts = reports.counts_by_file(raw_rows(spark, data_dir))
    repeated = profiling.repeated_raw_rows(source_rows(spark, data_dir))
    judged = coerce_raw_types(rename_columns(repeated), keep=("source_file", "copies")).select(
        "source_file", (F.col("copies") - 1).alias("_extra"), rules.all_rules().alias("_trusted")
    )
    extra = judged.groupBy("source_file").agg(
        F.sum("_extra").alias("extra_raw_copies"),
        F.sum(F.when(F.col("_trusted"), F.col("_extra")).otherwise(0)).alias("extra_trusted_copies"),
    )
    joined = counts.join(extra, "source_file", "left")
    extra_trusted = F.coalesce(F.col("extra_trusted_copies"), F.lit(0)).cast("long")
    return joined.select(
        "source_file",
        F.col("raw_rows").cast("long"),
        F.col("trusted_rows").cast("long"),
        F.coalesce(F.col("extra_raw_copies"), F.lit(0)).cast("long").alias("extra_raw_copies"),
        extra_trusted.alias("extra_trusted_copies"),
        F.coalesce(
            round_ratio(extra_trusted.cast(WHOLE) * 100, F.col("trusted_rows"), 2, 5), F.lit(0).cast("decimal(5,2)")
        ).alias("extra_trusted_pct"),
    )
