"""The warehouse's standing reports over raw rows and trusted trips.

Counts come from single aggregations (partial on every executor); top-k
reports use Spark's per-partition top-k (``TakeOrderedAndProject``) instead of
a global sort; per-day winners use a min over an ordered struct, which is
also combined map-side, so a busy day never lands whole on one task.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.functions import rules
from tripmart.functions.exact import WHOLE, cents, round_ratio
from tripmart.schema import MONEY_COLUMNS, TRIP_SUMMARY_NAMES

# Trips between the airport and Manhattan have a rate code of their own and one fixed fare.
AIRPORT_RATE_CODE = 2
AIRPORT_FLAT_FARE = Decimal("52.00")


def total_trips(trusted: DataFrame) -> DataFrame:
    """Question 1: the number of trusted trips."""
    return trusted.agg(F.count(F.lit(1)).alias("trips"))


def discard_pct(raw_rows: Column, discarded: Column, places: int, precision: int, zero_when_empty: bool) -> Column:
    pct = round_ratio(discarded.cast(WHOLE) * 100, raw_rows, places, precision)
    if zero_when_empty:
        pct = F.coalesce(pct, F.lit(0).cast(f"decimal({precision},{places})"))
    return pct.cast(f"decimal({precision},{places})")


def counts_by_file(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Raw rows and trusted trips per source file, in one pass over raw."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(rules.all_rules(cfg)).alias("trusted_rows"),
    )


def volume_from_counts(raw_rows: Column, trusted_rows: Column) -> list[Column]:
    discarded = raw_rows - trusted_rows
    return [
        raw_rows.cast("long").alias("raw_rows"),
        trusted_rows.cast("long").alias("trusted_rows"),
        discarded.cast("long").alias("discarded_rows"),
        discard_pct(raw_rows, discarded, 4, 7, zero_when_empty=False).alias("discarded_pct"),
        F.current_timestamp().alias("computed_at"),
    ]


def volume_summary(raw: DataFrame, trusted: DataFrame) -> DataFrame:
    """Raw, trusted and discarded counts with percent discarded (4 places, NULL if raw is empty).

    Each layer is counted once: both are reduced to marker columns, stacked,
    and summed in one aggregate, with no join.
    """
    marks = raw.select(F.lit(1).alias("_r"), F.lit(0).alias("_t")).unionByName(
        trusted.select(F.lit(0).alias("_r"), F.lit(1).alias("_t"))
    )
    agg = marks.agg(F.coalesce(F.sum("_r"), F.lit(0)).alias("_raw"), F.coalesce(F.sum("_t"), F.lit(0)).alias("_trusted"))
    return agg.select(*volume_from_counts(F.col("_raw"), F.col("_trusted")))


def volume_summary_from_raw(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Same as :func:`volume_summary`, from one pass over raw rows."""
    agg = raw.agg(F.count(F.lit(1)).alias("_raw"), F.count_if(rules.all_rules(cfg)).alias("_trusted"))
    return agg.select(*volume_from_counts(F.col("_raw"), F.col("_trusted")))


def audit_columns(raw_rows: Column, trusted_rows: Column) -> list[Column]:
    discarded = raw_rows - trusted_rows
    return [
        raw_rows.cast("long").alias("raw_rows"),
        trusted_rows.cast("long").alias("trusted_rows"),
        discarded.cast("long").alias("discarded_rows"),
        discard_pct(raw_rows, discarded, 2, 5, zero_when_empty=True).alias("discarded_pct"),
    ]


def load_audit_from_counts(per_file: DataFrame, with_total: bool = True) -> DataFrame:
    """Per-file audit rows from (source_file, raw_rows, trusted_rows), plus a NULL-file total."""
    files = per_file.select("source_file", *audit_columns(F.col("raw_rows"), F.col("trusted_rows")))
    if not with_total:
        return files
    total = per_file.agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("trusted_rows"), F.lit(0)).alias("trusted_rows"),
    ).select(F.lit(None).cast("string").alias("source_file"), *audit_columns(F.col("raw_rows"), F.col("trusted_rows")))
    return files.unionByName(total)


def day_filter(trusted: DataFrame, day: date) -> DataFrame:
    d = F.lit(day)
    return trusted.filter((F.col("start_date") == d) | (F.col("end_date") == d))


def trips_touching_day(trusted: DataFrame, day: date = DEFAULT_RULES.reference_day) -> DataFrame:
    """Trusted trips that start or end on ``day``."""
    return day_filter(trusted, day)


def day_activity(trusted: DataFrame, day: date = DEFAULT_RULES.reference_day) -> DataFrame:
    """Question 2: trips started, ended, and both, on ``day``; one row even when none match."""
    d = F.lit(day)
    s = F.col("start_date") == d
    e = F.col("end_date") == d
    return day_filter(trusted, day).agg(
        d.alias("reference_date"),
        F.count_if(s).alias("started"),
        F.count_if(e).alias("ended"),
        F.count_if(s & e).alias("started_and_ended"),
        F.current_timestamp().alias("computed_at"),
    )


def day_activity_all_days(trusted: DataFrame) -> DataFrame:
    """Question 2 for every calendar day that some trip starts or ends on."""
    both = F.col("start_date") == F.col("end_date")
    events = trusted.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_date").alias("day"),
                    F.lit(1).alias("s"),
                    F.lit(0).alias("e"),
                    both.cast("int").alias("b"),
                ),
                F.struct(F.col("end_date").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e"), F.lit(0).alias("b")),
            )
        )
    )
    return events.groupBy("day").agg(
        F.sum("s").cast("long").alias("started"),
        F.sum("e").cast("long").alias("ended"),
        F.sum("b").cast("long").alias("started_and_ended"),
    )


def daily_series(trusted: DataFrame) -> DataFrame:
    """Per start date: trips, mean and total miles, mean minutes and revenue."""
    agg = trusted.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(cents(F.col("distance_miles"))).cast(WHOLE).alias("_s_miles"),
        F.sum("distance_miles").alias("_miles"),
        F.sum(cents(F.col("duration_minutes"))).cast(WHOLE).alias("_s_minutes"),
        F.sum("total_amount").alias("_revenue"),
    )
    n100 = F.col("_cnt").cast(WHOLE) * 100
    return agg.select(
        F.col("start_date").alias("date"),
        F.col("_cnt").cast("long").alias("trips"),
        round_ratio(F.col("_s_miles"), n100, 4, 14).alias("mean_distance_miles"),
        F.col("_miles").cast("decimal(20,2)").alias("total_distance_miles"),
        round_ratio(F.col("_s_minutes"), n100, 2, 12).alias("mean_duration_minutes"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def days_without_trips(
    spark: SparkSession,
    trusted: DataFrame,
    first: date = DEFAULT_RULES.period_start.date(),
    end: date = DEFAULT_RULES.period_end.date(),
) -> DataFrame:
    """Calendar days in [first, end) on which no trusted trip started.

    The calendar has one row per day of the period and the trip days are
    reduced to distinct dates first, so the anti join compares two tables
    bounded by the period's length.
    """
    n_days = (end - first).days
    calendar = spark.range(n_days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    days = trusted.select(F.col("start_date").alias("date")).distinct()
    return calendar.join(F.broadcast(days), "date", "left_anti")


def distance_order() -> list[Column]:
    """Greatest distance first; ties by earliest start, end, km, total, then key."""
    return [
        F.desc("distance_miles"),
        F.asc("start_ts"),
        F.asc("end_ts"),
        F.asc("distance_km"),
        F.asc_nulls_first("total_amount"),
        F.asc("trip_id"),
    ]


def duration_order() -> list[Column]:
    """Longest duration first; ties by earliest start, miles, km, total, then key."""
    return [
        F.desc("duration_minutes"),
        F.asc("start_ts"),
        F.asc("distance_miles"),
        F.asc("distance_km"),
        F.asc_nulls_first("total_amount"),
        F.asc("trip_id"),
    ]


def top_trips(trusted: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` trips in ``order`` (a per-partition top-k, then a merge)."""
    return trusted.select(*TRIP_SUMMARY_NAMES).orderBy(*order).limit(n)


def longest_by_distance(trusted: DataFrame) -> DataFrame:
    """Question 3: the trip with the greatest distance (ties: earliest start, then key)."""
    return top_trips(trusted, distance_order(), 1)


def longest_by_duration(trusted: DataFrame) -> DataFrame:
    """The other reading of question 3: the trip with the longest duration."""
    return top_trips(trusted, duration_order(), 1)


def longest_trips(trusted: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Both readings of question 3, one row each, tagged by criterion.

    Both winners come from one pass: a ``min`` over an ordered struct per
    criterion (the measure negated first, then the tie-breaks, then the
    columns the answer still needs), combined map-side.  No row when there
    are no trips.  ``groups`` asks for the winners of each group.
    """
    by_distance = F.struct(
        (-F.col("distance_miles")).alias("k"), "start_ts", "end_ts", "distance_km", "total_amount", "trip_id",
        "duration_minutes",
    )
    by_duration = F.struct(
        (-F.col("duration_minutes")).alias("k"), "start_ts", "distance_miles", "distance_km", "total_amount",
        "trip_id", "end_ts",
    )
    best = trusted.groupBy(*groups).agg(F.min(by_distance).alias("d"), F.min(by_duration).alias("m"))

    def answer(tag: str, w: str, miles: Column, minutes: Column) -> Column:
        return F.struct(
            F.lit(tag).alias("criterion"),
            F.col(f"{w}.trip_id").alias("trip_id"),
            F.col(f"{w}.start_ts").cast("date").alias("start_date"),
            F.col(f"{w}.start_ts").alias("start_ts"),
            F.col(f"{w}.end_ts").alias("end_ts"),
            miles.cast("decimal(10,2)").alias("distance_miles"),
            F.col(f"{w}.distance_km").alias("distance_km"),
            minutes.cast("decimal(10,2)").alias("duration_minutes"),
            F.col(f"{w}.total_amount").alias("total_amount"),
        )

    rows = best.select(
        *groups,
        F.inline(
            F.array(
                answer("distance", "d", -F.col("d.k"), F.col("d.duration_minutes")),
                answer("duration", "m", F.col("m.distance_miles"), -F.col("m.k")),
            )
        )
    )
    return rows.filter(F.col("start_ts").isNotNull())


def top_longest_by_distance(trusted: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest trips by distance, ranked from 1."""
    top = top_trips(trusted, distance_order(), n)
    return top.select(F.row_number().over(Window.orderBy(*distance_order())).alias("rank"), *TRIP_SUMMARY_NAMES)


def longest_trip_per_day(trusted: DataFrame) -> DataFrame:
    """For each start day, the trip with the greatest distance.

    A min over an ordered struct (negated distance first) picks the winner
    with partial aggregation, so a busy day is reduced on every executor
    before the shuffle.
    """
    key = F.struct(
        (-F.col("distance_miles")).alias("neg_miles"),
        F.col("start_ts"),
        F.col("end_ts"),
        F.col("distance_km"),
        F.col("total_amount"),
        F.col("trip_id"),
        F.col("duration_minutes"),
    )
    best = trusted.groupBy("start_date").agg(F.min(key).alias("_w"))
    return best.select(
        F.col("_w.trip_id").alias("trip_id"),
        "start_date",
        F.col("_w.start_ts").alias("start_ts"),
        F.col("_w.end_ts").alias("end_ts"),
        (-F.col("_w.neg_miles")).cast("decimal(10,2)").alias("distance_miles"),
        F.col("_w.distance_km").alias("distance_km"),
        F.col("_w.duration_minutes").alias("duration_minutes"),
        F.col("_w.total_amount").alias("total_amount"),
    )




def hourly_profile(trusted: DataFrame) -> DataFrame:
    """Trips, mean distance, mean speed and revenue per weekday and start hour.

    ``weekday`` is 1 (Sunday) to 7 (Saturday).  ``mean_mph`` is the trips'
    total miles over their total hours, exact and rounded half up to 2
    places; the fleet's average speed in that hour of the week.
    """
    agg = trusted.groupBy(
        F.dayofweek("start_ts").alias("weekday"), F.hour("start_ts").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(cents(F.col("distance_miles"))).cast(WHOLE).alias("_miles"),
        F.sum(cents(F.col("duration_minutes"))).cast(WHOLE).alias("_minutes"),
        F.sum("total_amount").alias("_revenue"),
    )
    return agg.select(
        "weekday",
        "hour",
        F.col("_cnt").cast("long").alias("trips"),
        round_ratio(F.col("_miles"), F.col("_cnt").cast(WHOLE) * 100, 4, 14).alias("mean_miles"),
        round_ratio(F.col("_miles") * 60, F.col("_minutes"), 2, 12).alias("mean_mph"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def zone_pair_volume(trusted: DataFrame) -> DataFrame:
    """Trips, exact mean miles and minutes, and revenue per (pickup zone, drop-off zone).

    The origin-destination matrix behind the zone skew.  Partial aggregation
    reduces a busy pair on every executor before the shuffle; a NULL zone
    forms its own group.
    """
    agg = trusted.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(cents(F.col("distance_miles"))).cast(WHOLE).alias("_miles"),
        F.sum(cents(F.col("duration_minutes"))).cast(WHOLE).alias("_minutes"),
        F.sum("total_amount").alias("_revenue"),
    )
    n100 = F.col("_cnt").cast(WHOLE) * 100
    return agg.select(
        "pickup_location_id",
        "dropoff_location_id",
        F.col("_cnt").cast("long").alias("trips"),
        round_ratio(F.col("_miles"), n100, 4, 14).alias("mean_miles"),
        round_ratio(F.col("_minutes"), n100, 2, 12).alias("mean_minutes"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def start_month() -> Column:
    """YYYY-MM of the day a trip started, whatever month its file names."""
    return F.substring(F.col("start_date").cast("string"), 1, 7).alias("start_month")


def airport_flat_fare_check(trusted: DataFrame, flat_fare: Decimal = AIRPORT_FLAT_FARE) -> DataFrame:
    """Trips on the airport rate code per pickup zone and month, and how many charge another fare.

    Other fares hint at mis-keyed rate codes.  A missing fare is unknown and not counted as another.
    """
    flat = trusted.where(F.col("rate_code_id") == AIRPORT_RATE_CODE)
    return flat.groupBy("pickup_location_id", start_month()).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("fare_amount") != F.lit(flat_fare)).alias("other_fare")
    )


def tip_rate_by_payment(trusted: DataFrame) -> DataFrame:
    """Tips as a percentage of fares per payment type and month, exact and rounded half away from zero.

    The share is that of the sums; it is NULL where fares add up to 0.  Refunds can make either sum negative.
    """
    sums = trusted.groupBy("payment_type", start_month()).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(name) for c, name in (("fare_amount", "fares"), ("tip_amount", "tips"))],
    )
    fares, tips = cents(F.col("fares")), cents(F.col("tips"))
    signed = F.when(fares < 0, -tips).otherwise(tips)
    return sums.withColumn("tip_pct", round_ratio(signed * 100, F.abs(fares), 4, 24))


def revenue_reconciliation(trusted: DataFrame) -> DataFrame:
    """Per delivered file: totals charged against the sum of their itemised amounts."""
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in MONEY_COLUMNS if c != "total_amount"]
    itemised = reduce(Column.__add__, parts)
    sums = trusted.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("total_amount") != itemised).alias("mismatched"),
        F.sum("total_amount").cast("decimal(20,2)").alias("charged"),
        F.sum(itemised).cast("decimal(20,2)").alias("itemised"),
    )
    return sums.withColumn("difference", (F.col("charged") - F.col("itemised")).cast("decimal(20,2)"))


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days on which two versions of the daily series differ in any figure, with both versions' totals."""
    old, new = before.alias("old"), after.alias("new")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in before.columns]
    both = old.join(new, F.col("old.date") == F.col("new.date"), "full").where(~reduce(Column.__and__, same))
    figures = [("trips", "trips", "long"), ("total_distance_miles", "miles", "decimal(20,2)"), ("revenue", "revenue", "decimal(20,2)")]
    return both.select(
        F.coalesce("old.date", "new.date").alias("date"),
        *[
            F.coalesce(F.col(f"{side}.{c}"), F.lit(0)).cast(kind).alias(f"{name}_{when}")
            for c, name, kind in figures
            for side, when in (("old", "before"), ("new", "after"))
        ],
    )


def payment_mix(trusted: DataFrame) -> DataFrame:
    """Per delivered file and payment type: trips and their exact share of the file's trips.

    The share is 100 x trips / file trips, rounded half up to 2 places.  The
    file totals come from a window over the small aggregated table.
    """
    counts = trusted.groupBy("source_file", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    per_file = Window.partitionBy("source_file")
    return counts.select(
        "source_file",
        "payment_type",
        F.col("trips").cast("long"),
        round_ratio(F.col("trips") * 100, F.sum("trips").over(per_file), 2, 5).alias("share_pct"),
    )


def zone_report(trusted: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups, drop-offs and revenue per month for each zone, borough and the city.

    A trip counts in the month it starts in. Trips are reduced to pairs of zones first, which both
    ends are then counted from. Codes that ``zones`` (LocationID, Borough, Zone) lacks have no borough.
    """
    pairs = trusted.groupBy(F.date_format("start_date", "yyyy-MM").alias("start_month"), "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    none = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), F.col("n").alias("pickups"), none.alias("dropoffs"), F.col("amount")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), none.alias("pickups"), F.col("n").alias("dropoffs"), F.lit(0).cast("decimal(20,2)").alias("amount")),
    )
    sums = [F.sum(name).alias(name) for name in ("pickups", "dropoffs", "amount")]
    per_code = pairs.select("start_month", F.inline(ends)).groupBy("start_month", "location_id").agg(*sums)
    names = zones.select(F.col("LocationID").cast("int").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone_name"))
    named = per_code.join(names, "location_id", "left").withColumn("level", F.lit("zone"))
    boroughs = named.groupBy("start_month", "borough").agg(*sums).withColumn("level", F.lit("borough"))
    city = named.groupBy("start_month").agg(*sums).withColumn("level", F.lit("city"))
    every = named.unionByName(boroughs, allowMissingColumns=True).unionByName(city, allowMissingColumns=True)
    return every.select(
        "start_month", "level", "borough", "location_id", "zone_name", "pickups", "dropoffs",
        F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
