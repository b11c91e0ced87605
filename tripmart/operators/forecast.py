"""Forecasting daily pickups per zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zone_demand_forecast(
    trusted: DataFrame, first_day: date = date(2022, 12, 1), n_days: int = 31, history_weeks: int = 8
) -> DataFrame:
    """Pickups per zone and day from ``first_day`` on: what happened, last week's figure and a forecast.

    The forecast is the zone's share of the last ``history_weeks`` weeks' trips, spread over
    the week as all zones' trips together are.  Most zones have too few trips a day to
    learn a week of their own.  Only trips before ``first_day`` enter it.  Zones without
    any such trip have no rows.
    """
    first, start = F.lit(first_day), F.lit(first_day - timedelta(weeks=history_weeks))
    per_day = trusted.where("pickup_location_id is not null").groupBy("pickup_location_id", "start_date").agg(
        F.count(F.lit(1)).alias("trips")
    )
    # A zone's map holds a count for each day of the period at most.
    zones = per_day.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("start_date", "trips"))).alias("days")
    ).where(F.exists(F.map_keys("days"), lambda day: day < first))
    recent = F.map_filter("days", lambda day, _: (day >= start) & (day < first))
    zones = zones.withColumn("recent", F.aggregate(F.map_values(recent), F.lit(0).cast("long"), lambda a, n: a + n))

    in_history = (F.col("start_date") >= start) & (F.col("start_date") < first) & F.col("pickup_location_id").isNotNull()
    week = trusted.where(in_history).groupBy(F.dayofweek("start_date").alias("weekday")).agg(F.count(F.lit(1)).alias("of_day"))
    whole_week = Window.partitionBy(F.lit(1))  # seven rows
    week = week.select("weekday", (F.col("of_day") / F.sum("of_day").over(whole_week) / history_weeks).alias("share"))

    last = F.lit(first_day + timedelta(days=n_days - 1))
    rows = zones.withColumn("date", F.explode(F.sequence(first, last))).withColumn("weekday", F.dayofweek("date"))
    week_before = F.date_add(F.lit(first_day - timedelta(days=7)), (F.datediff("date", first) % 7).cast("int"))

    def trips_on(day):
        return F.coalesce(F.try_element_at("days", day), F.lit(0)).cast("long")

    return rows.join(F.broadcast(week), "weekday", "left").select(
        "pickup_location_id",
        "date",
        trips_on(F.col("date")).alias("actual"),
        trips_on(week_before).alias("baseline"),
        F.coalesce(F.col("recent") * F.col("share"), F.lit(0.0)).alias("forecast"),
    )
