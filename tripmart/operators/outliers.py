"""Trips that stand out among others between the same places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.percentiles import exact_percentiles, prob_label

PAIR = ["pickup_location_id", "dropoff_location_id"]


def odometer_suspects(trusted: DataFrame, spread: int = 3) -> DataFrame:
    """Trips longer than the upper quartile of their zone pair by over ``spread`` times the distance between its quartiles.

    Direction matters, and trips without a zone are left out. The quartiles come from a count per pair and distance,
    so a pair that holds most trips costs no more than its distinct distances.
    """
    trips = trusted.where(" and ".join(f"{c} is not null" for c in PAIR))
    q1, median, q3 = (F.col(prob_label(p)) for p in (0.25, 0.5, 0.75))
    limits = exact_percentiles(trips, "distance_miles", (0.25, 0.5, 0.75), PAIR).select(
        *PAIR, median.cast("decimal(14,4)").alias("median_miles"), (q3 + spread * (q3 - q1)).cast("decimal(14,4)").alias("limit_miles")
    )
    pairs = trips.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pair_trips")).join(limits, PAIR)
    return trips.join(pairs, PAIR).where("distance_miles > limit_miles").select(
        *PAIR, "start_ts", "end_ts", "distance_miles", "total_amount", "pair_trips", "median_miles", "limit_miles"
    )
