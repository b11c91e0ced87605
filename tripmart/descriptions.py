"""What each column of the stored tables means, in the words that are stored with it."""

from __future__ import annotations

from pyspark.sql import types as T

from tripmart.schema import TRUSTED_REQUIRED

_CODES = {
    "vendor_id": "Code of the meter's vendor.",
    "passenger_count": "Riders, as keyed by the taxi's driver.",
    "rate_code_id": "Rate code: 1 to 6, or 99 for unknown.",
    "store_and_fwd_flag": "Y if the record was held in the vehicle before it was sent, else N.",
    "payment_type": "Payment: 1 card, 2 cash, 3 no charge, 4 dispute, 5 unknown, 0 not recorded.",
}
_AMOUNTS = {
    "fare_amount": "Fare by the meter, in dollars.",
    "extra": "Extras and surcharges by time of day, in dollars.",
    "mta_tax": "Transit tax, in dollars.",
    "tip_amount": "Tip, in dollars; cash tips are not recorded.",
    "tolls_amount": "Tolls, in dollars.",
    "improvement_surcharge": "Improvement surcharge, in dollars.",
    "total_amount": "All that was charged, in dollars.",
    "congestion_surcharge": "Congestion surcharge, in dollars.",
    "airport_fee": "Airport pickup fee, in dollars.",
}
_TRIP = {
    "trip_id": "Key of the trip, unique in the warehouse: the delivered file's number and the row's place in it.",
    "start_ts": "When the meter started, local wall-clock time.",
    "end_ts": "When the meter stopped, local wall-clock time.",
    "start_date": "Calendar day of the start.",
    "end_date": "Calendar day of the end.",
    "distance_miles": "Distance in miles, to 2 places.",
    "distance_km": "Distance in kilometres, from the unrounded miles, to 2 places.",
    "duration_minutes": "Minutes from start to end, to 2 places.",
}
_FILE = {"source_file": "Name of the monthly file that the row was delivered in."}
_COMPUTED = {"computed_at": "When the row was computed."}

#: Descriptions by table and column; tables as readers name them.
DESCRIPTIONS: dict[str, dict[str, str]] = {
    "raw": {
        **_CODES, **_AMOUNTS, **_FILE,
        "tpep_pickup_datetime": "When the meter started, local wall-clock time.",
        "tpep_dropoff_datetime": "When the meter stopped, local wall-clock time.",
        "trip_distance": "Distance in miles, as the meter gave it.",
        "pu_location_id": "Zone where the trip started.",
        "do_location_id": "Zone where the trip ended.",
        "ingested_at": "When the row was loaded.",
        "source_row": "The row's place in its file, from 0.",
    },
    "trusted": {
        **_TRIP, **_CODES, **_AMOUNTS, **_FILE,
        "pickup_location_id": "Zone where the trip started.",
        "dropoff_location_id": "Zone where the trip ended.",
    },
    "volume_summary": {
        "raw_rows": "Rows in raw.",
        "trusted_rows": "Trips in trusted.",
        "discarded_rows": "Raw rows that are no trusted trips.",
        "discarded_pct": "Discarded rows in percent of the raw ones, to 4 places.",
        **_COMPUTED,
    },
    "day_activity": {
        "reference_date": "The day that the counts are for.",
        "started": "Trips that started on the day.",
        "ended": "Trips that ended on the day.",
        "started_and_ended": "Trips that did both.",
        **_COMPUTED,
    },
    "longest_trips": {"criterion": "What the trip is longest by: distance or duration.", **{name: text for name, text in _TRIP.items() if name != "end_date"}, "total_amount": _AMOUNTS["total_amount"]},
    "distance_stats": {
        "trips": "Trusted trips.",
        **{
            f"{name}_{unit}": f"{text} of the trips' distance in {long}."
            for unit, long in (("miles", "miles"), ("km", "kilometres"))
            for name, text in (
                ("mean", "Mean"), ("stddev", "Sample standard deviation"), ("min", "Minimum"), ("q1", "First quartile"),
                ("median", "Median"), ("q3", "Third quartile"), ("max", "Maximum"),
            )
            if unit == "miles" or name not in ("q1", "median", "q3")
        },
        **_COMPUTED,
    },
    "daily_series": {
        "date": "Calendar day on which the trips started.",
        "trips": "Trusted trips of the day.",
        "mean_distance_miles": "Mean distance in miles, to 4 places.",
        "total_distance_miles": "All miles together.",
        "mean_duration_minutes": "Mean duration in minutes, to 2 places.",
        "revenue": "All that was charged, in dollars.",
    },
}

#: Columns that may not hold NULL. Nothing is published while one does.
REQUIRED: dict[str, list[str]] = {
    "raw": ["source_file", "ingested_at"],
    "trusted": TRUSTED_REQUIRED,
    "daily_series": ["date"],
}


def described(table: str, schema: T.StructType) -> str:
    """The columns of ``schema`` for a CREATE TABLE statement, with their descriptions."""
    texts = DESCRIPTIONS.get(table, {})
    columns = []
    for field in schema.fields:
        text = texts.get(field.name, "").replace("\\", "\\\\").replace("'", "\\'")
        columns.append(f"`{field.name}` {field.dataType.simpleString()}" + (f" COMMENT '{text}'" if text else ""))
    return ", ".join(columns)
