"""Delivery files, schema drift, reloads and failure cases.

All trips and landing objects here are made up for the test.
"""

import gzip
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tripmart.operators import reports
from tripmart.operators.stats import distance_summary
from tripmart.operators.trusted import to_trusted
from tripmart.plans import loads
from tripmart.plans.warehouse import Warehouse, create_layers, read_discarded, read_raw, read_trusted
from tripmart.sources.conform import to_raw
from tripmart.sources.trips import read_trip_table, scan_monthly, scan_monthly_files
from tests.helpers import trip, trip_table, write_table

JAN = "yellow_tripdata_2022-01.parquet"
FEB = "yellow_tripdata_2022-02.parquet"


def good(source_file=JAN, start="2022-01-10 10:00:00", end="2022-01-10 10:20:00", miles=3.0, total=20.0, **kw):
    return trip(start, end, miles, total, source_file=source_file, **kw)


def test_scan_rejects_bad_month_and_missing_file(spark, scratch):
    path = write_table(trip_table(spark, [good()]), scratch, "trips")
    with pytest.raises(ValueError):
        scan_monthly(spark, path, 2022, [0])
    with pytest.raises(ValueError):
        scan_monthly(spark, path, 2022, [13])
    with pytest.raises(FileNotFoundError, match="2022-02"):
        scan_monthly(spark, path, 2022, [1, 2])
    assert scan_monthly(spark, path, 2022, [1]).count() == 1


def test_monthly_files_with_drifting_schemas(spark, scratch):
    folder = f"{scratch}/monthly"
    jan = spark.createDataFrame(
        [(1, datetime(2022, 1, 5, 8), datetime(2022, 1, 5, 8, 30), 2, 4.5, float("nan"), "x")],
        "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
        " passenger_count long, trip_distance double, total_amount double, trip_notes string",
    )
    feb = spark.createDataFrame(
        [(2, datetime(2022, 2, 5, 8), datetime(2022, 2, 5, 8, 30), 1.0, 3.0, 10.0, 1.25)],
        "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
        " passenger_count double, trip_distance double, total_amount double, airport_fee double",
    )
    jan.coalesce(1).write.parquet(f"{folder}/{JAN}")
    feb.coalesce(1).write.parquet(f"{folder}/{FEB}")
    df = scan_monthly_files(spark, folder, 2022, [1, 2])
    assert "trip_notes" not in df.columns
    raw = {r["source_file"]: r for r in to_raw(df).collect()}
    assert raw[JAN]["airport_fee"] is None and raw[FEB]["airport_fee"] == 1.25
    assert raw[JAN]["passenger_count"] == 2.0
    assert raw[JAN]["total_amount"] is None  # NaN becomes NULL
    assert to_trusted(to_raw(df)).count() == 1  # the NaN total fails the total rule
    with pytest.raises(FileNotFoundError):
        scan_monthly_files(spark, folder, 2022, [3])


def test_reload_replaces_only_its_file_and_empties_invalid_months(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    create_layers(spark, wh)
    first = trip_table(spark, [good(JAN), good(JAN, miles=4.0), good(FEB, "2022-02-03 09:00:00", "2022-02-03 09:30:00")])
    loads.load_raw(spark, first, wh)
    loads.load_trusted(spark, wh)
    again = loads.load_raw(spark, first, wh)
    assert {r["source_file"]: r["rows"] for r in again.collect()} == {JAN: 2, FEB: 1}
    assert read_raw(spark, wh).count() == 3  # a rerun never duplicates
    broken = trip_table(spark, [good(FEB, miles=0.0), good(FEB, total=-1.0)])
    loads.reload_files(spark, broken, wh, register=False)
    trusted = {r["source_file"]: r["c"] for r in read_trusted(spark, wh).groupBy("source_file").agg(F.count("*").alias("c")).collect()}
    assert trusted == {JAN: 2}
    assert read_raw(spark, wh, [FEB]).count() == 2
    ids = [r["trip_id"] for r in read_trusted(spark, wh).collect()]
    assert len(set(ids)) == len(ids)


def test_failed_write_keeps_previous_rows(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    create_layers(spark, wh)
    loads.load_raw(spark, trip_table(spark, [good(JAN), good(JAN)]), wh)
    failing = trip_table(spark, [good(JAN), good(JAN, miles=9.0)]).withColumn(
        "trip_distance", F.when(F.col("trip_distance") > 5, F.raise_error(F.lit("disk lost"))).otherwise(F.col("trip_distance"))
    )
    with pytest.raises(Exception):
        loads.load_raw(spark, failing, wh)
    assert read_raw(spark, wh).count() == 2


def test_failed_reload_keeps_every_layer(spark, scratch, monkeypatch):
    wh = Warehouse(f"{scratch}/wh")
    loads.full_rebuild(spark, trip_table(spark, [good(JAN), good(JAN, miles=4.0), good(JAN, miles=0.0)]), wh, register=False)

    def stored_counts():
        return read_raw(spark, wh).count(), read_trusted(spark, wh).count(), read_discarded(spark, wh).count()

    assert stored_counts() == (3, 2, 1)
    with pytest.raises(Exception, match="decimal"):
        loads.reload_files(spark, trip_table(spark, [good(JAN, fare_amount=100_000_000.0)]), wh, register=False)
    assert stored_counts() == (3, 2, 1)

    def violated(report):
        raise ValueError("a constraint fails")

    monkeypatch.setattr(loads.constraints, "enforce", violated)
    with pytest.raises(ValueError):
        loads.reload_files(spark, trip_table(spark, [good(JAN)]), wh, register=False)
    assert stored_counts() == (3, 2, 1)
    monkeypatch.undo()
    loads.reload_files(spark, trip_table(spark, [good(JAN)]), wh, register=False)
    assert stored_counts() == (1, 1, 0)


def test_overflowing_amount_fails_the_load(spark):
    raw = to_raw(trip_table(spark, [good(fare_amount=100_000_000.0)]))
    with pytest.raises(Exception, match="decimal"):
        to_trusted(raw).collect()


def test_edge_rows(spark):
    rows = [
        good(JAN, "2022-02-01 10:00:00", "2022-02-01 10:20:00"),  # February trip in the January file
        good(JAN, "2022-01-10 10:00:00", "2022-01-10 10:08:33", miles=14.25),  # exactly 100 mph
        good(JAN, "2022-01-10 10:00:00", "2022-01-10 10:08:33", miles=14.25),  # an identical trip
        good(JAN, passenger_count=2.5),
    ]
    trusted = to_trusted(to_raw(trip_table(spark, rows))).collect()
    assert len(trusted) == 4
    assert {r["source_file"] for r in trusted} == {JAN}
    assert len({r["trip_id"] for r in trusted}) == 4
    assert sorted(r["passenger_count"] for r in trusted)[-1] == 3


def test_one_trip_and_empty_input(spark):
    one = to_trusted(to_raw(trip_table(spark, [good()])))
    assert reports.longest_trips(one).count() == 2
    assert distance_summary(one).first()["stddev_miles"] is None
    empty_raw = to_raw(trip_table(spark, [good()])).limit(0)
    empty = to_trusted(empty_raw)
    stats = distance_summary(empty).first()
    assert stats["trips"] == 0 and stats["mean_miles"] is None and stats["q1_miles"] is None
    assert reports.volume_summary(empty_raw, empty).first()["discarded_pct"] is None
    audit = reports.load_audit_from_counts(reports.counts_by_file(empty_raw)).collect()
    assert [(r["source_file"], r["raw_rows"], r["discarded_pct"]) for r in audit] == [(None, 0, D("0.00"))]
    assert reports.day_activity(empty).first()["started"] == 0


def test_positions_unique_across_physical_files(spark, scratch):
    rows = [good(JAN, miles=float(i + 1)) for i in range(6)] + [good(FEB, "2022-02-03 09:00:00", "2022-02-03 09:30:00")]
    table = trip_table(spark, rows).drop("source_row")
    path = f"{scratch}/split.parquet"
    table.repartition(3).write.parquet(path)
    placed = read_trip_table(spark, path).collect()
    keys = [(r["source_file"], r["source_row"]) for r in placed]
    assert len(set(keys)) == len(rows)


def test_building_blocks(spark, scratch):
    from tripmart.operators.cleaning import for_source
    from tripmart.operators.trusted import with_distance_km, with_duration_minutes, with_trip_dates
    from tripmart.plans.warehouse import optimize_layout, read_layer

    raw = to_raw(trip_table(spark, [good(JAN, miles=1.005), good(FEB, "2022-02-03 23:50:00", "2022-02-04 00:10:00")]))
    r = with_duration_minutes(with_distance_km(for_source(raw, [FEB]))).first()
    assert (r["distance_km"], r["duration_minutes"]) == (D("4.83"), D("20.00"))
    dates = with_trip_dates(raw.select(F.col("tpep_pickup_datetime").alias("start_ts"), F.col("tpep_dropoff_datetime").alias("end_ts")))
    assert sorted((d["start_date"].day, d["end_date"].day) for d in dates.collect()) == [(3, 4), (10, 10)]
    wh = Warehouse(f"{scratch}/wh")
    loads.full_rebuild(spark, trip_table(spark, [good(JAN), good(FEB, "2022-02-03 09:00:00", "2022-02-03 09:30:00")]), wh, register=False)
    assert read_layer(spark, wh.root, "refined", "volume_summary").first()["trusted_rows"] == 2
    optimize_layout(spark, wh, database="tripmart_test")
    stats = spark.sql("DESCRIBE TABLE EXTENDED tripmart_test.trusted_trips start_date").collect()
    assert any(r[0] == "min" and r[1] is not None for r in stats)


def test_constraint_violations_stop_publishing(spark):
    from tripmart.operators import constraints

    trusted = to_trusted(to_raw(trip_table(spark, [good(), good(miles=4.0), good(miles=5.0)])))
    clean = constraints.check_constraints(trusted, reports.daily_series(trusted))
    assert {r["violations"] for r in constraints.enforce(clean).collect()} == {0}
    # Made-up damage for the test: one repeated key and one missing distance.
    broken = trusted.withColumn("trip_id", F.lit(7).cast("long")).withColumn(
        "distance_km", F.when(F.col("distance_miles") > 4, F.lit(None)).otherwise(F.col("distance_km"))
    )
    report = {r["constraint"]: r["violations"] for r in constraints.check_constraints(broken, reports.daily_series(broken)).collect()}
    assert report["unique:trip_id"] == 2 and report["not_null:distance_km"] == 1 and report["unique:date"] == 0
    with pytest.raises(constraints.ConstraintViolation, match="unique:trip_id=2"):
        constraints.enforce(constraints.check_constraints(broken, reports.daily_series(broken)))
