"""Late trips streamed into a loaded warehouse, and landing objects as they arrive. All rows and objects are made up for the test."""

import gzip
import io

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripmart.deploy import ship_package
from tripmart.operators.profiling import column_stats
from tripmart.plans import loads
from tripmart.plans.warehouse import Warehouse, read_discarded, read_raw, read_trusted
from tripmart.streaming import ingest, landing, late
from tests.helpers import trip, trip_table

MARCH, APRIL, MAY = (f"yellow_tripdata_2022-{month:02d}.parquet" for month in (3, 4, 5))


def trips(spark, name, n, miles=3.0):
    month = name[-10:-8]
    return trip_table(spark, [trip(f"2022-{month}-10 10:00:00", f"2022-{month}-10 10:20:00", miles if i else -1.0, 20.0, source_file=name) for i in range(n)])


def test_late_trips_join_the_loaded_ones(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    loads.full_rebuild(spark, trips(spark, MARCH, 5).unionByName(trips(spark, APRIL, 4)), wh, register=False)
    for wave, names in enumerate([(MARCH, APRIL), (MARCH, MAY)]):
        for name in names:
            trips(spark, name, 3).drop("source_row").coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals/wave-{wave}")
        stream = ingest.trip_stream(spark, f"{scratch}/arrivals/*", files_per_batch=1)
        late.start_late_trips(stream, wh, f"{scratch}/checkpoint").awaitTermination()
    found = {r["source_file"]: tuple(r)[1:] for r in late.files_with_late_trips(spark, wh).collect()}
    assert found == {MARCH: (6, 4, 11, 8), APRIL: (3, 2, 7, 5), MAY: (3, 2, 3, 2)}
    keys = read_raw(spark, wh).select("source_file", "source_row")
    assert keys.distinct().count() == 21 and read_discarded(spark, wh).count() == 6
    assert read_trusted(spark, wh).select("trip_id").distinct().count() == 15
    loads.reload_files(spark, trips(spark, MARCH, 2), wh, register=False)
    found = {r["source_file"]: tuple(r)[1:] for r in late.files_with_late_trips(spark, wh).collect()}
    assert found == {MARCH: (6, 4, 2, 1), APRIL: (3, 2, 7, 5), MAY: (3, 2, 3, 2)}
    assert spark.read.parquet(wh.refined("daily_series")).agg(F.sum("trips")).first()[0] == 8


def test_a_batch_that_is_sent_again_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    wh = Warehouse(f"{scratch}/wh")
    loads.full_rebuild(spark, trips(spark, MARCH, 5), wh, register=False)
    batch = trips(spark, MARCH, 4).withColumns({"_file": F.lit("f"), "_row": F.col("source_row")}).drop("source_row")
    write, move = late.late_batch_writer(wh, "late", late.DEFAULT_RULES), late._move
    monkeypatch.setattr(late, "_move", lambda spark, aside, table, prefix: move(spark, aside, table, prefix) if table == wh.trusted else 1 / 0)
    try:
        write(batch, 0)
    except ZeroDivisionError:
        monkeypatch.undo()
    write(batch, 0)
    write(batch, 0)
    assert (read_raw(spark, wh).count(), read_trusted(spark, wh).count(), read_discarded(spark, wh).count()) == (9, 7, 2)


def test_landing_stream_counts_each_objects_rows(spark, scratch):
    """The first batch holds only a rejected object, and two objects have one name."""
    ship_package(spark)
    out = io.BytesIO()
    row = trip("2022-03-10 10:00:00", "2022-03-10 10:20:00", 3.0, 20.0)
    pq.write_table(pa.Table.from_pylist([{k: v for k, v in row.items() if k != "source_file"}] * 2), out)
    waves = [{"landing/bad.parquet": b"<html>"}, {f"landing/{MARCH}": out.getvalue(), f"landing/{MARCH}.gz": gzip.compress(out.getvalue())}]
    staged = spark.createDataFrame([], "file_name string")
    for i, wave in enumerate(waves):
        rows = spark.createDataFrame([(path, None, len(data), bytearray(data)) for path, data in wave.items()], landing.OBJECT_ROWS_SCHEMA)
        rows.coalesce(1).write.parquet(f"{scratch}/arrivals/wave-{i}")
        stream = landing.landing_object_stream(spark, f"{scratch}/arrivals/*")
        landing.start_landing_ingest(stream, staged, None, f"{scratch}/staged", f"{scratch}/raw", f"{scratch}/results", f"{scratch}/checkpoint").awaitTermination()
    found = {(r["path"], r["action"], r["raw_rows"]) for r in spark.read.parquet(f"{scratch}/results").collect()}
    assert found == {("landing/bad.parquet", "rejected", 0), (f"landing/{MARCH}", "copied", 2), (f"landing/{MARCH}.gz", "unwrapped", 2)}
    assert spark.read.parquet(f"{scratch}/raw").count() == 4


def test_times_that_the_zone_skips_stay_as_they_are(spark):
    """The tests' session is in New York, where clocks went from 02:00 to 03:00 that night."""
    df = spark.sql("SELECT TIMESTAMP_NTZ'2022-03-13 02:30:00' AS t")
    assert column_stats(df).first()["min_value"] == "2022-03-13 02:30:00"
