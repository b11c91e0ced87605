"""Streams survive a stop and restart without losing or repeating rows."""

import os


from tripmart.deploy import ship_package
from tripmart.operators import reports
from tripmart.plans.inputs import raw_rows, trusted_trips
from tripmart.streaming import ingest
from tripmart.streaming import reports as running


def test_two_waves_with_restart(spark, data_root, scratch):
    ship_package(spark)
    data_dir = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{data_dir}/trip_records.parquet")
    first, second = table.randomSplit([0.4, 0.6], seed=3)
    arrivals, ckpt = f"{scratch}/arrivals", f"{scratch}/ckpt"
    trusted_path, daily_path = f"{scratch}/trusted", f"{scratch}/daily"
    for i, wave in enumerate((first, second)):
        wave.repartition(2).write.parquet(f"{arrivals}/wave-{i}")
        stream = ingest.trip_stream(spark, f"{arrivals}/*", files_per_batch=1)
        ingest.start_trusted_ingest(stream, trusted_path, f"{ckpt}/trusted").awaitTermination()
        stream = ingest.trip_stream(spark, f"{arrivals}/*", files_per_batch=1)
        running.start_report(
            running.daily_sums(stream), running.finish_daily, daily_path, f"{ckpt}/daily", "daily"
        ).awaitTermination()
    # Running the stream again with nothing new changes nothing.
    stream = ingest.trip_stream(spark, f"{arrivals}/*", files_per_batch=1)
    ingest.start_trusted_ingest(stream, trusted_path, f"{ckpt}/trusted").awaitTermination()

    stored = spark.read.parquet(trusted_path)
    expected = trusted_trips(spark, data_dir)
    assert stored.count() == expected.count()
    assert stored.select("trip_id").distinct().count() == stored.count()
    by_file = lambda df: sorted(df.groupBy("source_file").count().collect())
    assert by_file(stored) == by_file(expected)
    got = sorted(spark.read.parquet(daily_path).collect())
    want = sorted(reports.daily_series(expected).collect())
    assert got == want
    assert raw_rows(spark, data_dir).count() == table.count()


def test_streamed_keys_continue_each_files_numbering(spark, data_root, scratch):
    ship_package(spark)
    data_dir = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{data_dir}/trip_records.parquet")
    arrivals, raw_path = f"{scratch}/arrivals", f"{scratch}/raw"
    for i, wave in enumerate(table.randomSplit([0.5, 0.5], seed=11)):
        wave.repartition(3).write.parquet(f"{arrivals}/wave-{i}")
        stream = ingest.trip_stream(spark, f"{arrivals}/*", files_per_batch=2)
        ingest.start_raw_ingest(stream, raw_path, f"{scratch}/ckpt").awaitTermination()
    raw = spark.read.parquet(raw_path)
    assert raw.count() == table.count()
    assert raw.select("source_file", "source_row").distinct().count() == raw.count()
    # Positions grow with the rows delivered, never with the number of batches.
    assert raw.agg({"source_row": "max"}).first()[0] < table.count()
