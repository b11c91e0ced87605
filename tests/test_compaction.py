"""Compacting a trusted layer that late trips have scattered. All trips are made up for the test."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans import loads
from tripmart.plans.compaction import compact_trusted
from tripmart.plans.warehouse import Warehouse, create_layers, read_trusted
from tripmart.streaming.late import late_batch_writer
from tests.helpers import trip, trip_table

MARCH, APRIL = (f"yellow_tripdata_2022-{month:02d}.parquet" for month in (3, 4))


def trips(spark, name, days):
    month = name[-10:-8]
    rows = [trip(f"2022-{month}-{d:02d} 10:00:00", f"2022-{month}-{d:02d} 11:20:00", 30.0 if d % 5 == 0 else 3.0, 20.0, source_file=name) for d in days]
    return trip_table(spark, rows)


def test_compaction_keeps_every_trip(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    create_layers(spark, wh)
    assert compact_trusted(spark, wh, database="compaction_test").count() == 0
    loads.load_raw(spark, trips(spark, MARCH, range(1, 29)).unionByName(trips(spark, APRIL, [7])), wh)
    loads.load_trusted(spark, wh)
    for load in range(2):
        late = trips(spark, MARCH, range(1, 12)).withColumns({"_file": F.lit("f"), "_row": F.col("source_row")}).drop("source_row")
        late_batch_writer(wh, "late")(late, load)
    before = sorted(map(tuple, read_trusted(spark, wh).collect()), key=str)
    changed = {r["source_file"]: tuple(r)[1:] for r in compact_trusted(spark, wh, database="compaction_test").collect()}
    assert changed[APRIL] == (1, 1, 1)
    assert changed[MARCH][0] == 50 and changed[MARCH][1] >= 3 and changed[MARCH][2] == 1
    assert sorted(map(tuple, read_trusted(spark, wh).collect()), key=str) == before
    again = {r["source_file"]: tuple(r)[1:] for r in compact_trusted(spark, wh, database="compaction_test").collect()}
    assert again == {APRIL: (1, 1, 1), MARCH: (50, 1, 1)}
    stored = [(r["distance_miles"] < 20, r["start_date"]) for r in read_trusted(spark, wh).where(F.col("source_file") == MARCH).collect()]
    assert stored == sorted(stored)


def test_every_compacted_file_has_a_task_of_its_own(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    names = [f"yellow_tripdata_2022-{month:02d}.parquet" for month in range(1, 9)]
    table = reduce(DataFrame.unionByName, [trips(spark, name, [3, 20]) for name in names])
    loads.load_raw(spark, table.repartition(2, "source_row"), wh)
    loads.load_trusted(spark, wh)
    late_batch_writer(wh, "late")(table.withColumns({"_file": F.lit("f"), "_row": F.col("source_row")}).drop("source_row"), 0)
    assert {r["files_after"] for r in compact_trusted(spark, wh, database="compaction_test").collect()} == {1}
    tasks = {path.rsplit("/", 1)[1].split("-")[1] for path in spark.read.parquet(wh.trusted).inputFiles()}
    assert len(tasks) == len(names)
