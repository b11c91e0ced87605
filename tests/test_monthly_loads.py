"""Loading month by month, trip keys of several files, and answers without a rule.

All trips and landing objects here are made up for the test.
"""

import gzip
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES
from tripmart.functions import rules
from tripmart.operators.sensitivity import answer_sensitivity
from tripmart.operators.stats import distance_summary
from tripmart.operators.trusted import cast_trusted
from tripmart.plans import loads
from tripmart.plans.file_numbers import file_numbers
from tripmart.plans.monthly import ledger, load_months
from tripmart.plans.warehouse import Warehouse, exists, read_raw, read_trusted
from tripmart.sources.conform import to_raw
from tripmart.sources.trips import read_trip_table
from tests.helpers import trip, trip_table, write_table

YEAR = [f"yellow_tripdata_2022-{month:02d}.parquet" for month in range(1, 13)]


def parquet(month, total=20.0, n=3):
    rows = [trip(f"2022-{month:02d}-10 10:00:00", f"2022-{month:02d}-10 10:20:00", 3.0 + i, total) for i in range(n)]
    for row in rows:
        del row["source_file"]
    out = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows), out)
    return out.getvalue()


def objects(spark, contents):
    return spark.createDataFrame([(path, bytearray(content)) for path, content in contents.items()], "path string, content binary")


def test_a_bad_month_costs_only_itself(spark, scratch):
    wh, folder = Warehouse(f"{scratch}/wh"), f"{scratch}/staged"
    landed = {f"landing/{name}.gz": gzip.compress(parquet(month)) for month, name in enumerate(YEAR, 1) if month != 9}
    landed[f"landing/{YEAR[1]}.gz"] = landed[f"landing/{YEAR[1]}.gz"][:200]
    landed[f"landing/{YEAR[2]}.gz"] = parquet(3, total=1e9)
    landed[f"landing/{YEAR[3]}"] = b"<html>"  # the other object of this name is usable
    landed["landing/notes.txt"] = b"x"
    first = {r["source_file"]: r for r in load_months(spark, objects(spark, landed), folder, wh).collect()}
    assert list(first) == YEAR
    failed = {name: (r["raw_loaded"], r["raw_rows"], r["trusted_rows"]) for name, r in first.items() if not r["loaded"]}
    assert failed == {YEAR[1]: (False, 0, 0), YEAR[2]: (True, 3, 0), YEAR[8]: (False, 0, 0)}
    assert "does not fit decimal(10,2)" in first[YEAR[2]]["reason"] and "no usable object" in first[YEAR[8]]["reason"]
    assert read_trusted(spark, wh).count() == 27 and not exists(spark, wh.refined("daily_series"))

    mended = {f"landing/{YEAR[m - 1]}": parquet(m, n=4) for m in (1, 2, 3, 9)}
    second = {r["source_file"]: r for r in load_months(spark, objects(spark, mended), folder, wh).collect()}
    assert all(r["loaded"] for r in second.values())
    assert {name: r for name, r in second.items() if name not in failed} == {name: r for name, r in first.items() if name not in failed}
    assert read_trusted(spark, wh).count() == 27 + 12
    assert spark.read.parquet(wh.refined("daily_series")).agg(F.sum("trips")).first()[0] == 39
    assert load_months(spark, objects(spark, {}), folder, wh).collect() == list(second.values())


def test_files_of_one_month_have_keys_of_their_own(spark, scratch):
    names = ["yellow_tripdata_2022-03.parquet", "airport_2022-03.parquet", "no month"]
    rows = [trip("2022-03-10 10:00:00", "2022-03-10 10:20:00", 3.0, 20.0, source_file=name) for name in names for _ in range(3)]
    wh = Warehouse(f"{scratch}/wh")
    source = read_trip_table(spark, write_table(trip_table(spark, rows), scratch, "trips"))
    loads.full_rebuild(spark, source.where(F.col("source_file") != names[1]), wh, register=False)
    before = {(r["source_file"], r["trip_id"]) for r in read_trusted(spark, wh).collect()}
    loads.reload_files(spark, source.where(F.col("source_file") != names[0]), wh, register=False)
    after = {(r["source_file"], r["trip_id"]) for r in read_trusted(spark, wh).collect()}
    assert len({key for _, key in after}) == 9 and before < after


def test_file_numbers_stay(spark, scratch):
    path = f"{scratch}/numbers"
    assert file_numbers(spark, path, []).count() == 0
    first = {tuple(r) for r in file_numbers(spark, path, ["b", "a"]).collect()}
    assert first == {("a", 1), ("b", 2)}
    assert {tuple(r) for r in file_numbers(spark, path, ["0", "a"]).collect()} == first | {("0", 3)}


def answers_without(raw, left_out):
    """The answers from a run of its own over the rows that pass the other rules."""
    kept = raw.where(rules.all_rules(DEFAULT_RULES, [n for n in range(1, 9) if n != left_out]))
    trips = cast_trusted(kept.withColumn("trip_id", F.lit(None).cast("long")), with_ids=False)
    stats = distance_summary(trips, with_km=False).first().asDict()
    day = F.lit(DEFAULT_RULES.reference_day)
    on_day = trips.where((F.col("start_date") == day) & (F.col("end_date") == day)).count()
    longest = trips.orderBy(F.desc("distance_miles"), "start_ts").select("start_date").first()
    return {"left_out_rule": left_out, "started_and_ended": on_day, "longest_day": longest and longest[0], **stats}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
def test_answers_without_a_rule_match_runs_of_their_own(spark, data_root, folder):
    if folder:
        raw = to_raw(spark.read.parquet(f"{data_root}/{folder}/trip_records.parquet"))
    else:
        raw = to_raw(trip_table(spark, []))
    found = [r.asDict() for r in answer_sensitivity(raw).orderBy("left_out_rule").collect()]
    assert found == [answers_without(raw, rule) for rule in range(9)]
    assert found[1] == {**found[0], "left_out_rule": 1} and found[2] == {**found[0], "left_out_rule": 2}
