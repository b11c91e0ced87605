"""The answers after each delivery equal those over the trips that counted then."""

import os

from pyspark.sql import functions as F

from tripmart.operators.stats import distance_summary
from tripmart.plans import loads, stored
from tripmart.plans.inputs import LATE_TABLE, REDELIVERY_TABLE, trusted_trips


def test_answers_after_each_delivery(spark, data_root, monkeypatch):
    data_dir, built = os.path.join(data_root, "sf0.001"), []
    monkeypatch.setattr(stored, "new_warehouse", lambda spark, purpose, new=stored.new_warehouse: built.append(new(spark, purpose)) or built[-1])
    found = stored.answer_revisions(spark, data_dir).orderBy("delivery").collect()
    assert [r["delivery"] for r in found] == list(range(1, len(found) + 1))
    trips = {kind: trusted_trips(spark, data_dir, table).cache() for kind, table in (("first", "trip_records"), ("late", LATE_TABLE), ("corrected", REDELIVERY_TABLE))}
    for step in (0, 11, 12, len(found) - 2, len(found) - 1):
        now: dict[str, list[str]] = {}
        for row in found[: step + 1]:
            now[row["source_file"]] = [row["kind"]] if row["kind"] == "corrected" else [*now.get(row["source_file"], []), row["kind"]]
        parts = [trips[kind].where(F.col("source_file").isin([f for f, kinds in now.items() if kind in kinds])) for kind in trips]
        present = parts[0].unionByName(parts[1]).unionByName(parts[2])
        stats, longest = distance_summary(present).first(), present.orderBy(F.desc("distance_miles"), "start_date").first()
        assert [found[step][name] for name in ("trips", "mean_miles", "median_miles", "longest_day")] == [
            stats["trips"], stats["mean_miles"], stats["median_miles"], longest["start_date"],
        ]
        assert found[step]["started_and_ended"] == present.where("start_date = '2022-06-17' and end_date = '2022-06-17'").count()
    layers = {name: df.drop("computed_at").collect() for name, df in loads.refined_tables(spark, built[0]).items()}
    assert layers["distance_stats"][0]["trips"] == found[-1]["trips"]
    assert spark.read.parquet(built[0].refined("distance_stats")).drop("computed_at").collect() == layers["distance_stats"]
