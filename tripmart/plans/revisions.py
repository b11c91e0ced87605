"""How the published answers stood after each delivery of the year.

Every delivery leaves a small table of its trips' distances. The answers after any delivery are added up from the
tables of those that counted by then, so a further delivery reads no trips but its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.operators.sensitivity import answers_by
from tripmart.operators.trusted import to_trusted
from tripmart.plans.warehouse import Warehouse, exists
from tripmart.sources.conform import to_raw

SCHEMA = "delivery int, kind string, source_file string, distance_miles decimal(10,2), _n long, _on_day long, _first_day date"
#: Deliveries of this kind replace all rows of their file that came before; others add theirs.
CORRECTED = "corrected"


def record_deliveries(spark: SparkSession, wh: Warehouse, kind: str, source: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> None:
    """Record each file in ``source`` as one more delivery, in order of their names."""
    path = wh.path("loads", "deliveries")
    last = spark.read.schema(SCHEMA).parquet(path).agg(F.max("delivery")).first()[0] if exists(spark, path) else 0
    files = sorted(r[0] for r in source.select("source_file").distinct().collect())
    numbered = spark.createDataFrame([(number, kind, name) for number, name in enumerate(files, (last or 0) + 1)], "delivery int, kind string, source_file string")
    on_day = (F.col("start_date") == F.lit(cfg.reference_day)) & (F.col("end_date") == F.lit(cfg.reference_day))
    distances = to_trusted(to_raw(source), cfg, with_ids=False).groupBy("source_file", "distance_miles").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(on_day).alias("_on_day"), F.min("start_date").alias("_first_day")
    )
    # A row per delivered file at least, also if none of its trips is trusted.
    numbered.join(distances, "source_file", "left").select(*[part.split()[0] for part in SCHEMA.split(", ")]).write.mode("append").parquet(path)


def answer_revisions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The answers after each recorded delivery, over the trips that counted then."""
    distances = spark.read.schema(SCHEMA).parquet(wh.path("loads", "deliveries"))
    deliveries = distances.select("delivery", "kind", "source_file").distinct()
    later = Window.partitionBy("source_file").orderBy("delivery").rowsBetween(1, Window.unboundedFollowing)
    replaced = F.min(F.when(F.col("kind") == CORRECTED, F.col("delivery"))).over(later)
    last = deliveries.agg(F.max("delivery")).first()[0] or 0
    spans = deliveries.select("delivery", F.coalesce(replaced - 1, F.lit(last)).alias("until"))
    counted = distances.where("_n > 0").join(spans, "delivery").withColumn("delivery", F.explode(F.sequence("delivery", "until")))
    answers = answers_by(counted, "delivery")
    return deliveries.join(answers, "delivery", "left").select(
        "delivery", "kind", "source_file", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("trips", "started_and_ended")],
        "longest_day", "mean_miles", "median_miles",
    )
