"""Running reports over arriving trip rows: daily series, day activity, volume, discards.

State holds exact sums per key (days, or files and rules), so results are
exact at any time and late rows simply update their day.  After each batch
the whole (bounded) result is republished, which makes a replayed batch
harmless.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.functions import rules
from tripmart.functions.exact import WHOLE, cents, round_ratio
from tripmart.operators.reports import volume_from_counts
from tripmart.operators.trusted import to_trusted
from tripmart.sources.conform import to_raw


def raw_of(stream: DataFrame) -> DataFrame:
    return to_raw(stream.drop("_file", "_row"))


def daily_sums(stream: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    trusted = to_trusted(raw_of(stream), cfg, with_ids=False)
    return trusted.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(cents(F.col("distance_miles"))).cast(WHOLE).alias("_s_miles"),
        F.sum("distance_miles").alias("_miles"),
        F.sum(cents(F.col("duration_minutes"))).cast(WHOLE).alias("_s_minutes"),
        F.sum("total_amount").alias("_revenue"),
    )


def finish_daily(sums: DataFrame) -> DataFrame:
    n100 = F.col("_cnt").cast(WHOLE) * 100
    return sums.select(
        F.col("start_date").alias("date"),
        F.col("_cnt").cast("long").alias("trips"),
        round_ratio(F.col("_s_miles"), n100, 4, 14).alias("mean_distance_miles"),
        F.col("_miles").cast("decimal(20,2)").alias("total_distance_miles"),
        round_ratio(F.col("_s_minutes"), n100, 2, 12).alias("mean_duration_minutes"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def day_sums(stream: DataFrame, day: date, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    trusted = to_trusted(raw_of(stream), cfg, with_ids=False)
    d = F.lit(day)
    s = F.col("start_date") == d
    e = F.col("end_date") == d
    return trusted.filter(s | e).agg(
        F.count_if(s).alias("started"), F.count_if(e).alias("ended"), F.count_if(s & e).alias("started_and_ended")
    )


def finish_day(day: date):
    def finish(sums: DataFrame) -> DataFrame:
        return sums.select(
            F.lit(day).alias("reference_date"),
            F.coalesce("started", F.lit(0)).cast("long").alias("started"),
            F.coalesce("ended", F.lit(0)).cast("long").alias("ended"),
            F.coalesce("started_and_ended", F.lit(0)).cast("long").alias("started_and_ended"),
            F.current_timestamp().alias("computed_at"),
        )

    return finish


def volume_sums(stream: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    return raw_of(stream).agg(
        F.count(F.lit(1)).alias("_raw"), F.count_if(rules.all_rules(cfg)).alias("_trusted")
    )


def finish_volume(sums: DataFrame) -> DataFrame:
    return sums.select(*volume_from_counts(F.col("_raw"), F.col("_trusted")))


def discard_sums(stream: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    tagged = raw_of(stream).withColumn("first_rule", rules.first_failed_rule(cfg))
    return tagged.filter(F.col("first_rule").isNotNull()).groupBy("source_file", "first_rule").agg(
        F.count(F.lit(1)).alias("discarded")
    )


def finish_identity(sums: DataFrame) -> DataFrame:
    return sums


def start_report(
    sums: DataFrame,
    finish,
    table_path: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``finish(sums)`` published at ``table_path``, rewritten whole after every batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).repartition(1).write.mode("overwrite").parquet(table_path)

    w = (
        sums.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
