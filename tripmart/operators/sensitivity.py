"""How the published answers change when one plausibility rule is left out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.functions import rules
from tripmart.functions.measures import calendar_day, miles_2dp
from tripmart.operators.percentiles import summarise_cumulative, with_cumulative_counts
from tripmart.operators.stats import summary_expressions


def failed_rules(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """The rules a raw row fails, a bit each; rule 1 is the lowest."""
    bits = [F.when(rules.holds(r.predicate(cfg)), 0).otherwise(1 << (r.number - 1)) for r in rules.RULES]
    return reduce(Column.__add__, bits)


def answers_by(distances: DataFrame, group: str) -> DataFrame:
    """The answers for each value of ``group``, from rows of distances.

    A row stands for ``_n`` trips of ``distance_miles``, of which ``_on_day`` started and ended on the reference
    day and the first started on ``_first_day``.
    """
    added = distances.groupBy(group, "distance_miles").agg(
        F.sum("_n").alias("_n"), F.sum("_on_day").alias("_on_day"), F.min("_first_day").alias("_first_day")
    )
    _, totals, columns = summary_expressions((group,), with_km=False, with_quartiles=True)
    totals = [*totals, F.sum("_on_day").alias("started_and_ended"), F.max_by("_first_day", "distance_miles").alias("longest_day")]
    summed = summarise_cumulative(with_cumulative_counts(added, "distance_miles", (group,)), (group,), totals)
    return summed.select(*columns, "started_and_ended", "longest_day")


def answer_sensitivity(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The four answers with all rules (``left_out_rule`` 0) and with each rule left out in turn.

    A row that fails one rule counts only where that rule is left out, and one that fails more never
    counts. So the rows are read once and reduced to a table of distances, which is small enough to be used nine times.
    """
    failed = raw.withColumn("_failed", failed_rules(cfg)).where(F.bit_count("_failed") <= 1)
    start, end = calendar_day(F.col(rules.START)), calendar_day(F.col(rules.END))
    on_day = (start == F.lit(cfg.reference_day)) & (end == F.lit(cfg.reference_day))
    distances = failed.groupBy("_failed", miles_2dp(F.col(rules.DISTANCE)).alias("distance_miles")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(on_day).alias("_on_day"), F.min(start).alias("_first_day")
    )
    only = F.when(F.col("_failed") > 0, F.array((F.log2("_failed") + 1).cast("int")))
    left_out = distances.select(F.explode(F.coalesce(only, F.sequence(F.lit(0), F.lit(len(rules.RULES))))).alias("left_out_rule"), "*")
    answers = answers_by(left_out, "left_out_rule")
    every = raw.sparkSession.range(len(rules.RULES) + 1).select(F.col("id").cast("int").alias("left_out_rule"))
    return every.join(answers, "left_out_rule", "left").select(
        "left_out_rule", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in ("trips", "started_and_ended")], "longest_day",
        "mean_miles", "stddev_miles", "min_miles", "q1_miles", "median_miles", "q3_miles", "max_miles",
    )
