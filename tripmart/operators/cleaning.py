"""Discards: first failing rule, rule-by-rule counts and the speed outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.functions import rules
from tripmart.functions.exact import elapsed_micros, exact_decimal
from tripmart.schema import RAW_DATA_NAMES


def for_source(df: DataFrame, files: list[str]) -> DataFrame:
    """Rows delivered in one of ``files``; on a table partitioned by file this prunes partitions."""
    return df.filter(F.col("source_file").isin(list(files)))


def with_first_rule(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    return raw.withColumn("first_rule", rules.first_failed_rule(cfg))


def discarded_rows(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Raw rows failing any rule, tagged with the first rule they fail."""
    tagged = with_first_rule(raw, cfg)
    return tagged.filter(F.col("first_rule").isNotNull()).select(
        "first_rule", *RAW_DATA_NAMES, "source_file"
    )


def discards_by_rule(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Discard reason log: rows per source file and first failing rule."""
    tagged = with_first_rule(raw, cfg).filter(F.col("first_rule").isNotNull())
    return tagged.groupBy("source_file", "first_rule").agg(F.count(F.lit(1)).alias("discarded"))


def rule_split(raw: DataFrame, rule_name: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Rows per source file kept and dropped by one rule alone."""
    keep = rules.holds(rules.RULES_BY_NAME[rule_name].predicate(cfg))
    return raw.groupBy("source_file").agg(
        F.count_if(keep).alias("kept"), F.count_if(~keep).alias("dropped")
    )


def speed_rule_candidates(raw: DataFrame, cfg: RuleConfig = DEFAULT_RULES, top: int = 20) -> DataFrame:
    """The fastest rows that pass rules 1-7, with their exact speed to 2 places.

    Ordering uses the exact speed; the top-``top`` selection runs as a
    per-partition top-k and a small merge, never a global sort.
    """
    passing = raw.filter(rules.all_rules(cfg, numbers=range(1, 8)))
    micros = elapsed_micros(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    miles = exact_decimal(F.col("trip_distance"), 24, 12)
    speed = (miles * F.lit(3600 * 10**6)).cast("decimal(38,12)") / micros.cast("decimal(20,0)")
    ranked = passing.select(
        "source_file",
        F.col("tpep_pickup_datetime").alias("start_ts"),
        F.col("tpep_dropoff_datetime").alias("end_ts"),
        "trip_distance",
        "total_amount",
        speed.alias("_speed"),
    )
    order = [
        F.desc("_speed"),
        F.asc("start_ts"),
        F.asc("end_ts"),
        F.asc("trip_distance"),
        F.asc_nulls_first("total_amount"),
        F.asc("source_file"),
    ]
    top_rows = ranked.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return top_rows.select(
        F.row_number().over(w).alias("rank"),
        "source_file",
        "start_ts",
        "end_ts",
        "trip_distance",
        "total_amount",
        F.round(F.col("_speed"), 2).cast("decimal(12,2)").alias("mph"),
    )
