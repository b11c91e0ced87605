"""The eight plausibility rules as named column predicates over raw rows.

Each rule reads raw, unrounded values.  A predicate that is NULL counts as a
failure; :func:`holds` turns NULL into false where a definite answer is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.functions.exact import elapsed_micros, exact_decimal, fixed_point
from tripmart.functions.memo import per_jvm

START = "tpep_pickup_datetime"
END = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
TOTAL = "total_amount"
MICROS = 1_000_000


def ntz(value) -> Column:
    """A wall-clock timestamp literal (no zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def elapsed() -> Column:
    return elapsed_micros(F.col(START), F.col(END))


@per_jvm
def timestamps_present(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 1: start and end are both present."""
    return F.col(START).isNotNull() & F.col(END).isNotNull()


@per_jvm
def end_after_start(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 2: the trip ends strictly after it starts."""
    return F.col(END) > F.col(START)


@per_jvm
def start_in_period(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 3: the start lies in [period_start, period_end)."""
    s = F.col(START)
    return (s >= ntz(cfg.period_start)) & (s < ntz(cfg.period_end))


@per_jvm
def positive_distance(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 4: the unrounded distance is positive."""
    return F.col(DISTANCE) > 0


@per_jvm
def max_distance(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 5: the distance does not exceed the limit."""
    return F.col(DISTANCE) <= F.lit(float(cfg.max_miles))


@per_jvm
def duration_between(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 6: elapsed time within [min_seconds, max_seconds], both inclusive."""
    e = elapsed()
    return (e >= cfg.min_seconds * MICROS) & (e <= cfg.max_seconds * MICROS)


@per_jvm
def nonnegative_total(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 7: the total charged is not negative; zero stays."""
    return F.col(TOTAL) >= 0


@per_jvm
def max_speed(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Rule 8: average speed at most ``max_mph``, decided exactly.

    ``miles * 3600 <= mph * seconds`` is evaluated as
    ``miles * 3600e6 <= mph * elapsed_micros`` without division, so a zero
    duration cannot fail the job and 14.25 miles in 513 seconds passes.  A
    distance with at most 3 decimals compares in whole numbers
    (``thousandths * 3.6e6 <= mph * micros``); any other distance compares
    in wide decimals, and one too large for a decimal drops the row.
    """
    e = elapsed()
    k, ok = fixed_point(F.col(DISTANCE), 3)
    # 17 places hold every digit of a distance of a mile or more; the product needs all 38 digits.
    lhs = exact_decimal(F.col(DISTANCE), 27, 17) * F.lit(3600 * MICROS).cast("decimal(10,0)")
    rhs = (F.lit(cfg.max_mph) * e.cast("decimal(20,0)")).cast("decimal(38,17)")
    exact = lhs <= rhs
    mph = cfg.max_mph
    if mph == mph.to_integral_value() and 0 < mph <= 500:
        small = ok & (F.abs(k) < F.lit(10**12)) & (F.abs(e) < F.lit(10**16))
        exact = F.when(small, k * F.lit(3_600_000) <= F.lit(int(mph)) * e).otherwise(exact)
    return (e > 0) & exact


@dataclass(frozen=True)
class Rule:
    number: int
    name: str
    predicate: Callable[[RuleConfig], Column]


RULES: list[Rule] = [
    Rule(1, "timestamps_present", timestamps_present),
    Rule(2, "end_after_start", end_after_start),
    Rule(3, "start_in_period", start_in_period),
    Rule(4, "positive_distance", positive_distance),
    Rule(5, "max_distance", max_distance),
    Rule(6, "duration_between", duration_between),
    Rule(7, "nonnegative_total", nonnegative_total),
    Rule(8, "max_speed", max_speed),
]
RULES_BY_NAME = {r.name: r for r in RULES}


def holds(predicate: Column) -> Column:
    """True only when the predicate is true; NULL counts as a failure."""
    return F.coalesce(predicate, F.lit(False))


def all_rules(cfg: RuleConfig = DEFAULT_RULES, numbers=None) -> Column:
    """Conjunction of the rules (all eight unless ``numbers`` picks some)."""
    return _all_rules(cfg, None if numbers is None else tuple(numbers))


@per_jvm
def _all_rules(cfg: RuleConfig, numbers) -> Column:
    chosen = [r for r in RULES if numbers is None or r.number in numbers]
    cond = F.lit(True)
    for r in chosen:
        cond = cond & holds(r.predicate(cfg))
    return cond


@per_jvm
def first_failed_rule(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Number of the first rule a row fails, in rule order; NULL when all hold."""
    expr = None
    for r in RULES:
        fails = ~holds(r.predicate(cfg))
        expr = F.when(fails, F.lit(r.number)) if expr is None else expr.when(fails, F.lit(r.number))
    return expr.otherwise(F.lit(None)).cast("int")
