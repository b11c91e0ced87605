"""Derived trip measures: calendar days, kilometres, minutes and typed amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import KM_PER_MILE
from tripmart.functions.exact import (
    elapsed_micros,
    exact_decimal,
    fixed_point,
    from_hundredths,
    half_up_div,
    round_ratio,
)

MICROS_PER_MINUTE = 60_000_000
MONEY_TYPE = "decimal(10,2)"


def calendar_day(ts: Column) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return ts.cast("date")


# Thousandths of a mile below this keep every product here inside 64 bits.
FAST_MILLI_LIMIT = 1_000_000_000_000
# Elapsed microseconds below this keep 200 x elapsed inside 64 bits.
FAST_MICROS_LIMIT = 40_000_000_000_000_000


def miles_2dp(distance: Column) -> Column:
    """Distance rounded half away from zero to 2 places."""
    k, ok = fixed_point(distance, 3)
    fast = from_hundredths(half_up_div(k, 10))
    return F.when(ok & (F.abs(k) < FAST_MILLI_LIMIT), fast).otherwise(distance.cast("decimal(10,2)"))


def km_2dp(distance: Column, factor: Decimal = KM_PER_MILE) -> Column:
    """Kilometres from the unrounded miles, rounded to 2 places (1.005 mi gives 1.62 km).

    For distances with at most 3 decimals the product is formed in whole
    numbers: hundredths of a km = thousandths of a mile x factor x 10^-1.
    """
    k, ok = fixed_point(distance, 3)
    scaled_factor, scale = factor.scaleb(6), 10**7  # 1.609344 -> 1609344 / 10^6
    exact_path = F.round(exact_decimal(distance, 30, 15) * F.lit(factor), 2).cast("decimal(10,2)")
    if scaled_factor != scaled_factor.to_integral_value():
        return exact_path
    fast = from_hundredths(half_up_div(k * F.lit(int(scaled_factor)), scale))
    return F.when(ok & (F.abs(k) < FAST_MILLI_LIMIT), fast).otherwise(exact_path)


def minutes_2dp(start: Column, end: Column) -> Column:
    """Elapsed wall-clock minutes rounded half away from zero to 2 places."""
    micros = elapsed_micros(start, end)
    fast = from_hundredths(half_up_div(micros * 100, MICROS_PER_MINUTE))
    slow = round_ratio(micros, MICROS_PER_MINUTE, 2, 10)
    return F.when(F.abs(micros) < FAST_MICROS_LIMIT, fast).otherwise(slow)


def whole_short(c: Column) -> Column:
    """A code or count rounded half away from zero to a whole number, as smallint."""
    return F.when(F.rint(c) == c, c).otherwise(F.round(c, 0)).cast("short")


# Smallest magnitude whose 2-place rounding no longer fits decimal(10,2).
MONEY_OVERFLOW = 99_999_999.995


def money_2dp(c: Column) -> Column:
    """An amount as decimal(10,2); one that does not fit fails the job.

    The check is part of the amount itself, so every report that reads the
    amount makes it, whatever other columns are pruned.  Amounts in whole
    cents take the 64-bit path; others are cast, which rounds the double's
    shortest decimal form half up in one step.
    """
    k, ok = fixed_point(c, 2)
    value = F.when(ok, from_hundredths(k, 12)).otherwise(c.try_cast("decimal(12,2)"))
    too_large = F.raise_error(F.lit("an amount does not fit decimal(10,2)")).cast(MONEY_TYPE)
    return F.when(F.abs(c) < F.lit(MONEY_OVERFLOW), value.cast(MONEY_TYPE)).when(c.isNotNull(), too_large)
