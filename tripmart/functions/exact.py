"""Exact decimal arithmetic as JVM-side column expressions.

Spark rounds decimals half up (away from zero) and reads a double at its
shortest decimal form, so ``cast(1.005 as decimal(10,2))`` is 1.01.  Ratios
are rounded with integral division so that no intermediate rounding can move
a value across a half-way point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def col_or_lit(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def nan_to_null(c: Column) -> Column:
    """A double column with NaN read as NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def exact_decimal(c: Column, precision: int = 30, scale: int = 15) -> Column:
    """The double's shortest decimal form as a wide decimal; NULL if it cannot be held."""
    return c.try_cast(f"decimal({precision},{scale})")


def int_div(num: Column, den: Column) -> Column:
    """Integral quotient of two whole numbers, computed without rounding."""
    return F.call_function("div", num.cast(WHOLE), den.cast(WHOLE))


def round_ratio(num, den, places: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are whole-number columns (or ints) and ``den`` is
    positive.  NULL when ``den`` is zero or either side is NULL.
    """
    n = col_or_lit(num).cast(WHOLE)
    d = col_or_lit(den).cast(WHOLE)
    scale = F.lit(10**places).cast(WHOLE)
    twice = F.abs(n) * scale * F.lit(2).cast(WHOLE) + d
    q = int_div(twice, d * F.lit(2).cast(WHOLE)).cast(WHOLE)
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed.cast(f"decimal(38,{places})") / F.lit(10**places)).cast(
        f"decimal({precision},{places})"
    )
    return F.when(d != 0, value)


def fixed_point(c: Column, scale: int) -> tuple[Column, Column]:
    """``(k, ok)``: when ``ok``, the double's shortest decimal form is exactly ``k / 10**scale``.

    ``ok`` holds when ``rint(c * 10**scale) / 10**scale`` gives back the same
    double and the result is below 2**53.  Below 2**53 two decimals with at
    most ``scale`` places never share a double, so the shortest form of
    ``c`` is that decimal.  This lets common values (amounts in cents,
    distances in thousandths) skip the double-to-text conversion that an
    exact decimal cast performs; other values must take the decimal path.
    """
    factor = float(10**scale)
    scaled = F.rint(c * F.lit(factor))
    ok = F.coalesce((scaled / F.lit(factor) == c) & (F.abs(scaled) < F.lit(float(2**53))), F.lit(False))
    return scaled.cast("long"), ok


def half_up_div(num: Column, den: int) -> Column:
    """``num / den`` rounded half away from zero, for whole numbers well inside 64 bits."""
    q = F.call_function("div", F.abs(num) * 2 + F.lit(den), F.lit(2 * den).cast("long"))
    return F.when(num < 0, -q).otherwise(q)


def from_hundredths(k: Column, precision: int = 10) -> Column:
    """A whole number of hundredths as decimal(precision, 2), in 64-bit decimal arithmetic."""
    return (k.cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``; no zone, no DST shift.

    Subtracting two wall-clock timestamps gives a day-time interval computed
    without any zone, so 02:56 to 03:06 on a spring-forward night is ten
    minutes whatever the session's time zone (``timestampdiff`` would consult
    the zone there).
    """
    return ((end - start).cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def cents(c: Column) -> Column:
    """A 2-place decimal as its whole number of hundredths."""
    return (c * 100).cast(WHOLE)


def sqrt_rounded(numerator: Column, denominator: Column, places: int) -> Column:
    """``sqrt(numerator / denominator)`` rounded half up to ``places`` decimals."""
    root = F.sqrt(numerator.cast("double") / denominator.cast("double"))
    return F.round(root, places).cast(f"decimal(38,{places})")
