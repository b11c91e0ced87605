"""Thresholds, period and reference day, kept in one frozen configuration."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

# Miles to kilometres, the international mile.
KM_PER_MILE = Decimal("1.609344")


@dataclass(frozen=True)
class RuleConfig:
    """Parameters of the eight plausibility rules and of the day report.

    The rules are applied to raw, unrounded values.  Times are wall-clock
    values without a zone, so no daylight-saving shift ever applies.
    """

    period_start: datetime = datetime(2022, 1, 1)
    period_end: datetime = datetime(2023, 1, 1)
    max_miles: Decimal = Decimal("1000")
    min_seconds: int = 60
    max_seconds: int = 86_400
    max_mph: Decimal = Decimal("100")
    reference_day: date = date(2022, 6, 17)
    quartile_probs: tuple[float, ...] = field(default=(0.25, 0.5, 0.75))


DEFAULT_RULES = RuleConfig()
