"""Monitoring constants and configuration: codes, scenarios, periods, windows and risk tiers."""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

# Transaction type codes used in the register.
PURCHASE = "02"
REDEMPTION = "03"
TRANSFER = "05"

# Comparison metrics: the monthly average trade and the daily maximum trade.
AVG = "avg"
PEAK = "peak"
METRICS = (AVG, PEAK)

# Risk ratings from low to high, mapped to the percentile of increases used as the alert threshold.
RISK_TIERS = {"White List": 0.95, "Standard List": 0.75, "Watch List": 0.5}
DEFAULT_RATING = "Standard List"
HIGHEST_RATING = "Watch List"
PERCENTILES = (0.5, 0.75, 0.95)

# Sentinel increase that detection assigns to activity with no history to compare against.
NO_HISTORY_INCREASE = 1_000_000.0

# Common composite keys. A holding is one holder's position in one fund.
HOLDING = ("holder_id", "fund_id")
SEGMENT_KEYS = ("qual_segment", "quant_segment")


def shift_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first}, after its end on {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"

    @classmethod
    def year_ending(cls, end_date: date) -> Period:
        return cls(shift_months(end_date, -12) + timedelta(days=1), end_date)

    @classmethod
    def days_ending(cls, end_date: date, day_count: int) -> Period:
        return cls(end_date - timedelta(days=day_count - 1), end_date)

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    def single_days(self) -> list[Period]:
        return [
            Period.days_ending(self.first + timedelta(days=offset), 1)
            for offset in range(self.day_count)
        ]

    def split(self, months: int) -> list[Period]:
        """Split the period on month boundaries into chunks of at most ``months`` calendar months."""
        if months < 1:
            raise ValueError("a piece must be at least one month long")
        chunks, start = [], self.first
        while start <= self.last:
            next_start = shift_months(start.replace(day=1), months)
            chunks.append(Period(start, min(next_start - timedelta(days=1), self.last)))
            start = next_start
        return chunks


@dataclass(frozen=True)
class Windows:
    """Lengths of the trigger window, which ends on the as-of date, and the preceding lookback window."""

    trigger_months: int = 1
    lookback_months: int = 12

    def __post_init__(self) -> None:
        if min(self.trigger_months, self.lookback_months) < 1:
            raise ValueError("both windows must be at least one month long")

    def lookback(self, as_of: date) -> Period:
        end_date = shift_months(as_of, -self.trigger_months)
        return Period(
            shift_months(end_date, -self.lookback_months) + timedelta(days=1), end_date
        )

    def reach(self, as_of_period: Period) -> Period:
        """Return the range of trade dates covered by either window for any date in ``as_of_period``."""
        return Period(self.lookback(as_of_period.first).first, as_of_period.last)


@dataclass(frozen=True)
class Scenario:
    """Trade eligibility rules: the included transaction types and the excluded subtypes of each.

    ``marker_ignores_case`` makes the exclusion of remarks with the two-letter side-pocket marker
    case-insensitive, so that it also matches words such as "dispute".
    """

    name: str
    excluded_subtypes: Mapping[str, tuple[str, ...]]
    marker_ignores_case: bool = True

    @property
    def types(self) -> tuple[str, ...]:
        return tuple(self.excluded_subtypes)

    @property
    def cash_types(self) -> tuple[str, ...]:
        return tuple(code for code in self.types if code != TRANSFER)

    @property
    def has_transfers(self) -> bool:
        return TRANSFER in self.types


# Change in behaviour (CIB) covers purchases and redemptions; segmentation also includes transfers.
CIB = Scenario("CIB", {PURCHASE: ("1", "2", "3"), REDEMPTION: ("4", "5", "6")})
ALL = Scenario("ALL", {**CIB.excluded_subtypes, TRANSFER: ("9",)})


@dataclass(frozen=True)
class Settings:
    """All parameters that affect the monitor's output. Each stage loads the year up to its end date."""

    segmentation_end: date = date(2017, 12, 31)
    calibration_end: date = date(2016, 12, 31)
    detection_end: date = date(2017, 1, 31)
    detection_day_count: int = 32
    segmentation_scenario: Scenario = ALL
    monitoring_scenario: Scenario = CIB
    windows: Windows = Windows()
    rating_column: str = "risk_rating"
    risk_tiers: Mapping[str, float] = field(default_factory=RISK_TIERS.copy)

    @property
    def segmentation_period(self) -> Period:
        return Period.year_ending(self.segmentation_end)

    @property
    def calibration_period(self) -> Period:
        return Period.year_ending(self.calibration_end)

    @property
    def detection_period(self) -> Period:
        return Period.year_ending(self.detection_end)

    @property
    def detection_days(self) -> Period:
        return Period.days_ending(self.detection_end, self.detection_day_count)

    @property
    def monitored_year(self) -> Period:
        """The year after calibration, to which the thresholds apply."""
        return Period(
            self.calibration_end + timedelta(days=1),
            shift_months(self.calibration_end, 12),
        )

    def history(self, as_of_period: Period) -> Period:
        """Return the valuation period covering every lookback of ``as_of_period``, aligned to a month start."""
        return Period(
            self.windows.reach(as_of_period).first.replace(day=1), as_of_period.last
        )

    @property
    def percentiles(self) -> tuple[float, ...]:
        return tuple(sorted(set(self.risk_tiers.values())))


DEFAULTS = Settings()
