"""Date ranges, and the default analysis periods around the launch of the new recommenders."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A period cannot end ({self.last}) before it starts ({self.first})."
            )

    @classmethod
    def starting(cls, start_date: date, days: int) -> "Period":
        return cls(start_date, start_date + timedelta(days=days - 1))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.days)]

    def following(self, days: int | None = None) -> "Period":
        """Return the period immediately after this one, of the same length unless `days` is set."""
        return Period.starting(self.last + timedelta(days=1), days or self.days)

    def covers(self, date_col: str = "event_date") -> Column:
        """Return a range predicate on `date_col` that can be pushed down to Parquet scans."""
        return col(date_col).between(self.first, self.last)


@dataclass(frozen=True)
class Comparison:
    """The baseline and current periods compared by a before-and-after metric."""

    baseline: Period
    current: Period

    def __post_init__(self) -> None:
        if (
            self.baseline.first <= self.current.last
            and self.current.first <= self.baseline.last
        ):
            raise ValueError("The baseline and current periods must not overlap.")

    @property
    def phases(self) -> dict[str, Period]:
        return {"baseline": self.baseline, "current": self.current}

    @property
    def span(self) -> Period:
        """The date range covering both periods and any days between them."""
        periods = self.phases.values()
        return Period(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )

    def first_churn_period(self, days: int = 30) -> Period:
        """Return the first of the three consecutive, equal-length periods used to track churn."""
        return Period.starting(self.baseline.first, days)

    def covers(self, date_col: str = "event_date") -> Column:
        return self.baseline.covers(date_col) | self.current.covers(date_col)


# The 45 days before the new recommenders went live, and the 45 days starting on launch day.
LAUNCH_COMPARISON = Comparison(
    baseline=Period(date(2025, 1, 1), date(2025, 2, 14)),
    current=Period(date(2025, 2, 15), date(2025, 3, 31)),
)

FIRST_CHURN_PERIOD = LAUNCH_COMPARISON.first_churn_period()

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 3, 18)
