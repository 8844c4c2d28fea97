"""Calendar months, the granularity at which trips are delivered, loaded and replaced."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple


class Month(NamedTuple):
    """A calendar month, formatted as ``YYYY-MM``."""

    year: int
    month: int

    @classmethod
    def parse(cls, label: str) -> "Month":
        parsed = datetime.strptime(label, "%Y-%m")
        return cls(parsed.year, parsed.month)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def following(self) -> "Month":
        return Month(self.year + self.month // 12, self.month % 12 + 1)

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day of the next month."""
        return self.following().start


@dataclass(frozen=True)
class Period:
    """An inclusive range of months from ``first`` to ``last``."""

    first: Month
    last: Month

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts in {self.first}, after its end in {self.last}"
            )

    @classmethod
    def parse(cls, first: str, last: str) -> "Period":
        return cls(Month.parse(first), Month.parse(last))

    def __iter__(self) -> Iterator[Month]:
        month = self.first
        while month <= self.last:
            yield month
            month = month.following()

    @property
    def start(self) -> date:
        return self.first.start

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the period."""
        return self.last.end

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def extended_to(self, months: Iterable[Month]) -> "Period":
        """Return the shortest period that covers both this period and the given months."""
        required_months = [self.first, self.last, *months]
        return Period(min(required_months), max(required_months))


DEFAULT_PERIOD = Period(Month(2023, 1), Month(2024, 12))
# The warehouse's established cut-off. It affects only this day, regardless of the months loaded.
DEFAULT_CUT_OFF = datetime(2024, 12, 31)
