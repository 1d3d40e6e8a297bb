"""Trading calendar lookups."""

import json
from collections.abc import Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, from_json, get, greatest, least, lit, when


def _array_literal(values: list, element_type: str) -> Column:
    # ``F.lit(list)`` makes one JVM call per element; this expression is constant-folded to the same literal.
    return from_json(lit(json.dumps(values, default=str)), f"array<{element_type}>")


class TradingCalendar:
    """A calendar of trading days. The market is treated as closed on any unlisted date.

    The calendar has one entry per day regardless of the number of funds, so it is embedded in the query plan as
    array literals. Each lookup is then an array access instead of a range join.
    """

    def __init__(self, open_days: Iterable[date]):
        self.open_days = sorted(set(open_days))
        self._first = self.open_days[0] if self.open_days else date(1970, 1, 1)
        open_offsets = {(day - self._first).days for day in self.open_days}
        all_offsets = range(max(open_offsets, default=0) + 1)
        self._counts_before = list(
            accumulate((offset in open_offsets for offset in all_offsets), initial=0)
        )

    @classmethod
    def from_table(cls, market_days: DataFrame) -> "TradingCalendar":
        """Load the calendar from a table that is unique by ``date`` and has an ``is_open`` flag."""
        return cls(
            row.date for row in market_days.filter("is_open").select("date").collect()
        )

    def _count_before(self, day: Column, shift: int = 0) -> Column:
        """Count the trading days before the date ``shift`` calendar days after ``day``."""
        offset = datediff(day, lit(self._first)) + shift
        clamped_offset = least(
            greatest(offset, lit(0)), lit(len(self._counts_before) - 1)
        )
        return when(
            day.isNotNull(),
            get(_array_literal(self._counts_before, "int"), clamped_offset),
        )

    def count_between(self, start_date: Column, end_date: Column) -> Column:
        """Count the trading days from ``start_date`` to ``end_date`` inclusive, or return 0 if either is null."""
        return greatest(
            self._count_before(end_date, shift=1) - self._count_before(start_date),
            lit(0),
        )

    def days_between(self, start_date: Column, end_date: Column) -> Column:
        """Return the trading days from ``start_date`` to ``end_date`` inclusive, as a sorted array."""
        trading_days = _array_literal(self.open_days, "date")
        return F.slice(
            trading_days,
            self._count_before(start_date) + 1,
            self.count_between(start_date, end_date),
        )

    def is_open(self, day: Column) -> Column:
        """Return whether the market is open on ``day``."""
        return self.count_between(day, day) == 1
