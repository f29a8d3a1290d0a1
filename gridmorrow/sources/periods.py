"""Date range filters that prune a query's input before any shuffle."""

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock

# Maximum date ranges per scan. Above this, the closest ranges are merged and their gaps are also read.
MAX_RANGES = 24


class DayRange(NamedTuple):
    """An inclusive range of local dates, with the min and max series IDs that need it. None means unbounded."""

    first: dt.date
    last: dt.date | None = None
    lowest_id: int | None = None
    highest_id: int | None = None


def merge_ranges(ranges: Iterable[DayRange], min_gap: int = 0) -> list[DayRange]:
    """Merge bounded ranges into at most ``MAX_RANGES`` ranges separated by more than ``min_gap`` days."""
    ordered = sorted(ranges)
    running_max_ends = accumulate((day_range.last for day_range in ordered), max)
    gaps = [
        ((day_range.first - end).days - 1, i)
        for i, (end, day_range) in enumerate(zip(running_max_ends, ordered[1:]), 1)
    ]
    split_indices = sorted(
        i for gap, i in sorted(gaps, reverse=True)[: MAX_RANGES - 1] if gap > min_gap
    )
    groups = (
        zip(*ordered[start:stop])
        for start, stop in pairwise([0, *split_indices, len(ordered)])
        if stop
    )
    return [
        DayRange(min(starts), max(ends), min(min_ids), max(max_ids))
        for starts, ends, min_ids, max_ids in groups
    ]


def _midnight_utc(day: dt.date) -> Column:
    return clock.midnight_utc(F.lit(day))


@dataclass(frozen=True)
class Periods:
    """A filter on ranges of local dates. Matches all dates by default.

    ``ranges`` cover the dates needed by any series and are pushed down to the file scans.
    ``per_series`` further restricts each series to the ranges in its ``own`` column. ``lead_in``
    is the number of lookback days added before each range.
    """

    ranges: tuple[DayRange, ...] = ()
    per_series: DataFrame | None = None
    lead_in: int = 0

    @classmethod
    def since(cls, day: dt.date) -> "Periods":
        """Create an open-ended period starting on ``day``."""
        return cls((DayRange(day),))

    @classmethod
    def of_series(
        cls, bounds: DataFrame, ranges: list[tuple[Column, Column]], few_series: bool
    ) -> "Periods":
        """Create periods by evaluating ``ranges`` on a materialized table with one row per series.

        A stale series adds only its own ranges to the scans, not the time elapsed since then.
        One range is collected per start date, so the count scales with dates rather than series.
        The per-series ranges are also broadcast, but only if ``few_series`` is true.
        """
        range_array = F.array(
            *(
                F.struct(start.alias("first"), end.alias("last"))
                for start, end in ranges
            )
        )
        per_series = bounds.select(
            F.col("series_id").alias("ranged_id"), F.explode(range_array).alias("own")
        )
        agg_exprs = F.max("own.last"), F.min("ranged_id"), F.max("ranged_id")
        merged = merge_ranges(
            DayRange(*row)
            for row in per_series.groupBy("own.first").agg(*agg_exprs).collect()
        )
        return cls(tuple(merged), F.broadcast(per_series) if few_series else None)

    def with_lead_in(self, days: int) -> "Periods":
        """Return a copy with each range starting ``days`` days earlier."""
        return replace(self, lead_in=self.lead_in + days)

    def days(self, df: DataFrame, day: str = "day_local", margin: int = 0) -> DataFrame:
        """Filter to rows whose ``day`` column is within ``margin`` days of the periods."""
        return self._keep(df, F.col(day), F.lit, F.col(day), margin)

    def instants(self, df: DataFrame) -> DataFrame:
        """Filter on ``ts_utc``, padding each range by one UTC day at both ends to cover any time zone."""
        return self._keep(
            df, F.col("ts_utc"), _midnight_utc, clock.to_utc_date("ts_utc"), margin=1
        )

    def _keep(
        self,
        df: DataFrame,
        time_col: Column,
        start_of_day: Callable[[dt.date], Column],
        day: Column,
        margin: int,
    ) -> DataFrame:
        lookback_days = self.lead_in + margin

        def build_predicate(day_range: DayRange) -> Column:
            predicate = time_col >= start_of_day(
                day_range.first - dt.timedelta(days=lookback_days)
            )
            if day_range.last is not None:
                predicate &= time_col < start_of_day(
                    day_range.last + dt.timedelta(days=margin + 1)
                )
            if day_range.lowest_id is not None:
                predicate &= F.col("series_id").between(
                    day_range.lowest_id, day_range.highest_id
                )
            return predicate

        if self.ranges:
            df = df.filter(
                reduce(
                    or_,
                    map(
                        build_predicate,
                        merge_ranges(self.ranges, min_gap=lookback_days + margin),
                    ),
                )
            )
        if self.per_series is None:
            return df
        in_series_range = day.between(
            F.date_sub("own.first", lookback_days), F.date_add("own.last", margin)
        )
        return df.join(
            self.per_series,
            (F.col("series_id") == F.col("ranged_id")) & in_series_range,
            "left_semi",
        )
