"""Windows over the days of a series that never put a whole series into one task.

Each series' history is partitioned into blocks of ``BLOCK_DAYS``. Rows from neighbouring days are
replicated into every block whose window frames include them, so results are exact and the window
partition size is bounded regardless of history length. All windows share a single shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmorrow.session import estimate_num_partitions

BLOCK, DAY_NO = "_block", "_day_no"
BLOCK_DAYS = 1000


@dataclass(frozen=True)
class DayBlocks:
    """Block partitioning on the date column ``day``, for windows that look ``back`` and ``ahead`` days."""

    day: str
    back: int
    ahead: int = 0

    def _block(self, offset_days: int = 0) -> Column:
        # Stagger block boundaries by series so the replication cost doesn't all fall on one date.
        series_offset = F.pmod(F.hash("series_id"), BLOCK_DAYS)
        return F.floor(
            (F.unix_date(self.day) + series_offset + offset_days) / BLOCK_DAYS
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by series and block, replicating each row to every block whose windows need it."""
        block_ids = F.explode(
            F.sequence(self._block(-self.ahead), self._block(self.back))
        )
        partitioned = rows.withColumn(BLOCK, block_ids).repartition(
            estimate_num_partitions(rows), "series_id", BLOCK
        )
        return partitioned.withColumn(DAY_NO, F.unix_date(self.day))

    @property
    def day_key(self) -> list[str]:
        """The grouping key for aggregating the output of ``spread`` by day without another shuffle."""
        return ["series_id", BLOCK, DAY_NO, self.day]

    def window(self, first: int, last: int, *partition_cols: str) -> WindowSpec:
        """Return a range window over calendar days D+first through D+last. Missing days don't extend it."""
        if first < -self.back or last > self.ahead:
            raise ValueError(f"days {first} to {last} lie outside the reach of {self}")
        partition = Window.partitionBy("series_id", BLOCK, *partition_cols)
        return partition.orderBy(DAY_NO).rangeBetween(first, last)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Drop the replicated rows and helper columns after the windows are computed."""
        return rows.filter(F.col(BLOCK) == self._block()).drop(BLOCK, DAY_NO)
