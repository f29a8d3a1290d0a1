"""Selection of the series to process in a run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSelection:
    """Selects all series (the default), a single series, or those in a DataFrame's ``series_id`` column."""

    series_id: int | None = None
    listed: DataFrame | None = None

    @property
    def is_everything(self) -> bool:
        """Whether all series are selected."""
        return self.series_id is None and self.listed is None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to the selected series. DataFrames without a ``series_id`` column are returned unchanged."""
        if self.is_everything or "series_id" not in df.columns:
            return df
        if self.series_id is not None:
            df = df.filter(F.col("series_id") == self.series_id)
        if self.listed is not None:
            df = df.join(self.listed, "series_id", "left_semi").select(*df.columns)
        return df
