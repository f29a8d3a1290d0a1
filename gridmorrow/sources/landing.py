"""Reader for the landing zone, which has one Parquet file or directory ``<name>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridmorrow.sources import files
from gridmorrow.sources.schemas import LANDED_SCHEMAS, create_empty_df
from gridmorrow.sources.selection import SeriesSelection

# A new deployment has no history to import, and may never have needed fallback weather data.
HISTORY_TABLES = frozenset({"backtest_forecasts", "forecast_issues", "training_runs"})
OPTIONAL_TABLES = HISTORY_TABLES | {"weather_fallback"}


@dataclass(frozen=True)
class LandingReader:
    """Reads the tables in ``folder`` with their declared schemas, filtered to the selected series."""

    spark: SparkSession
    folder: str
    selection: SeriesSelection = SeriesSelection()
    ignored: frozenset[str] = frozenset()

    def read(self, name: str) -> DataFrame:
        """Read a table in batch mode. Return an empty DataFrame if it is ``ignored``, or optional and missing."""
        path = f"{self.folder}/{name}.parquet"
        schema = LANDED_SCHEMAS[name]
        if name in self.ignored or (
            name in OPTIONAL_TABLES and not files.exists(self.spark, path)
        ):
            return create_empty_df(self.spark, StructType.fromDDL(schema))
        return self.selection.apply(self.spark.read.schema(schema).parquet(path))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(LANDED_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A plain path must be a directory, whereas a glob pattern also matches a single file.
        return self.selection.apply(reader.parquet(f"{self.folder}/{{{name}.parquet}}"))
