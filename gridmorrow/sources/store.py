"""Atomic writes to plain Parquet and JSON directories.

Each write goes to a new directory and becomes visible only once its commit marker exists::

    <table>/write=<id>/<partition>/    plain data files, which any reader can open
    <table>/done/<number>              commit marker, written last: a manifest of the current directories

A read scans the directories listed in the latest manifest. An upsert rewrites the affected
partitions: it anti-joins their existing rows with the new keys and adds the new rows. An interrupted
job therefore leaves the previous version readable, and an existing DataFrame keeps reading the same
snapshot. Files are never overwritten or deleted. A table supports only one writer at a time.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmorrow.skew import skew_join_aggregate
from gridmorrow.sources import files
from gridmorrow.sources.schemas import conform_to_schema, create_empty_df
from gridmorrow.sources.selection import SeriesSelection

FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}

# Time-partitioned tables have one partition per PERIOD_DAYS days.
PERIOD, PERIOD_DAYS = "period_no", 56


@dataclass(frozen=True)
class TableSpec:
    """Table definition. Rows with the same ``key`` are replaced together; any time column comes last.

    The table is partitioned by the columns in ``folders``, and by time if ``day_number`` is set to a
    SQL expression for a row's days since the Unix epoch. The key must determine all partition values.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ("series_id",)
    folders: tuple[str, ...] = ()
    format: str = "parquet"
    day_number: str | None = None


@dataclass(frozen=True)
class _TableManifest:
    """The directories of a table version, and which series have been written (all, or individual IDs)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    all_series: bool = False
    single_series: list[int] = field(default_factory=list)


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


@dataclass(frozen=True)
class Table:
    """Reads and writes the selected series of one stored table.

    ``scans`` caches each table's latest file listing, which is safe because directories are immutable.
    """

    spark: SparkSession
    root: str
    spec: TableSpec
    selection: SeriesSelection = SeriesSelection()
    scans: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def path(self) -> str:
        """The table's root directory."""
        return f"{self.root}/{self.spec.name}"

    @property
    def key(self) -> list[str]:
        """The upsert key columns."""
        return list(self.spec.key)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, applied to every write."""
        return StructType.fromDDL(self.spec.schema)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest_marker().number > 0

    def is_complete(self) -> bool:
        """Return whether the table has been written for all selected series, even if they had no rows."""
        manifest = self._latest_marker()
        return manifest.all_series or self.selection.series_id in manifest.single_series

    def series_written_alone(self) -> list[int]:
        """Return the IDs of the series written by single-series runs."""
        return self._latest_marker().single_series

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        return self.selection.apply(self._scan(self._latest_marker().folders))

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing: one file for a small partition, multiple tasks for a large one."""
        return (
            self._with_period(rows)
            .hint("rebalance", *self._partition_columns)
            .drop(PERIOD)
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows. Like the other write methods, return the written rows, read back from storage."""
        manifest = self._latest_marker()
        new_dirs = self._write(rows)
        written_df = self._scan(new_dirs)
        if not (self.is_complete() and written_df.isEmpty()):
            self._mark_done(manifest, manifest.folders + new_dirs)
        return written_df

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace all stored rows for the selected series."""
        if not self.selection.is_everything and "series_id" in self.key:
            return self.upsert(rows, withdrawn=self.read())
        manifest = self._latest_marker()
        new_dirs = self._write(rows)
        self._mark_done(manifest, new_dirs)
        return self._scan(new_dirs)

    def upsert(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
        """Delete the keys in ``withdrawn`` and upsert ``rows``, rewriting only the affected partitions."""
        manifest = self._latest_marker()
        new_dirs = self._write(rows)
        written_df = self._scan(new_dirs)
        keys_df, affected_partitions = written_df.select(*self.key), set(
            map(_parse_partition_values, new_dirs)
        )
        if withdrawn is not None and manifest.folders:
            keys_df = keys_df.unionByName(withdrawn.select(*self.key))
            affected_partitions |= self._partitions_holding(withdrawn)
        stale_dirs = [
            path
            for path in manifest.folders
            if _parse_partition_values(path) in affected_partitions
        ]
        retained_dirs = [
            path
            for path in manifest.folders
            if _parse_partition_values(path) not in affected_partitions
        ]
        if stale_dirs and self._partition_columns != self.key:
            unmatched_df = skew_join_aggregate(
                self._scan(stale_dirs), keys_df.distinct(), self.key, "left_anti"
            )
            retained_dirs += self._write(self.clustered(unmatched_df))
        self._mark_done(manifest, retained_dirs + new_dirs)
        return written_df

    def superseded_folders(self) -> list[str]:
        """List the write directories and markers that new reads no longer use, for retention cleanup."""
        manifest = self._latest_marker()
        active_dirs = {path.split("/")[0] for path in manifest.folders}
        pending_prefix = _write_folder_prefix(manifest.number + 1)
        write_dirs = (
            name
            for name in files.list_names(self.spark, self.path)
            if "write=" <= name < pending_prefix
        )
        old_markers = (f"done/{name}" for name in self._marker_names()[:-1])
        return [
            f"{self.path}/{name}"
            for name in (*write_dirs, *old_markers)
            if name not in active_dirs
        ]

    @property
    def _partition_columns(self) -> list[str]:
        return (
            [*self.spec.folders, PERIOD]
            if self.spec.day_number
            else list(self.spec.folders)
        )

    def _with_period(self, rows: DataFrame) -> DataFrame:
        if not self.spec.day_number:
            return rows
        return rows.withColumn(
            PERIOD, F.expr(f"({self.spec.day_number}) div {PERIOD_DAYS}")
        )

    def _partitions_holding(self, rows: DataFrame) -> set[tuple[str, ...]]:
        if not (
            partition_cols := [
                F.col(name).cast("string") for name in self._partition_columns
            ]
        ):
            return {()}
        return set(
            map(
                tuple,
                self._with_period(rows).select(partition_cols).distinct().collect(),
            )
        )

    def _write(self, rows: DataFrame) -> list[str]:
        """Write rows to a new, uncommitted directory and return the partition directories created."""
        write_dir = (
            _write_folder_prefix(self._latest_marker().number + 1)
            + uuid.uuid4().hex[:12]
        )
        writer = self._with_period(
            conform_to_schema(rows, self.schema)
        ).write.partitionBy(self._partition_columns)
        writer.save(
            f"{self.path}/{write_dir}",
            self.spec.format,
            **FORMAT_OPTIONS[self.spec.format],
        )
        written_df = self._load([write_dir])
        dirs = sorted(
            {
                unquote(uri[uri.index(write_dir) : uri.rindex("/")])
                for uri in written_df.inputFiles()
            }
        )
        self.scans[self.path] = dirs, written_df
        return dirs

    def _scan(self, dirs: list[str]) -> DataFrame:
        if not dirs:
            return create_empty_df(self.spark, self.schema)
        cached_dirs, df = self.scans.get(self.path, (None, None))
        if cached_dirs != dirs:
            df = self._load(dirs)
            self.scans[self.path] = dirs, df
        return df.select(*self.schema.names)

    def _load(self, dirs: list[str]) -> DataFrame:
        files.configure_listing_parallelism(self.spark)
        paths = [f"{self.path}/{directory}" for directory in dirs]
        options = FORMAT_OPTIONS[self.spec.format]
        return self.spark.read.load(
            paths, self.spec.format, self.schema, basePath=self.path, **options
        )

    def _marker_names(self) -> list[str]:
        """List completed commit markers. Older stores added a suffix that made them look like JSON data."""
        names = files.list_names(self.spark, f"{self.path}/done")
        return [name for name in names if name.removesuffix(".json").isdigit()]

    def _latest_marker(self) -> _TableManifest:
        if not (names := self._marker_names()):
            return _TableManifest()
        return _TableManifest(
            **json.loads(files.read_text(self.spark, f"{self.path}/done/{names[-1]}"))
        )

    def _mark_done(self, previous: _TableManifest, dirs: list[str]) -> None:
        selection = self.selection
        series_ids = (
            {selection.series_id} - {None} if selection.listed is None else set()
        )
        all_series = previous.all_series or selection.is_everything
        manifest = _TableManifest(
            previous.number + 1,
            dirs,
            all_series,
            sorted(series_ids.union(previous.single_series)),
        )
        path = f"{self.path}/done/{manifest.number:09d}"
        files.create_marker(self.spark, path, json.dumps(asdict(manifest)))


def _write_folder_prefix(version: int) -> str:
    return f"write={version:09d}-"
