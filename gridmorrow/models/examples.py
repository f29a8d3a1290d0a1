"""Feature rows as the trees take them: one vector without gaps, a label and a weight."""

import datetime as dt
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.models.boosting import BinnedRows, PackedRows
from gridmorrow.operators.features import (
    COOLING_BASE_TEMP,
    FEATURES,
    HEATING_BASE_TEMP,
    LOAD_FEATURES,
    TEMPERATURE_FEATURES,
    view_column_name,
)
from gridmorrow.protocol import OBSERVED
from gridmorrow.sources.files import Materialize

# Every level of every tree is a job, so small tasks would be all overhead: each core gets one from this
# size on. Large tasks must still fit the executors' cache.
SINGLE_TASK_MAX_ROWS = 400_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_CONCURRENT_FITS = 16

# Every ninth day of a series is a validation day, so they run through all weekdays and seasons.
# Whole days are set aside, as the half-hours of one day give each other away.
VALIDATION_PERIOD = 9

# MLlib takes no missing values. A missing feature gets the first of its relatives that is known,
# or else a value that says "nothing unusual", and a flag of its own tells the trees that it did.
# The same rule holds in training and in prediction.
NULLABLE_FEATURES = (*LOAD_FEATURES, *TEMPERATURE_FEATURES)
FALLBACK_FEATURES = {
    "lag_d2_r": ("lag_d7_r", "lag_d14_r"),
    "lag_d7_r": ("lag_d14_r", "lag_d2_r"),
    "lag_d14_r": ("lag_d7_r", "lag_d2_r"),
    **dict.fromkeys(
        (
            "temp",
            "temp_daymean",
            "temp_daymin",
            "temp_daymax",
            "temp_d1_mean",
            "temp_d2_mean",
        ),
        ("temp_daymean", "temp_d1_mean", "temp_d2_mean"),
    ),
}
IMPUTATION_DEFAULTS = {
    **dict.fromkeys(LOAD_FEATURES, 1.0),
    **dict.fromkeys(TEMPERATURE_FEATURES, HEATING_BASE_TEMP),
    **dict.fromkeys(("temp_minus_d7", "temp_minus_level"), 0.0),
}
# The feature that each place of the vector belongs to: first the values, then the flags.
VECTOR_FEATURES = (*FEATURES, *NULLABLE_FEATURES)
# What an example keeps of its row, to be selected by.
_PASSTHROUGH_COLUMNS = ("day_local", "validates")


def feature_vector(view: str) -> Column:
    """``feature_values`` as a vector of MLlib."""
    return array_to_vector(
        F.expr(
            f"array({', '.join(f'double({value})' for value in _feature_sql_exprs(view))})"
        )
    )


def feature_values(view: str) -> Column:
    """The ``VECTOR_FEATURES`` of a row in one weather view.

    Single precision rounds off the noise of distributed sums, which could otherwise move a split.
    """
    return F.expr(f"array({', '.join(_feature_sql_exprs(view))})")


def _feature_sql_exprs(view: str) -> list[str]:
    """SQL for each place of the vector. Each is cast on its own, as a cast of the array boxes them all."""

    def filled(name: str) -> str:
        columns = [
            view_column_name(view, choice)
            for choice in (name, *FALLBACK_FEATURES.get(name, ()))
        ]
        if name == "hdd":
            last_resort = f"greatest({HEATING_BASE_TEMP}D - {filled('temp')}, 0)"
        elif name == "cdd":
            last_resort = f"greatest({filled('temp')} - {COOLING_BASE_TEMP}D, 0)"
        else:
            last_resort = f"{IMPUTATION_DEFAULTS.get(name, 0)}D"
        return f"coalesce({', '.join(columns)}, {last_resort})"

    flags = [f"{view_column_name(view, name)} IS NULL" for name in NULLABLE_FEATURES]
    return [f"float({value})" for value in (*map(filled, FEATURES), *flags)]


def is_validation_day() -> Column:
    """Whether a row helps to decide when boosting stops. The series take turns, so no date is lost to all."""
    turn = F.pmod(F.hash("series_id"), VALIDATION_PERIOD)
    return F.pmod(F.unix_date("day_local"), VALIDATION_PERIOD) == turn


def hash_rows(rows: DataFrame) -> Column:
    """Aggregate: a hash of distinct rows, blind to their order and to what single precision rounds off."""
    values = (
        F.col(name).cast("float") if kind == "double" else name
        for name, kind in rows.dtypes
    )
    return F.bit_xor(F.xxhash64(*values)).alias("digest")


def _sample_weight(ratio: str) -> Column:
    """1 for any load between zero and twice its level; beyond, just enough for a loss of about 1.

    All series share the trees, and one absurd reading would otherwise outweigh all their rows.
    """
    return 1 / F.greatest(F.pow(F.col(ratio) - 1, 2), F.lit(1.0))


def example_columns(label: str = "y_ratio") -> list[Column]:
    """What the trees need of a training row. Its ``draw`` decides which rounds learn from it."""
    return [
        is_validation_day().alias("validates"),
        F.col(label).alias("label"),
        _sample_weight(label).alias("weight"),
        F.hash("series_id", "ts_utc").alias("draw"),
        feature_values(OBSERVED).alias("features"),
    ]


@dataclass(frozen=True)
class Examples:
    """Training rows, on which any number of models can be fitted.

    ``counts`` has their number per day and value of ``validates``. ``n_fits`` that run side by side
    fill the cores together, so each gets fewer tasks. Where the rows are also ``packed``, they are
    binned from there.
    """

    rows: DataFrame
    counts: dict[tuple[dt.date, bool], int]
    has_spare_cores: bool = False
    n_fits: int = 1
    packed: PackedRows | None = None
    cache: dict[int, BinnedRows] = field(
        default_factory=dict, repr=False, compare=False
    )
    lock: Lock = field(default_factory=Lock, repr=False, compare=False)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.counts.values())

    @property
    def last_day(self) -> dt.date:
        """The latest day with a row."""
        return max(day for day, _ in self.counts)

    @property
    def can_validate(self) -> bool:
        """Whether there are rows on validation days as well as on others."""
        return len({validates for _, validates in self.counts}) == 2

    @property
    def concurrent_fits(self) -> int:
        """How many fits on these rows the executors can cache at once. A large one fills them alone."""
        return max(
            1,
            min(
                self._n_cores * MAX_ROWS_PER_TASK // max(self.n_rows, 1),
                MAX_CONCURRENT_FITS,
            ),
        )

    @property
    def n_tasks(self) -> int:
        """The tasks of one fit. The trees do not depend on their number."""
        share = math.ceil(self._n_cores / min(self.n_fits, self.concurrent_fits))
        waves = max(math.ceil(self.n_rows / MAX_ROWS_PER_TASK / share), 1)
        return max(min(math.ceil(self.n_rows / SINGLE_TASK_MAX_ROWS), share * waves), 1)

    @property
    def _n_cores(self) -> int:
        return self.rows.sparkSession.sparkContext.defaultParallelism

    def alone(self) -> "Examples":
        """These rows for a fit that has the cluster to itself, and so may have more cores than tasks."""
        return replace(
            self,
            has_spare_cores=self.n_tasks < self._n_cores and self.concurrent_fits > 1,
        )

    def for_many_cutoffs(self, materialize: Materialize) -> "Examples":
        """These rows, read once for all the stretches that ``through`` takes from them."""
        return replace(
            self, packed=PackedRows.of(self.rows, self.last_day, materialize)
        )

    def binned(self, max_bins: int) -> BinnedRows:
        """The rows in bins that follow from them alone, cached for all fits with as many bins."""
        with self.lock:
            if max_bins not in self.cache:
                build = BinnedRows.of_packed if self.packed else BinnedRows.of
                self.cache[max_bins] = build(
                    self.packed or self.rows, self.n_rows, max_bins, self.n_tasks
                )
            return self.cache[max_bins]

    def through(self, last_day: dt.date) -> AbstractContextManager["Examples"]:
        """The rows up to a day, without counting them again. No later row has a say in their bins."""
        counts = {
            key: n_rows for key, n_rows in self.counts.items() if key[0] <= last_day
        }
        earlier = self.rows.filter(F.col("day_local") <= last_day)
        packed = self.packed and replace(
            self.packed, last_day=min(last_day, self.packed.last_day)
        )
        return _unpersist_on_exit(
            Examples(earlier, counts, n_fits=self.n_fits, packed=packed)
        )


@contextmanager
def _unpersist_on_exit(examples: Examples) -> Iterator[Examples]:
    try:
        yield examples
    finally:
        for binned in examples.cache.values():
            binned.blocks.unpersist()


def training_examples(
    rows: DataFrame, label: str = "y_ratio", n_fits: int = 1
) -> AbstractContextManager[Examples]:
    """The observed view of these rows, which are read three times and so should be materialized.

    Only their bins are cached, until the context is left.
    """
    examples = rows.select("day_local", *example_columns(label))
    counts = {
        (day, validates): n
        for day, validates, n in examples.groupBy(*_PASSTHROUGH_COLUMNS)
        .count()
        .collect()
    }
    return _unpersist_on_exit(Examples(examples, counts, n_fits=n_fits))
