"""Forecaster hyperparameters and their mapping to MLlib parameters."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.protocol import SLOTS_PER_DAY

log = logging.getLogger(__name__)

MAX_TREE_DEPTH = 30
# Each early-stopping trial runs TRIAL_GROWTH times as many rounds as the previous one. For the first,
# rounds * learning rate must reach MIN_TRIAL_PROGRESS, since the error is still falling in shorter trials.
TRIAL_GROWTH, MIN_TRIAL_PROGRESS = 3, 10
# The settings that the registry records for every model.
RECORDED_SETTINGS = ("num_rounds", "learning_rate", "num_leaves")

# Valid range of each setting: (exclusive lower bound, inclusive upper bound).
_SETTING_BOUNDS = {
    "num_rounds": (0, math.inf),
    "learning_rate": (0, 1),
    "num_leaves": (1, 2**MAX_TREE_DEPTH),
    "min_rows_per_leaf": (0, math.inf),
    "row_share": (0, 1),
    "feature_share": (0, 1),
    "max_bins": (SLOTS_PER_DAY - 1, math.inf),
    "speedup": (0, math.inf),
    "min_gain": (0, 1),
}


def _is_valid_setting(name: str, value: float) -> bool:
    lower, upper = _SETTING_BOUNDS[name]
    return lower < value <= upper


@dataclass(frozen=True)
class Settings:
    """Boosting hyperparameters. Each round replaces ``speedup`` regular rounds by using a higher learning rate.

    ``num_rounds`` is an upper bound. With ``stop_early``, boosting stops once all remaining rounds
    combined would reduce the squared validation error by less than the fraction ``min_gain``.
    """

    num_rounds: int = 900
    learning_rate: float = 0.04
    num_leaves: int = 63
    min_rows_per_leaf: int = 60
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    # Enough to split between any two half-hours of the day.
    max_bins: int = SLOTS_PER_DAY
    speedup: int = 1
    stop_early: bool = True
    min_gain: float = 0.01

    def __post_init__(self):
        for name, (lower, upper) in _SETTING_BOUNDS.items():
            if not _is_valid_setting(name, getattr(self, name)):
                raise ValueError(
                    f"{name} must lie in ({lower}, {upper}], not be {getattr(self, name)}"
                )

    @property
    def max_rounds(self) -> int:
        """The maximum number of trees after applying ``speedup``."""
        return math.ceil(self.num_rounds / self.speedup)

    @property
    def rate_used(self) -> float:
        """The effective learning rate, at which one round reduces the error as much as ``speedup`` rounds."""
        return (
            -math.expm1(self.speedup * math.log1p(-self.learning_rate))
            if self.learning_rate < 1
            else 1.0
        )

    @property
    def trial_rounds(self) -> list[int]:
        """The number of rounds in each early-stopping trial, ending with ``max_rounds``."""
        trials = [self.max_rounds]
        while trials[0] // TRIAL_GROWTH * self.rate_used >= MIN_TRIAL_PROGRESS:
            trials.insert(0, trials[0] // TRIAL_GROWTH)
        return trials

    def rounds_worth_keeping(self, errors: Sequence[float]) -> int:
        """Return the fewest rounds needed to get within ``min_gain`` of the lowest per-round squared error."""
        return next(
            n
            for n, error in enumerate(errors, 1)
            if (1 - self.min_gain) * error <= min(errors)
        )

    def can_split(self, n_rows: int) -> bool:
        """Return whether ``n_rows`` is enough for two leaves."""
        return n_rows >= 2 * self.min_rows_per_leaf

    def validated_rounds(
        self,
        n_rows: int,
        can_validate: bool,
        run_trial: Callable[[int], Sequence[float]],
    ) -> int:
        """Select the number of rounds, where ``run_trial(n)`` returns the validation errors of ``n`` rounds.

        On a noisy validation curve, stopping at the first round without improvement is premature.
        Instead, run increasingly long trials until the last third of one yields no meaningful gain.
        Return 1 if there are too few rows to split, or ``max_rounds`` if there is no validation data.
        """
        if not self.can_split(n_rows):
            return 1
        if not (self.stop_early and can_validate):
            return self.max_rounds
        for n_trial_rounds in self.trial_rounds:
            if (
                rounds := self.rounds_worth_keeping(run_trial(n_trial_rounds))
            ) <= n_trial_rounds * 2 / 3:
                break
        return rounds

    def params_for(self, n_rows: int, rounds: int) -> dict[str, object]:
        """Return ``mllib_params`` for one fit. Tiny datasets skip subsampling, as the sample could be empty."""
        subsampling_rate = self.row_share if self.can_split(n_rows) else 1.0
        return self.mllib_params() | {
            "maxIter": rounds,
            "subsamplingRate": subsampling_rate,
        }

    def like_champion(self, **recorded: float | None) -> "Settings":
        """Return a copy overridden with the recorded settings, using defaults for null values.

        Invalid values also fall back to defaults, with a warning, so one bad record cannot fail all series.
        """
        non_null = {
            name: value for name, value in recorded.items() if value is not None
        }
        valid = {
            name: value
            for name, value in non_null.items()
            if _is_valid_setting(name, value)
        }
        if valid != non_null:
            log.warning(
                "the defaults replace what is unusable in the recorded settings %s",
                recorded,
            )
        return replace(
            self, **{name: getattr(Settings, name) for name in recorded} | valid
        )

    def as_columns(self) -> list[Column]:
        """Return one literal column per setting, plus the derived ``max_rounds`` and ``rate_used``."""
        values = asdict(self) | {
            "max_rounds": self.max_rounds,
            "rate_used": self.rate_used,
        }
        return [F.lit(value).alias(name) for name, value in values.items()]

    def mllib_params(self) -> dict[str, object]:
        """Convert the settings to MLlib GBT parameters, which our own boosting implementation also uses."""
        return {
            "lossType": "squared",
            "maxIter": self.max_rounds,
            # MLlib fits the gradient of the unhalved squared loss, which is twice the residual.
            "stepSize": self.rate_used / 2,
            # MLlib limits tree depth rather than the number of leaves.
            "maxDepth": math.ceil(math.log2(self.num_leaves)),
            "maxBins": self.max_bins,
            "minInstancesPerNode": self.min_rows_per_leaf,
            "subsamplingRate": float(self.row_share),
            "featureSubsetStrategy": str(float(self.feature_share)),
            "seed": self.seed,
        }


def recorded_settings_struct(defaults: Settings = Settings()) -> Column:
    """Return a struct of the ``RECORDED_SETTINGS`` columns, filling nulls from ``defaults``."""
    values = (
        F.coalesce(name, F.lit(getattr(defaults, name))).alias(name)
        for name in RECORDED_SETTINGS
    )
    return F.struct(*values)
