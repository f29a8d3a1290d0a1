"""Model registry: the promotion decision log, the champions derived from it, and their model files.

The log is the source of truth. A model is saved before its promotion is logged, and the champions
table is refreshed afterwards, so a run interrupted at any point leaves a usable champion.
"""

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from gridmorrow.models.settings import Settings, recorded_settings_struct
from gridmorrow.operators import promotion
from gridmorrow.protocol import OBSERVED
from gridmorrow.sources import catalog
from gridmorrow.sources.store import Table
from gridmorrow.workspace import Workspace

MODEL_KEY_COLUMNS = list(catalog.MODEL_FILES.key)
SERIES_ID_SEPARATOR = "#"


def log_training_runs(ws: Workspace) -> DataFrame:
    """Append promotion decisions for landed training runs not yet logged, and return the full log."""
    decision_log = ws.table(catalog.PROMOTION_DECISIONS)
    decision_log.append(
        ws.landed_decisions().join(decision_log.read(), "run_id", "left_anti")
    )
    return decision_log.read()


def refresh_champions(ws: Workspace) -> DataFrame:
    """Upsert new and changed champions from the decision log, and return the registry."""
    registry = ws.table(catalog.CHAMPIONS)
    champions_df = promotion.champions(ws.table(catalog.PROMOTION_DECISIONS).read())
    registry.upsert(champions_df.subtract(registry.read()))
    return registry.read()


def import_champions(ws: Workspace) -> DataFrame:
    """Sync the decision log and the registry with the landed training runs, and return the registry."""
    log_training_runs(ws)
    return refresh_champions(ws)


def new_model_folder(ws: Workspace) -> str:
    """Generate a unique model folder path, relative to the store."""
    return f"models/saved/{ws.run_time:%Y%m%d}-{uuid.uuid4().hex[:12]}"


def series_models_table(ws: Workspace, folder: str) -> Table:
    """Return the table of per-series models that one run saved in the given store folder."""
    return Table(ws.spark, f"{ws.store_dir}/{folder}", catalog.SERIES_TREES)


def with_model_files(ws: Workspace, champions_df: DataFrame) -> DataFrame:
    """Return the champions that have a saved model, joined with the model's ``folder``."""
    return champions_df.select(*MODEL_KEY_COLUMNS).join(
        ws.table(catalog.MODEL_FILES).read(), MODEL_KEY_COLUMNS
    )
