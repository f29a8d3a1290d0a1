"""Helpers for starting streaming queries and merging micro-batches into state tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmorrow.skew import skew_join_aggregate
from gridmorrow.sources.files import scratch_tables
from gridmorrow.sources.store import Table
from gridmorrow.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Trigger settings. A query processes the available data and stops, unless ``interval`` is set."""

    interval: str | None = None
    files_per_batch: int | None = None


def start(
    ws: Workspace,
    name: str,
    source_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    config: Pace,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``source_df``, resuming from the stored checkpoint."""
    if ws.store_dir is None:
        raise ValueError("a stream needs a workspace with a store_dir")
    # A single-series run filters out the other series, so it must not advance their checkpoint.
    scope = "all" if ws.selection.series_id is None else ws.selection.series_id
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        source_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option(
            "checkpointLocation", f"{ws.store_dir}/streams/{name}/checkpoint-{scope}"
        )
        .trigger(**trigger)
        .start()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``.

    The last key column is the time column by which stored state is clustered. Filtering on its
    lower bound lets the scan skip historical files that predate the batch.
    """
    recent_df = df.filter(
        F.col(key_cols[-1]) >= keys_df.agg(F.min(key_cols[-1])).scalar()
    )
    return skew_join_aggregate(
        recent_df, keys_df.select(*key_cols).distinct(), key_cols, "left_semi"
    )


def merge_into_state(
    state: Table, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge a pre-aggregated batch with the stored rows for its keys and upsert the result.

    Returns the full updated state for those keys, even for a replayed batch that changed nothing,
    because the job may have stopped between writing the state and writing the derived output.
    """
    if not state.exists():
        return state.upsert(batch_df)
    with scratch_tables(state.spark) as materialize:
        updates_df = materialize(batch_df)
        return state.upsert(
            merge_fn(
                updates_df.unionByName(
                    filter_by_keys(state.read(), updates_df, state.key)
                )
            )
        )
