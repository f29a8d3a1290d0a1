"""Streaming job that builds the write-once journal from forecasts and load exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridmorrow.operators import consumption, journal
from gridmorrow.operators.consumption import TIMESTAMP_KEY
from gridmorrow.session import run_concurrently
from gridmorrow.sources import catalog
from gridmorrow.streaming.runner import Pace, merge_into_state, filter_by_keys, start
from gridmorrow.workspace import Workspace


def stream_journal(ws: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Maintain each day's first issued forecast, filling missing actuals with their first-seen values.

    "First" is based on issue and fetch time, not arrival order. Both inputs run in one query so the
    journal has a single writer. Observations are retained even if their forecast has not arrived yet.
    """
    issue_state = ws.table(catalog.STREAM_ISSUES)
    observation_state = ws.table(catalog.STREAM_OBSERVATIONS)
    journal_table = ws.table(catalog.STREAM_JOURNAL)
    forecasts_df = ws.landing.stream("forecast_issues", pace.files_per_batch)
    exports_df = ws.landing.stream("load_feed", pace.files_per_batch)

    def process_batch(batch_df: DataFrame) -> None:
        issues_df = journal.first_issues(
            batch_df.dropna(subset=["issued_at"]).select(*forecasts_df.columns)
        )
        observations_df = consumption.first_sightings(
            consumption.extract_observations(consumption.normalize_feed(batch_df))
        )
        merged_issues_df, merged_observations_df = run_concurrently(
            ws.spark,
            [
                lambda: merge_into_state(issue_state, issues_df, journal.first_issues),
                lambda: merge_into_state(
                    observation_state, observations_df, consumption.first_sightings
                ),
            ],
        )
        stored_issues_df = issue_state.read()
        if journal_table.exists():
            affected_df = merged_issues_df.unionByName(
                filter_by_keys(stored_issues_df, merged_observations_df, TIMESTAMP_KEY)
            )
            stored_issues_df = filter_by_keys(
                stored_issues_df, affected_df, journal_table.key
            )
        journal_table.upsert(
            journal.freeze_first_seen_actuals(
                stored_issues_df, observation_state.read()
            )
        )

    return start(
        ws,
        "journal",
        forecasts_df.unionByName(exports_df, allowMissingColumns=True),
        process_batch,
        pace,
    )
