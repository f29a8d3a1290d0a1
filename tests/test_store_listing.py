"""Test file listing parallelism for tables with many partition directories, using synthetic data."""

from gridmorrow.sources import files
from gridmorrow.sources.store import Table, TableSpec

SPEC = TableSpec("by_series", "series_id bigint, y double", folders=("series_id",))


def test_read_does_not_launch_a_listing_task_per_partition(spark, tmp_path):
    n_series = 10 * spark.sparkContext.defaultParallelism + 40
    Table(spark, str(tmp_path), SPEC).replace(
        spark.range(n_series).selectExpr("id AS series_id", "1D AS y")
    )
    tracker = spark.sparkContext.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    df = Table(spark.newSession(), str(tmp_path), SPEC).read()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids)
    assert (
        0
        < sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < n_series / 2
    )
    assert df.count() == n_series


def test_explicit_listing_parallelism_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(files.LISTING_PARALLELISM_KEY, "3")
    files.configure_listing_parallelism(session)
    assert session.conf.get(files.LISTING_PARALLELISM_KEY) == "3"
