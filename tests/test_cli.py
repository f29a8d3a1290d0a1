from gridmorrow.cli import main
from gridmorrow.plans import reading, sql
from gridmorrow.sources import catalog
from tests.fleet import FAR_AHEAD, UNTRAINED
from tests.support import assert_same_rows, connect_duckdb, values


def test_per_series_build_reports_failed_checks(spark, fleet, tmp_path, capsys):
    common_args = ["--data", fleet, "--store", str(tmp_path), "--at", "2026-01-20"]
    assert main([*common_args, "--series", str(UNTRAINED), "build"]) == 0
    assert main([*common_args, "--series", str(FAR_AHEAD), "build"]) == 1
    assert "mart.y.gaps" in capsys.readouterr().out
    ws = reading(spark, fleet, store_dir=str(tmp_path))
    built_series_df = (
        ws.table(catalog.FEATURE_MART).read().select("series_id").distinct()
    )
    assert values(built_series_df, "series_id", "series_id") == [UNTRAINED, FAR_AHEAD]
    assert_same_rows(
        ws.mart(),
        connect_duckdb(fleet)
        .sql(sql.build_standalone_query("build_mart"))
        .to_arrow_table(),
    )


def test_metrics_shows_null_for_unpublished_reports(spark, fleet, tmp_path, capsys):
    assert (
        main(["--data", fleet, "--store", str(tmp_path), "--series", "1", "metrics"])
        == 0
    )
    assert capsys.readouterr().out.count("NULL") == 10
