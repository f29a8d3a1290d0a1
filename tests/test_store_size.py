"""Test the on-disk size of stored tables, using synthetic data."""

from gridmorrow.sources.store import Table, TableSpec


def test_stored_table_compresses_better_than_default_parquet(spark, tmp_path):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id div 5000 AS series_id", "double(50000 + id) AS y"
    )
    table = Table(
        spark, str(tmp_path), TableSpec("stored", "series_id bigint, y double")
    )
    assert table.replace(df).exceptAll(df).isEmpty()
    df.write.parquet(str(tmp_path / "plain"))
    stored_bytes, default_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("stored", "plain")
    )
    assert stored_bytes < 0.75 * default_bytes
