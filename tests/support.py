"""Helpers to build small tables and to compare results."""

import datetime as dt
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmorrow.sources.schemas import LANDED_SCHEMAS

UTC = dt.timezone.utc


def sample_data_folder(scale: str) -> str:
    """Return the path to the sample dataset for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> dt.date:
    """Parse an ISO 8601 string as a date."""
    return dt.date.fromisoformat(text)


def half_hours(start: str, count: int) -> list[dt.datetime]:
    """Return `count` UTC timestamps at 30-minute intervals from the ISO 8601 time `start`."""
    return [at(start) + dt.timedelta(minutes=30 * n) for n in range(count)]


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts (omitted columns are null) or tuples in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame, where `schema` is a DDL string or the name of a landing table."""
    return spark.createDataFrame(
        make_arrow_table(LANDED_SCHEMAS.get(schema, schema), rows)
    )


def append_landing_file(folder: Path, table_name: str, rows: list | pa.Table) -> None:
    """Append the rows to a landing table as a new Parquet part file."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(LANDED_SCHEMAS[table_name], rows)
    )
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
    )


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by `sort_cols`."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def values(df: DataFrame, column: str, *sort_cols: str) -> list:
    """Collect one column as a list, sorted by `sort_cols`."""
    return [row[column] for row in collect_records(df, *sort_cols)]


def collect_rounded(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the space-separated `columns` as sorted tuples, rounding doubles to six decimal places."""
    records = collect_records(
        df.select(*(f"`{name}`" for name in columns.split())), *columns.split()
    )
    return [
        tuple(round(v, 6) if isinstance(v, float) else v for v in row.values())
        for row in records
    ]


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table in `folder`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in LANDED_SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point summation error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        f.name
        for f in actual.schema
        if f.name not in float_cols and not pa.types.is_nested(f.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null on different rows"
        if name in float_cols:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif name in exact_cols:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"{name} differs"
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"
