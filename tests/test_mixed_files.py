import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from gridmorrow.sources.mixed_files import read_mixed_parquet

SCHEMA = "id bigint, cloud double, wind double"


def write(folder, columns_by_file: dict[str, dict]) -> None:
    for name, columns in columns_by_file.items():
        (folder / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), folder / name)


def content(spark, folder) -> list[tuple]:
    return sorted(map(tuple, read_mixed_parquet(spark, str(folder), SCHEMA).collect()))


@pytest.fixture(params=["local", "mounted"])
def path(request, spark, tmp_path) -> str:
    """Return the temp directory as a local path or as a ViewFs URI that only Hadoop can resolve."""
    if request.param == "local":
        return str(tmp_path)
    mount_table = f"test{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./raw", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/raw"


def test_unions_files_with_different_schemas_by_column_name(spark, tmp_path, path):
    columns_by_file = {
        "old files/a [1].parquet": {"id": [1], "cloud": pa.array([7], pa.int64())},
        "b.parquet": {"wind": [2.5], "cloud": [0.5], "id": [2], "note": [1]},
        "c.parquet": {
            "id": pa.array([3], pa.int32()),
            "cloud": pa.array([9], pa.int64()),
            "note": ["extra"],
        },
    }
    write(tmp_path, columns_by_file)
    assert content(spark, path) == [(1, 7.0, None), (2, 0.5, 2.5), (3, 9.0, None)]


def test_uses_one_scan_per_distinct_schema(spark, tmp_path, capsys):
    cloud_values = [n if n < 13 or n == 27 else n + 0.5 for n in range(40)]
    write(
        tmp_path,
        {
            f"{n:02}.parquet": {"id": [n], "cloud": [cloud]}
            for n, cloud in enumerate(cloud_values)
        },
    )
    df = read_mixed_parquet(spark, str(tmp_path), SCHEMA).filter("id >= 0")
    df.explain("formatted")
    assert (
        capsys.readouterr().out.count(
            "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,0)]"
        )
        == 2
    )
    assert sorted(df.collect()) == [
        (n, cloud, None) for n, cloud in enumerate(cloud_values)
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert content(spark, tmp_path) == []


def test_file_without_requested_columns_returns_null_rows(spark, tmp_path):
    write(tmp_path, {"a.parquet": {"note": ["only this"]}})
    assert content(spark, tmp_path) == [(None, None, None)]


def test_corrupt_file_raises_error(spark, tmp_path):
    write(tmp_path, {"a.parquet": {"id": [1]}})
    (tmp_path / "b.parquet").write_text("corrupted on purpose")
    with pytest.raises(Py4JJavaError, match="b.parquet"):
        content(spark, tmp_path)
