"""Reader for directories of Parquet files with schema drift."""

import re
from collections import defaultdict
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridmorrow.session import run_concurrently
from gridmorrow.sources.schemas import conform_to_schema, create_empty_df

_GLOB_CHARACTER = re.compile(r"[{}\[\]*?\\]")


def read_mixed_parquet(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Read all Parquet files under ``directory`` into one DataFrame with the given DDL schema.

    Columns are matched by name: missing columns are null, extra columns are dropped and types are
    cast. Spark's ``mergeSchema`` fails if a column is a long in one file and a double in another,
    so files are grouped by compatible schema and each group is scanned separately. Only Spark's
    built-in readers open the files, so any file system that Spark supports will work.
    """
    target_schema = StructType.fromDDL(schema)
    scans = [
        conform_to_schema(
            spark.read.schema(StructType(list(fields))).parquet(*paths), target_schema
        )
        for fields, paths in _group_paths_by_schema(
            spark, directory, target_schema
        ).items()
    ]
    return reduce(DataFrame.unionByName, scans, create_empty_df(spark, target_schema))


def _group_paths_by_schema(
    spark: SparkSession, directory: str, target_schema: StructType
) -> dict[tuple, list[str]]:
    """Group file paths by the stored types of the target columns, reading footers on the executors.

    Each batch has one file per core, so each task reads a single footer. Type conflicts then
    surface only when the task results are merged, and do not cause task failures.
    """
    uris = (
        spark.read.schema(target_schema)
        .parquet(directory, recursiveFileLookup=True)
        .inputFiles()
    )
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in sorted(uris)]
    batch_size = spark.sparkContext.defaultParallelism
    actions = (
        partial(_split_into_mergeable_groups, spark, paths[i : i + batch_size])
        for i in range(0, len(paths), batch_size)
    )
    paths_by_schema = defaultdict(list)
    for schema, group_paths in (
        group for groups in run_concurrently(spark, actions) for group in groups
    ):
        paths_by_schema[
            tuple(schema[name] for name in target_schema.names if name in schema.names)
        ] += group_paths
    return paths_by_schema


def _split_into_mergeable_groups(
    spark: SparkSession, paths: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Recursively bisect ``paths`` until each group's schemas can be merged.

    Adjacent files usually share a schema, so splitting is rarely needed.
    """
    try:
        return [(spark.read.parquet(*paths, mergeSchema=True).schema, paths)]
    except Py4JJavaError as error:
        if (
            len(paths) == 1
            or "CANNOT_MERGE_SCHEMAS" not in error.java_exception.toString()
        ):
            raise
    mid = len(paths) // 2
    return _split_into_mergeable_groups(
        spark, paths[:mid]
    ) + _split_into_mergeable_groups(spark, paths[mid:])
