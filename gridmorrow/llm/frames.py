"""DataFrame helpers for durable materialization, size-checked broadcasts and row keys."""

import pickle
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.session import get_checkpoint_dir
from gridmorrow.sources.files import scratch_folder

MAX_BROADCAST_BYTES = 64 << 20
# Estimated size of a narrow row in a join's hash table.
ROW_BYTES = 96
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Directory for intermediate tables while ``materialize_and_clean_up`` builds its result.
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a size.

    Several copies of each batch are held off-heap, where Spark does not track them. At Spark's
    default batch size, this adds up to hundreds of megabytes per executor.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet in shared storage and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    configure_arrow_batch_size(spark)
    base_dir = (
        _scratch_dir.get()
        or f"{get_checkpoint_dir(spark)}/corpus/{spark.sparkContext.applicationId}"
    )
    path = f"{base_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it materialized."""
    with scratch_folder(spark) as temp_dir:
        token = _scratch_dir.set(temp_dir)
        try:
            rows = build()
        finally:
            _scratch_dir.reset(token)
        return materialize(rows)


def lookup_table(rows: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    ``payload_bytes`` is the size of a row's strings and arrays. Larger tables use a sort-merge join.
    Because the table is read back from storage, it carries no partitioning into the join, so adaptive
    query execution can split a skewed key on the other side across multiple tasks.
    """
    table = materialize(rows)
    size_bytes = table.agg(F.sum(F.lit(ROW_BYTES) + payload_bytes)).first()[0] or 0
    return (
        F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table.hint("merge")
    )


class _PickleByValue:
    """Wrapper that serializes an object and its classes with cloudpickle, and unpickles as that object."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker receives it once."""
    configure_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(_PickleByValue(model))


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key for joining results back to source rows, even with null or duplicate ids."""
    return F.struct(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``key`` and a non-null ``text``, dropping other columns to avoid name collisions."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )


def select_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``key`` and a ``row`` struct of all input columns, which ``select("row.*")`` restores."""
    return docs.select(
        row_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
