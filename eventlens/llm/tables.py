"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.arrays import SLICE_BYTES
from eventlens.operators.skew import salted_join
from eventlens.session import new_scratch_path

_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_BYTES = 48 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def valid_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def row_key(*content_cols: str | Column) -> Column:
    """Build a non-null composite key that distinguishes documents with duplicate or null ids."""
    return F.struct(doc_id(), F.xxhash64(*content_cols).alias("content")).alias(
        "row_key"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so it is computed only once."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_wide_rows(
    df: DataFrame, func: Callable[[_Batches], _Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting memory use for rows that hold full texts.

    Several copies of each batch are held off-heap, so this sets a small batch size on the session
    unless one is already configured. Workers also release unused buffers before going idle.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)

    def apply_and_release(batches: _Batches) -> _Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release, schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` of bounded size with its code. Each worker deserializes it once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast size limits. It should be cheap to compute."""
    if df.count() > _BROADCAST_ROWS:
        return False
    n_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (n_bytes or 0) <= _MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a materialized lookup table with one row per ``key``.

    A small lookup table is broadcast. Otherwise, hot keys in ``df`` are salted.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    df = df.withColumn("_origin", F.spark_partition_id())
    return salted_join(df, lookup_df, [key], "_origin", how).drop("_origin")


def with_exclusive_prefix_sum(
    df: DataFrame, order: list[Column], value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over all prior rows, collecting only one subtotal per partition."""
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_part", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ordered")
    subtotals = dict(partitioned_df.groupBy("_part").agg(F.sum(value)).collect())
    prior_sums = (
        subtotals.get(partition, 0) for partition in range(max(subtotals, default=0))
    )
    partition_offsets = F.from_json(
        F.lit(str([0, *accumulate(prior_sums)])), "array<bigint>"
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.get(partition_offsets, "_part") + F.zeroifnull(
        F.sum(value).over(window)
    )
    return partitioned_df.withColumn(name, prefix_sum).drop("_part")
