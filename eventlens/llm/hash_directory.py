"""The directory of an extendible hash index (Fagin et al., 1979), represented as a DataFrame.

Keys have 63 bits, and a bucket holds the keys that share a ``depth``-bit prefix. The bucket id is
a 1 bit followed by that prefix, so bucket 1 holds all keys and bucket b splits into 2b and 2b + 1.

The directory has ``2 ** depth`` slots for its deepest bucket, and doubles when that bucket splits.
It is stored as one row per bucket, each representing a range of slots, so doubling is free and
unbounded. Each row also records the ``version`` that contains the bucket's file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import lookup_join, materialize
from eventlens.operators.rows import union_all

KEY_BITS = 63

# At this depth a bucket covers only two keys, and any deeper bucket id would overflow a bigint.
_MAX_DEPTH = KEY_BITS - 1
_SPLITS_PER_PASS = 10


def create_initial_directory(spark: SparkSession) -> DataFrame:
    """Create the directory for an empty index."""
    null_version = F.lit(None).cast("string").alias("version")
    return (
        spark.range(1, 2, numPartitions=1)
        .toDF("bucket")
        .select("*", _depth(), null_version)
    )


def with_bucket(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each ``key``'s ``bucket`` and ``version``. Hashed keys leave few depths to probe."""
    depths = sorted(directory.agg(F.collect_set("depth")).first()[0])
    candidates = F.array(*(_bucket_at(F.lit(depth)) for depth in depths)).cast(
        "array<bigint>"
    )
    return lookup_join(
        rows.withColumn("bucket", F.explode(candidates)), directory, "bucket"
    )


def grown(
    directory: DataFrame, keys: DataFrame, capacity: int, version: str
) -> DataFrame:
    """Return the directory after splitting the modified buckets until they fit ``capacity``.

    ``keys`` has the ``key`` and ``bucket`` of every entry in those buckets. A bucket whose entries
    all share one key is left intact, since no split could separate them.
    """
    modified = keys.select("bucket").distinct()
    overfull = _find_overfull_buckets(keys, capacity)
    children = overfull.select(
        F.explode(F.array(2 * F.col("bucket"), 2 * F.col("bucket") + 1))
    )
    leaves = modified.union(children).join(overfull, "bucket", "left_anti")
    unchanged = directory.join(modified, "bucket", "left_anti").select(
        "bucket", "depth", "version"
    )
    return unchanged.union(leaves.select("bucket", _depth(), F.lit(version)))


def with_slots(directory: DataFrame) -> DataFrame:
    """Add each bucket's ``first_slot`` and ``last_slot`` at the directory's global depth."""
    suffix_bits = directory.agg(F.max("depth")).first()[0] - F.col("depth")
    prefix = F.col("bucket") - _shift_left(F.lit(1), F.col("depth"))
    start, end = (_shift_left(prefix + offset, suffix_bits) for offset in (0, 1))
    return directory.withColumns({"first_slot": start, "last_slot": end - 1})


def _find_overfull_buckets(keys: DataFrame, capacity: int) -> DataFrame:
    """Return all buckets that must split. Each pass over the keys resolves several levels."""
    results = []
    while True:
        target_depth = F.least(_depth() + _SPLITS_PER_PASS, F.lit(_MAX_DEPTH))
        cells = keys.groupBy(
            _depth(), target_depth.alias("last"), _bucket_at(target_depth).alias("cell")
        ).agg(
            F.count("*").alias("n"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        levels_up = F.explode(F.sequence(F.lit(0), F.col("last") - F.col("depth")))
        ancestor = F.call_function("shiftright", F.col("cell"), F.col("up")).alias(
            "bucket"
        )
        needs_split = ((F.sum("n") > capacity) & (F.min("low") < F.max("high"))).alias(
            "splits"
        )
        overfull = (
            cells.withColumn("up", levels_up)
            .groupBy(ancestor, "up")
            .agg(needs_split)
            .filter("splits")
        )
        overfull = materialize(overfull, "overfull")
        results.append(overfull.filter(F.col("up") > 0).select("bucket"))
        pending = overfull.filter((F.col("up") == 0) & (_depth() < _MAX_DEPTH)).select(
            "bucket"
        )
        if pending.isEmpty():
            return union_all(results)
        rebucketed = keys.select("key", _bucket_at(target_depth).alias("bucket"))
        keys = lookup_join(rebucketed, pending, "bucket")


def _depth() -> Column:
    return (F.length(F.bin("bucket")) - 1).alias("depth")


def _bucket_at(depth: Column) -> Column:
    leading_bits = F.call_function("shiftright", F.col("key"), KEY_BITS - depth)
    return _shift_left(F.lit(1), depth) + leading_bits


def _shift_left(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("bigint"), n_bits)
