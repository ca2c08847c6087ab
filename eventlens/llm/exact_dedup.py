"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

``<folder>/texts`` holds the compressed texts, so only keys and addresses are shuffled.
``<folder>/<version>/directory`` maps key prefixes to buckets, and the sibling ``buckets`` folder
holds the entries, partitioned by bucket. The task that owns a bucket groups its entries by key,
then fetches and compares their bytes, so a hash collision never produces a false match.

Each batch of documents creates a new version. It reads and rewrites only the buckets that its keys
map to, and references the rest in place. Earlier versions are immutable, and a previously indexed
text is reread only if a new text has the same key.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import hash_directory
from eventlens.llm.arrays import (
    columns_to_numpy,
    run_offsets,
    text_batches,
    rebatch_by_group,
)
from eventlens.llm.selection import keep_first_per_group
from eventlens.llm.storage import (
    ADDRESS_DDL,
    ADDRESS_TYPE,
    RecordAppender,
    RangeReader,
    folder_uri,
    read_partition,
)
from eventlens.llm.tables import lookup_join, map_wide_rows, row_key, materialize
from eventlens.llm.words import collapse_whitespace
from eventlens.session import get_shuffle_partitions

FIRST_VERSION = "first"

_CACHE_BYTES = 16 << 20
_BYTES_PER_CACHE_ENTRY = 400
_INDEX_SCHEMA = (
    f"bucket bigint, key bigint, address {ADDRESS_DDL}, "
    f"original {ADDRESS_DDL}, keep_id bigint, group_size bigint, is_known boolean"
)


def find_exact_duplicates(
    docs: DataFrame,
    folder: str,
    bucket_capacity: int = 4096,
    hash_fn: Callable[[bytes], int] = xxhash.xxh64_intdigest,
    version: str = FIRST_VERSION,
    extends: str | None = None,
) -> DataFrame:
    """Index ``docs`` as a new ``version``, and map each row to the row kept from its group.

    Texts are duplicates if their bytes match after collapsing runs of ASCII whitespace to a space.
    Null ``text`` is treated as empty. The result has ``doc_id``, ``keep_id`` (the group's smallest
    id, null only if all are), ``group_size``, ``kept``, ``text_sha256``, ``row_key`` and
    ``original``, the address of the group's text. Repeated rows are all counted, and are ``kept``
    if their id is ``keep_id``. Texts are never truncated, and empty input gives an empty result.

    ``extends`` names a base version, which must use the same ``hash_fn``. Texts already in it are
    flagged ``is_known``: their ``keep_id`` is unchanged, ``group_size`` includes the earlier rows,
    and none of their new rows is ``kept``.
    """
    spark = docs.sparkSession
    root_uri = folder_uri(docs.sparkSession, folder)
    texts_uri = f"{root_uri}/texts"
    rows = _merge_hot_keys(
        _store_texts(docs, texts_uri, hash_fn), bucket_capacity, texts_uri
    )
    entries = _entries(rows).withColumn("bucket", F.lit(1).cast("bigint"))
    if extends is None:
        directory = hash_directory.create_initial_directory(spark)
    else:
        directory = read_directory(spark, folder, extends)
        entries = hash_directory.with_bucket(entries.drop("bucket"), directory)
        existing = _read_index_entries(
            entries.select("bucket", "version").distinct(), root_uri
        )
        entries = entries.select(*existing.columns).union(existing)
    entries = materialize(entries, "entries")

    new_directory = hash_directory.grown(directory, entries, bucket_capacity, version)
    new_directory.write.parquet(f"{folder}/{version}/directory")
    updated_buckets = read_directory(spark, folder, version).filter(
        F.col("version") == version
    )
    bucketed_entries = hash_directory.with_bucket(
        entries.drop("bucket"), updated_buckets
    )
    bucketed_entries = bucketed_entries.repartitionByRange(
        get_shuffle_partitions(docs), "bucket"
    )
    index = materialize(_group_identical_entries(bucketed_entries, texts_uri), "index")
    index.write.partitionBy("bucket").parquet(f"{folder}/{version}/buckets")
    groups = index.drop("bucket", "key")
    return lookup_join(rows, groups, "address").select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        (F.equal_null("row_key.doc_id", "keep_id") & ~F.col("is_known")).alias("kept"),
        "text_sha256",
        "is_known",
        "row_key",
        "original",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    folder: str,
    version: str = FIRST_VERSION,
    extends: str | None = None,
) -> DataFrame:
    """Keep one row, with the smallest id, for each new group from ``find_exact_duplicates``."""
    members = find_exact_duplicates(docs, folder, version=version, extends=extends)
    return keep_first_per_group(docs, members.filter(~F.col("is_known")), "original")


def read_directory(
    spark: SparkSession, folder: str, version: str = FIRST_VERSION
) -> DataFrame:
    """Read each ``bucket`` of a version, its ``depth``, and the ``version`` that last wrote it."""
    return spark.read.parquet(f"{folder}/{version}/directory")


def _store_texts(
    docs: DataFrame, texts_uri: str, hash_fn: Callable[[bytes], int]
) -> DataFrame:
    """Store texts and return each row's key and address. A task-local cache skips recent copies."""
    arrow_schema = pa.schema(
        {"key": pa.int64(), "text_sha256": pa.string(), "address": ADDRESS_TYPE}
    )

    def store_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        cache, cache_bytes = {}, 0
        with closing(RecordAppender(texts_uri, ".zst")) as writer:
            for batch in text_batches(batches):
                if cache_bytes > _CACHE_BYTES:
                    cache, cache_bytes = {}, 0
                normalized = collapse_whitespace(batch["text"]).to_pylist()
                for text in normalized:
                    if text not in cache:
                        cache_bytes += len(text) + _BYTES_PER_CACHE_ENTRY
                        cache[text] = {
                            "key": hash_fn(text) >> 1,
                            "text_sha256": hashlib.sha256(text).hexdigest(),
                            "address": writer.append(compress(text)),
                        }
                result = pa.RecordBatch.from_pylist(
                    [cache[text] for text in normalized], arrow_schema
                )
                yield result.append_column("row_key", batch["row_key"])

    rows = docs.select(row_key("text"), F.col("text").cast("binary"))
    schema = f"key bigint, text_sha256 string, address {ADDRESS_DDL}, row_key {rows.dtypes[0][1]}"
    return map_wide_rows(rows, store_batches, schema)


def _entries(rows: DataFrame) -> DataFrame:
    first_id = F.min("row_key.doc_id").alias("first_id")
    n_rows = F.count("*").alias("n_rows")
    return rows.groupBy("key", "address").agg(
        first_id, n_rows, F.lit(False).alias("is_known")
    )


def _merge_hot_keys(rows: DataFrame, max_entries: int, texts_uri: str) -> DataFrame:
    """Pre-merge duplicates of hot keys using salting, since bucket splits cannot fix this skew."""
    entries = _entries(rows := materialize(rows, "addresses"))
    hot_keys = (
        entries.groupBy("key")
        .count()
        .filter(F.col("count") > max_entries)
        .select("key")
    )
    if (hot_keys := materialize(hot_keys, "crowded")).isEmpty():
        return rows
    salt = F.pmod(F.xxhash64("address"), F.lit(get_shuffle_partitions(rows)))
    salted = lookup_join(entries, hot_keys, "key").withColumn("bucket", salt)
    groups = _group_identical_entries(salted.repartition("bucket", "key"), texts_uri)
    rows = lookup_join(
        rows, materialize(groups["address", "original"], "copies"), "address", "left"
    )
    merged = rows.withColumn("address", F.coalesce("original", "address")).drop(
        "original"
    )
    return materialize(merged, "addresses")


def _read_index_entries(buckets: DataFrame, root_uri: str) -> DataFrame:
    """Return one entry per distinct text in ``buckets``, reading their files on the executors."""
    column_mapping = {
        "key": "key",
        "address": "address",
        "keep_id": "first_id",
        "group_size": "n_rows",
    }

    def read_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row for batch in batches for row in batch.to_pylist() if row["version"]
        ):
            stored = read_partition(
                f"{root_uri}/{row['version']}/buckets", f"bucket={row['bucket']}"
            )
            for batch in stored.to_batches() if stored else ():
                entries = batch.select([*column_mapping, "original"]).rename_columns(
                    column_mapping
                )
                yield entries.append_column(
                    "bucket", pa.repeat(row["bucket"], len(batch))
                )

    schema = (
        f"key bigint, address {ADDRESS_DDL}, first_id bigint, n_rows bigint, "
        f"original {ADDRESS_DDL}, bucket bigint"
    )
    stored = buckets.repartition(get_shuffle_partitions(buckets)).mapInArrow(
        read_buckets, schema
    )
    originals = stored.filter(F.col("address") == F.col("original")).drop("original")
    return originals.withColumn("is_known", F.lit(True))


def _group_identical_entries(entries: DataFrame, texts_uri: str) -> DataFrame:
    """Map each entry to the first byte-identical one in its ``bucket``, with group statistics."""

    def compare_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        with closing(RangeReader(texts_uri)) as reader:
            for batch in rebatch_by_group(batches, "bucket", "key"):
                offsets = run_offsets(*columns_to_numpy(batch, "bucket", "key"))
                addresses, originals = batch["address"], np.arange(len(batch))
                for run in np.flatnonzero(np.diff(offsets) > 1):
                    first_row_by_text: dict[bytes, int] = {}
                    for row in range(offsets[run], offsets[run + 1]):
                        text = decompress(reader.read(**addresses[row].as_py()))
                        originals[row] = first_row_by_text.setdefault(text, row)
                group_sizes = np.zeros(len(batch), np.int64)
                np.add.at(group_sizes, originals, batch["n_rows"].to_numpy())
                yield (
                    batch.select(["bucket", "key", "address"])
                    .append_column("original", addresses.take(originals))
                    .append_column("keep_id", batch["first_id"].take(originals))
                    .append_column("group_size", pa.array(group_sizes[originals]))
                    .append_column("is_known", batch["is_known"].take(originals))
                )

    sorted_entries = entries.sortWithinPartitions(
        "bucket", "key", F.desc("is_known"), F.asc_nulls_last("first_id"), "address"
    )
    return sorted_entries.mapInArrow(compare_texts, _INDEX_SCHEMA)
