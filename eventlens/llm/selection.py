"""Filter and replicate documents without shuffling the documents themselves.

A small selection is broadcast. A large one is written to shared storage, partitioned by source
Parquet file and row range, so each scan task reads only the partitions for its own rows. A shuffle
join is used only when the documents don't map directly to rows of Parquet files.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import run_offsets
from eventlens.llm.storage import folder_uri, read_partition
from eventlens.llm.tables import fits_broadcast, lookup_join, row_key, materialize
from eventlens.operators.skew import salted_join
from eventlens.session import new_scratch_path

_STRETCH_BITS = 18


def keep_first_per_group(
    docs: DataFrame, members: DataFrame, group_col: str
) -> DataFrame:
    """Keep one row of ``docs`` per ``group_col`` in ``members``, joining on ``row_key("text")``.

    The row with the smallest id is kept, nulls last. If it has duplicates, an arbitrary one is kept.
    """
    sort_key = F.struct(F.isnull("row_key.doc_id"), "row_key")
    distinct = members.groupBy(group_col, "row_key").agg(
        (F.count("*") > 1).alias("is_repeated")
    )
    first = F.min_by(F.struct("row_key", "is_repeated"), sort_key).alias("first")
    first_keys = materialize(
        distinct.groupBy(group_col).agg(first).select("first.*"), "firsts"
    )

    if (
        not fits_broadcast(first_keys)
        and (locations := _get_row_locations(docs, row_key("text"))) is not None
    ):
        first_locations = locations.groupBy("row_key").agg(
            F.min("place").alias("place")
        )
        return _select_by_location(
            docs,
            first_locations.join(first_keys, "row_key").withColumn("copies", F.lit(1)),
        )

    selected = lookup_join(
        docs.select(F.struct("*").alias("doc"), row_key("text")), first_keys, "row_key"
    )
    if not first_keys.filter("is_repeated").isEmpty():
        deduplicated = selected.filter("is_repeated").dropDuplicates(["row_key"])
        selected = selected.filter("NOT is_repeated").unionByName(deduplicated)
    return selected.select("doc.*")


def replicate_by_key(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, joining ``key`` to ``row_key`` in ``copy_counts``."""
    copy_counts = materialize(
        copy_counts.filter(F.col("copies") > 0).select("row_key", "copies"), "copies"
    )
    if (
        not fits_broadcast(copy_counts)
        and (locations := _get_row_locations(docs, key)) is not None
    ):
        return _select_by_location(
            docs, salted_join(locations, copy_counts, ["row_key"], "place")
        )
    selected = lookup_join(
        docs.select(F.struct("*").alias("doc"), key), copy_counts, "row_key"
    )
    return repeat_rows(selected, "copies").select("doc.*")


def repeat_rows(df: DataFrame, count_col: str, step: int = 4096) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in chunks of ``step`` to avoid large arrays."""
    total = F.col(count_col)
    chunk_start = F.col("_first")
    chunk_starts = F.when(total > 0, F.sequence(F.lit(1), total, F.lit(step)))
    chunks = df.withColumn("_first", F.explode(chunk_starts))
    copy_indices = F.sequence(chunk_start, F.least(chunk_start + step - 1, total))
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop("_first", "_copy")


def _place(docs: DataFrame) -> Column:
    """Build a row's location: a hash of its file and row range (``stretch``) and offset (``row``)."""
    metadata = docs.metadataColumn("_metadata")
    range_id = F.xxhash64(
        metadata["file_path"], F.shiftright(metadata["row_index"], _STRETCH_BITS)
    )
    row_offset = metadata["row_index"] % (1 << _STRETCH_BITS)
    return F.struct(range_id.alias("stretch"), row_offset.alias("row")).alias("place")


def _get_row_locations(docs: DataFrame, key: Column) -> DataFrame | None:
    """Return each row's ``key`` and location, or None if locations are unavailable or not unique."""
    try:
        locations = docs.select(key, _place(docs))
    except AnalysisException:
        return None
    locations = materialize(locations, "places")
    is_unique = F.count_distinct("place.stretch", "place.row") == F.count("*")
    return locations if locations.agg(is_unique).first()[0] else None


def _select_by_location(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Select the row at each location (``place``) in ``copy_counts``, repeated ``copies`` times."""
    selection_dir = new_scratch_path(docs.sparkSession, "selection")
    rebalanced = copy_counts.select("place.*", "copies").hint("rebalance", "stretch")
    rebalanced.write.partitionBy("stretch").parquet(selection_dir)
    uri = folder_uri(docs.sparkSession, selection_dir)

    @F.arrow_udf("bigint")
    def lookup_copy_counts(range_ids: pa.Array, row_offsets: pa.Array) -> pa.Array:
        range_ids = range_ids.to_numpy()
        row_offsets = row_offsets.to_numpy()
        copies = np.zeros(len(row_offsets), np.int64)
        for start, end in pairwise(run_offsets(range_ids)):
            if partition := read_partition(uri, f"stretch={range_ids[start]}"):
                copies_by_row = np.bincount(
                    partition["row"], partition["copies"], 1 << _STRETCH_BITS
                )
                copies[start:end] = copies_by_row[row_offsets[start:end]]
        return pa.array(copies)

    location = _place(docs)
    copies = lookup_copy_counts(location["stretch"], location["row"]).alias("copies")
    return repeat_rows(
        docs.select(F.struct("*").alias("doc"), copies), "copies"
    ).select("doc.*")
