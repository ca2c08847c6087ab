"""Bounded-memory id sets, stored as rows of 64-bit words so that no task holds an entire set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.bits import WORD_BITS, hashed_bits, single_bit
from eventlens.functions.time import floor_div

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14

# At 4 ids per word and 6 bits per id, a full Bloom filter has a false positive rate of 1 in 250.
BLOOM_IDS_PER_WORD = 4
_BLOOM_BITS_PER_ID = 6


def bitmap(df: DataFrame, group_cols: Sequence[str], position: Column) -> DataFrame:
    """Build one bitmap per group with the bits at ``position`` set. Empty words are omitted."""
    positions = df.select(*group_cols, position.alias("_position"))
    word = floor_div("_position", WORD_BITS).alias("word")
    return merge_words(
        positions.select(
            *group_cols, word, single_bit(F.col("_position")).alias("bits")
        )
    )


def merge_words(words: DataFrame) -> DataFrame:
    """Merge bitmaps or Bloom filters with a bitwise OR."""
    return words.groupBy(*words.drop("bits").columns).agg(
        F.bit_or("bits").alias("bits")
    )


def count_bits(words: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the set bits in each group's bitmap as ``cnt``."""
    return words.groupBy(*group_cols).agg(F.sum(F.bit_count("bits")).alias("cnt"))


def bloom_probes(df: DataFrame, member_col: str, sizes: Sequence[int]) -> DataFrame:
    """Hash ``member_col`` to a ``word`` and ``bits`` for Bloom filters of ``sizes`` words.

    All bits of a member are in one word, so a membership test is a join on ``n_words`` and ``word``.
    """
    n_words = F.explode(F.array(*(F.lit(size).cast("bigint") for size in sizes)))
    return df.withColumn("n_words", n_words).withColumns(
        {
            "word": F.pmod(F.xxhash64(member_col), "n_words"),
            "bits": hashed_bits(member_col, _BLOOM_BITS_PER_ID),
        }
    )


def check_bloom_membership(
    probes: DataFrame,
    filters: DataFrame,
    active_size: int,
    member_col: str,
    time_col: str,
) -> DataFrame:
    """Set ``is_seen`` per member and integer time if the member occurs earlier or in ``filters``.

    False positives are possible, but false negatives are not. Earlier probes are added only to the
    filter of ``active_size`` words, because they would exceed the capacity of the others.
    """
    word_keys = ["n_words", "word"]
    preceding = (
        Window.partitionBy(*word_keys)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    added_bits = F.when(F.col("n_words") == active_size, F.col("bits"))
    seen_bits = F.zeroifnull(F.bit_or(added_bits).over(preceding)).bitwiseOR(
        F.zeroifnull("stored_bits")
    )
    return (
        probes.join(filters.withColumnRenamed("bits", "stored_bits"), word_keys, "left")
        .withColumn("is_seen", seen_bits.bitwiseAND(F.col("bits")) == F.col("bits"))
        .groupBy(member_col, time_col)
        .agg(F.bool_or("is_seen").alias("is_seen"))
    )
