"""Hashes and bit masks for counting unique visitors in bounded memory."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import as_column

WORD_BITS = 64

# The visitor bitmap has 2^29 bits (64 MB) and uses a hash multiplier of 61.
BITMAP_SIZE_LOG2 = 29
BITMAP_MULTIPLIER = 61

_MAX_BIGINT_CHARS = 20
_MAX_SIZE_LOG2 = 52


def bitmap_position(
    user_id: Column | str,
    size_log2: int = BITMAP_SIZE_LOG2,
    multiplier: int = BITMAP_MULTIPLIER,
) -> Column:
    """Compute the polynomial hash of an id's decimal string, modulo ``2 ** size_log2``.

    Each character is weighted by a power of ``multiplier``. The powers are reduced modulo the
    bitmap size in advance, so the sum can't overflow.
    """
    if not 0 <= size_log2 <= _MAX_SIZE_LOG2:
        raise ValueError(f"size_log2 must be between 0 and {_MAX_SIZE_LOG2}")
    size = 1 << size_log2
    powers = F.lit([pow(multiplier, power, size) for power in range(_MAX_BIGINT_CHARS)])
    reversed_chars = F.split(F.reverse(as_column(user_id).cast("string")), "")
    terms = F.transform(
        reversed_chars, lambda char, i: F.ascii(char).cast("bigint") * powers[i]
    )
    return (
        F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, term: acc + term) % size
    )


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    shift = F.pmod(position, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)


def hashed_bits(value: Column | str, n_bits: int) -> Column:
    """Return a 64-bit mask with up to ``n_bits`` bits set by independent hashes of ``value``."""
    bits = (single_bit(F.xxhash64(value, F.lit(salt))) for salt in range(n_bits))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
