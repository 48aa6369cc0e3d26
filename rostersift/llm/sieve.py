"""Thinning out the large side of a join before it is shuffled, with built-in functions only.

The keys of the other side go into a split-block Bloom filter (Putze, Sanders and Singler, 2007),
held as a table: a key picks one row, and sets one bit in each of that row's lanes.
"""

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most rows of the filter, and so of its broadcast: 32 MB of bits. About one stranger in 1,000
# passes it at 16 million keys, and more beyond that.
MAX_BLOCKS = 2**19

_KEYS_PER_BLOCK = 16
_LANES = 8
_BIT_INDEX_BITS = 6


def apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """All ``rows`` whose ``key`` is in the stored table ``wanted``, and few others. No row moves.

    ``key`` must be a well-mixed 64-bit hash. A row with a null key never passes.
    """
    blocks = min(max(math.ceil(wanted.count() / _KEYS_PER_BLOCK), 1), max_blocks)
    block = F.pmod(F.hash(key), F.lit(blocks))
    bits = {f"_lane_{lane}": _bit_mask(key, lane) for lane in range(_LANES)}
    lanes = wanted.groupBy(block.alias("_block")).agg(
        *(F.bit_or(bit).alias(lane) for lane, bit in bits.items())
    )
    are_set = (F.col(lane).bitwiseAND(bit) != 0 for lane, bit in bits.items())
    passes = functools.reduce(operator.and_, are_set, block == F.col("_block"))
    return rows.join(F.broadcast(lanes), passes).drop("_block", *bits)


def _bit_mask(key: str, lane: int) -> Column:
    place = f"CAST(shiftright(`{key}`, {lane * _BIT_INDEX_BITS}) & {2**_BIT_INDEX_BITS - 1} AS INT)"
    return F.expr(f"shiftleft(1L, {place})")
