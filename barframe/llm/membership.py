"""Join documents to a table of ids while avoiding a shuffle of the unmatched texts.

A small table is broadcast. For a larger one, a split-block Bloom filter is broadcast instead (Putze et al., 2007),
and only the rows that pass it are shuffled for the exact join. The filter is a DataFrame with one row per block.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.text import named
from barframe.llm import frames
from barframe.operators.keyed import balanced_join
from barframe.scratch import materialize

# Maximum number of 64-byte blocks per filter. The false positive rate is about 1% for up to 48 million keys.
FILTER_BLOCKS = 1_000_000

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 48

# Above this many keys per block, most rows would pass, so the filter is not worth building.
_MAX_KEYS_PER_BLOCK = 150


def join_listed(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide rows to a narrow lookup table that is cheap to count (``inner``, ``left_semi`` or ``left_anti``).

    The result matches a plain join at any size. Null keys never match, and hot keys are salted.
    ``rows`` may be evaluated several times, so it must be deterministic.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"cannot filter the rows of a {how} join")
    num_keys = lookup.count()
    if num_keys <= frames.BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    lookup = lookup.dropna(subset=key)
    if num_keys > FILTER_BLOCKS * _MAX_KEYS_PER_BLOCK:
        return balanced_join(rows, lookup, [key], how)
    blocks, may_match = _build_bloom_filter(
        rows, lookup, key, min(math.ceil(num_keys / _KEYS_PER_BLOCK), FILTER_BLOCKS)
    )
    joined = balanced_join(
        rows.join(blocks, may_match, "left_semi"), lookup, [key], how
    )
    return (
        joined.union(rows.join(blocks, may_match, "left_anti"))
        if how == "left_anti"
        else joined
    )


def _build_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str, size: int
) -> tuple[DataFrame, Column]:
    """Return the filter's blocks and the join condition that tests membership. Each key sets one bit per word."""
    join_key = named(key).try_cast(rows.select(named(key)).schema[0].dataType)
    block_id = F.pmod(F.xxhash64(join_key), F.lit(size))
    bit_hash = F.xxhash64(F.lit("bits"), join_key)
    bit_positions = [
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]
    block_col = frames.unique_column_name(rows, "block")
    words_col = frames.unique_column_name(rows, "words")
    words = F.array(
        *(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
            for bit in bit_positions
        )
    )
    blocks = materialize(
        lookup.groupBy(block_id.alias(block_col)).agg(words.alias(words_col))
    )
    may_match = block_id == F.col(block_col)
    for word, bit in enumerate(bit_positions):
        may_match &= F.getbit(F.col(words_col)[word], bit) == 1
    return F.broadcast(blocks), may_match
