"""Jump consistent hashing (Lamping and Veach, 2014), implemented with built-in Spark functions.

A row's shard depends only on its key and the shard count, so no lookup table is needed. Growing from n to m
shards reassigns a fraction 1 - n / m of the keys, all of them to the new shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.text import named
from barframe.llm.frames import (
    unique_column_name,
    with_struct_fields,
    with_row_numbers,
    with_row_ids,
)

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757

# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128

_HALF_BITS = 32
_LOW_HALF_MASK = (1 << _HALF_BITS) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard id of a 64-bit integer key, matching the published algorithm bit for bit."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"cannot make {num_shards} shards")

    def make_state(random: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            random.alias("random"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        stride = float(1 << 31) / (F.shiftrightunsigned(state["random"], 33) + 1)
        next_state = make_state(
            _next_random(state["random"]),
            state["target"],
            (state["target"] + 1) * stride,
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    initial_state = make_state(_next_random(key.cast("long")), F.lit(0), F.lit(0))
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(
        jumps, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def compute_shard_id(key: Column, num_shards: int) -> Column:
    """Return the shard id of a key of any type. Keys that cast to the same string share a shard, as do all nulls."""
    return jump_hash(_hash_key(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column without a shuffle.

    Only the key is read, so text may be null, empty or of any length. Rows with the same key, including null, share
    a shard, and empty input gives empty output. An existing ``shard`` column is overwritten; all others pass through.
    """
    return with_struct_fields(
        df, F.struct(compute_shard_id(named(key), num_shards).alias("shard"))
    )


def assign_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each shard, ordered by key hash.

    Rows with the same key get adjacent slots in arbitrary order. A shard, or even a hot key, can span many tasks.
    """
    row_id_col = unique_column_name(sharded, "row_id")
    sort_keys = [_hash_key(named(key)), F.col(row_id_col)]
    return with_row_numbers(
        with_row_ids(sharded, row_id_col), "slot", sort_keys, within=["shard"]
    ).drop(row_id_col)


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    shard_ids = F.struct(
        compute_shard_id(named(key), num_shards).alias("shard"),
        compute_shard_id(named(key), new_num_shards).alias("new_shard"),
    )
    return with_struct_fields(df, shard_ids).filter(
        F.col("shard") != F.col("new_shard")
    )


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<n>``. Large shards are split into multiple files."""
    assign_shards(df, num_shards, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _hash_key(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))


def _next_random(value: Column) -> Column:
    """Compute ``value * _LCG_MULTIPLIER + 1`` modulo 2 ** 64 in 32-bit halves, as overflow raises in ANSI mode."""
    # A signed low half keeps every product below 2 ** 63.
    factor_high = (_LCG_MULTIPLIER >> _HALF_BITS) + 1
    factor_low = _LCG_MULTIPLIER - (factor_high << _HALF_BITS)
    high = F.shiftrightunsigned(value, _HALF_BITS)
    low = value.bitwiseAND(_LOW_HALF_MASK)
    result_low = low * factor_low + 1
    result_high = (
        (high * factor_low).bitwiseAND(_LOW_HALF_MASK)
        + low * factor_high
        + F.shiftright(result_low, _HALF_BITS)
    )
    return F.shiftleft(result_high, _HALF_BITS).bitwiseOR(
        result_low.bitwiseAND(_LOW_HALF_MASK)
    )
