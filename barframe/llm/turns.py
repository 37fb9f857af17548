"""Order the turns within each conversation, handling skew from very long conversations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.llm.frames import (
    join_lookup,
    coalesce_text,
    with_row_numbers,
    with_row_ids,
)
from barframe.scratch import materialize

# Conversations with more turns than this are numbered across multiple tasks.
TURNS_PER_TASK = 50_000


def normalize_turns(conversations: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, dropping null ids. A null role or text becomes empty."""
    text_columns = (coalesce_text(name).alias(name) for name in ("role", "text"))
    return conversations.select(
        F.col("conv_id").cast("long"), "turn", *text_columns
    ).dropna(subset="conv_id")


def number_turns(
    conversations: DataFrame, *values: Column | str, task_turns: int = TURNS_PER_TASK
) -> DataFrame:
    """Return each normalized turn's ``conv_id``, 1-based ``depth``, conversation size ``n_turns`` and ``values``.

    Rows are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows count as separate turns.
    Text is shuffled only if it is in ``values`` or is needed to break a tie. Conversations of up to ``task_turns``
    turns take one shuffle by id; longer ones are split across tasks, with the same result.
    """
    turns = normalize_turns(conversations)
    turn_key = F.xxhash64("conv_id", "turn").alias("place")
    grouped = turns.groupingSets([["conv_id", "turn"], ["conv_id"]], "conv_id", "turn")
    counts = grouped.agg(
        F.count("*").alias("n_turns"), (F.grouping("turn") == 1).alias("is_whole")
    )
    oversized_groups = materialize(
        counts.filter(
            F.col("n_turns") > F.when(F.col("is_whole"), task_turns).otherwise(1)
        )
    )
    ties = oversized_groups.filter("NOT is_whole")
    skewed_keys = oversized_groups.filter("is_whole").select("conv_id", "n_turns")

    tie_break = F.lit(0)
    if not ties.isEmpty():
        tied_keys = ties.select(turn_key, F.lit(True).alias("is_tied")).distinct()
        turns = join_lookup(turns.select("*", turn_key), tied_keys, "place", "left")
        tie_break = F.when(F.col("is_tied"), F.struct("role", "text"))
    projected = turns.select(
        "conv_id",
        "turn",
        tie_break.alias("tie_break"),
        F.struct(*values).alias("values"),
    )
    if skewed_keys.isEmpty():
        return _number_turns_with_window(projected)
    with_counts = join_lookup(projected, skewed_keys, "conv_id", "left")
    regular_turns = with_counts.filter("n_turns IS NULL")
    skewed_turns = with_counts.filter("n_turns IS NOT NULL")
    return _number_turns_with_window(regular_turns).union(
        _number_turns_by_range(skewed_turns)
    )


def _number_turns_with_window(turns: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy("conv_id").orderBy("turn", "tie_break")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    depth = F.row_number().over(ordered_window).cast("long").alias("depth")
    return turns.select(
        "conv_id",
        depth,
        F.count("*").over(unbounded_window).alias("n_turns"),
        "values.*",
    )


def _number_turns_by_range(turns: DataFrame) -> DataFrame:
    sort_columns = list(map(F.col, ("conv_id", "turn", "tie_break", "row_id")))
    numbered = with_row_numbers(with_row_ids(turns, "row_id"), "position", sort_columns)
    start_positions = materialize(
        numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    depth = (F.col("position") - F.col("first") + 1).alias("depth")
    return join_lookup(numbered, start_positions, "conv_id", "inner").select(
        "conv_id", depth, "n_turns", "values.*"
    )
