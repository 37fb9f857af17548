"""Reassemble records with multiline quoted fields from files that are read as parallel splits.

A task cannot know whether its split starts inside quotes, so each line carries its ending quote state for both
cases. These state transitions are composed first within each split, then across splits using one row per split.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barframe.functions.numbers import holds
from barframe.scratch import materialize, workspace
from barframe.sources.pieces import (
    SPLIT_KEY_COLUMNS,
    across_splits_window,
    with_running_total,
    within_split_window,
)


def strip_line_ending() -> Column:
    """Strip the carriage return of a CRLF from ``line``. One with no following line feed is kept as data."""
    return F.when(F.col("is_ended"), F.regexp_replace("line", r"\r\z", "")).otherwise(
        F.col("line")
    )


def assemble_records(
    lines: DataFrame, skip_lines: int, skip_blank_lines: bool
) -> DataFrame:
    """Assemble lines into records, returning ``file_id``, a zero-based ``record_no`` and ``record``.

    Each ``line`` belongs to a split (``piece``) of its file and is ordered by ``serial``. ``opens`` and ``stays_open``
    indicate whether it ends inside quotes when starting outside or inside them, respectively. ``can_close`` marks a
    line with a quote that would end a field. An unclosed quote is literal and does not consume the rest of the file.
    """
    with workspace(lines.sparkSession) as persist:
        lines = persist(lines)
        if skip_lines:
            lines = with_running_total(lines, "line_no", F.lit(1), persist).filter(
                F.col("line_no") > skip_lines
            )
        flagged = _with_continuation_flags(lines, persist)
        flagged = flagged.withColumn(
            "line",
            F.when(F.col("joins_next"), F.col("line")).otherwise(strip_line_ending()),
        )
        if skip_blank_lines:
            flagged = flagged.filter(F.col("joins_previous") | (F.col("line") != ""))
        numbered = with_running_total(
            flagged, "record_no", ~F.col("joins_previous"), persist, start=-1
        )
        is_single_line = (~F.col("joins_previous") & ~F.col("joins_next")).alias(
            "is_whole"
        )
        record_lines = materialize(
            numbered.select(
                *SPLIT_KEY_COLUMNS, "serial", "record_no", "line", is_single_line
            )
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("piece", "serial", "line")))[
        "line"
    ]
    multiline = (
        record_lines.filter("NOT is_whole")
        .groupBy("file_id", "record_no")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return (
        record_lines.filter("is_whole")
        .select("file_id", "record_no", F.col("line").alias("record"))
        .union(multiline)
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``opens`` and ``stays_open`` with the cumulative quote state from the window's start to each row.

    A transition preserves, toggles or resets the state, so the result is the parity of ``opens`` since the last reset.
    """
    opens = F.col("opens").cast("long")
    toggles = F.col("flips")
    reset_offset = F.last(
        F.when(F.col("opens") == F.col("stays_open"), toggles - opens), ignorenulls=True
    ).over(window)
    start_states = {"opens": 0, "stays_open": 1}
    end_states = {
        name: F.coalesce(toggles - reset_offset, toggles + start) % 2 == 1
        for name, start in start_states.items()
    }
    return (
        transitions.withColumn("flips", F.sum(opens).over(window))
        .withColumns(end_states)
        .drop("flips")
    )


def _with_continuation_flags(
    lines: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``joins_previous`` and ``joins_next``, which flag whether the adjacent line is part of the same record."""
    position = F.struct("piece", "serial")
    line_states = _accumulate_quote_state(lines, within_split_window())
    split_states = line_states.groupBy(*SPLIT_KEY_COLUMNS).agg(
        *(F.max_by(name, "serial").alias(name) for name in ("opens", "stays_open")),
        F.max(F.when(F.col("can_close"), position)).alias("last_close"),
    )
    split_start_states = _accumulate_quote_state(
        split_states, across_splits_window()
    ).select(
        *SPLIT_KEY_COLUMNS,
        F.lag("opens", default=False).over(across_splits_window()).alias("enters_open"),
        F.max("last_close").over(Window.partitionBy("file_id")).alias("last_close"),
    )
    ends_in_quotes = F.when(F.col("enters_open"), F.col("stays_open")).otherwise(
        F.col("opens")
    )
    starts_in_quotes = F.coalesce(
        F.lag(ends_in_quotes).over(within_split_window()), "enters_open"
    )
    return line_states.join(persist(split_start_states), SPLIT_KEY_COLUMNS).withColumns(
        {
            "joins_previous": starts_in_quotes & holds(position <= F.col("last_close")),
            "joins_next": ends_in_quotes & holds(position < F.col("last_close")),
        }
    )
