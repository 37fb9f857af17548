"""Split a JSON array of any size into small arrays in parallel, regardless of line breaks.

The file is read as fragments delimited by closing braces. A running quote count identifies braces inside
strings, and the running bracket depth identifies which remaining braces end an element of the outer array.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.sources.pieces import with_running_total
from barframe.sources.scans import strip_bom

FRAGMENT_END = "}"

_SECTIONS_PER_RUN = 10_000


def split_json_arrays(
    raw_fragments: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Group the fragments ``read_splits`` delimits at ``FRAGMENT_END`` into sections whose ``text`` is a JSON array.

    ``section`` is zero-based per ``file_id``, and every section after the first starts with a placeholder element.
    Each ``run`` of sections is sorted within a single partition. The original array is valid if every section is
    valid and one of them has ``is_last`` set.
    """
    without_escapes = F.regexp_replace("value", r"(?s)\\.", "")
    decoded = raw_fragments.withColumn(
        "value", strip_bom(F.make_valid_utf8(F.col("value").cast("string")))
    )
    fragments = decoded.select(
        "*",
        _count_chars(without_escapes, '"').alias("quotes"),
        _bracket_depth_delta(without_escapes).alias("rise_from_outside"),
        _bracket_depth_delta(F.concat(F.lit('"'), without_escapes)).alias(
            "rise_from_inside"
        ),
    )
    quote_totals = with_running_total(
        persist(fragments), "all_quotes", F.col("quotes"), persist
    )
    starts_in_string = (F.col("all_quotes") - F.col("quotes")) % 2 == 1
    depth_delta = F.when(starts_in_string, F.col("rise_from_inside")).otherwise(
        F.col("rise_from_outside")
    )
    ends_element = (F.col("all_quotes") % 2 == 0) & (F.col("depth") == 1)
    totals = with_running_total(
        with_running_total(quote_totals, "depth", depth_delta, persist),
        "ended",
        ends_element,
        persist,
    )

    section = F.col("ended") - ends_element.cast("long")
    with_section_ids = totals.withColumns(
        {"section": section, "run": F.floor(section / _SECTIONS_PER_RUN)}
    )
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece", "serial", "value")))["value"],
        FRAGMENT_END,
    )
    is_last = ~F.bool_and("is_ended")
    text = F.concat_ws(
        "",
        F.when(F.col("section") > 0, "[0"),
        body,
        F.when(~is_last, f"{FRAGMENT_END}]"),
    )
    sections = with_section_ids.repartition("file_id", "run").groupBy(
        "file_id", "run", "section"
    )
    return sections.agg(
        text.alias("text"), is_last.alias("is_last")
    ).sortWithinPartitions("file_id", "section")


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _bracket_depth_delta(fragment: Column) -> Column:
    """Return the net change in bracket depth, ignoring strings. Escape sequences must already be removed."""
    brackets = F.regexp_replace(
        F.concat(fragment, F.lit(FRAGMENT_END)), r'"[^"]*+"?|[^"\[\]{}]++', ""
    )
    return _count_chars(brackets, "[{") - _count_chars(brackets, "]}")
