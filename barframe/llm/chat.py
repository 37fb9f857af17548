"""Convert chat logs into training texts using built-in Spark functions.

Services often log a conversation again after every reply. Training on all those snapshots would duplicate
the early turns, so only conversations that are not a prefix of a longer one are rendered.

A log has one row per turn: ``conv_id``, the integer ``turn``, ``role`` and ``text``. Other columns are ignored.

- Turns are ordered by ``turn``, nulls first. Turn numbers may have gaps.
- Duplicate rows count once. Distinct messages with the same turn number are all kept, ordered by hash.
- A null role becomes ``unknown`` and a null text becomes empty. Rows with a null ``conv_id`` are dropped.
- No task needs a whole conversation: a long one is split into parts of about ``turns_per_part`` messages,
  regardless of turn numbering. Splits fall on exchange boundaries, so a reply stays with its prompt. Only an
  exchange that is itself longer than a part can be split.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.llm.frames import join_lookup, coalesce_text, with_row_numbers
from barframe.llm.membership import join_listed
from barframe.scratch import materialize

TURNS_PER_PART = 4096

_PART_KEY_COLUMNS = ["conv_id", "part"]
_DIGEST_BYTES = 16

# A prefix hash consists of two independent 64-bit halves.
_DIGEST_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, value: Column) -> Column:
        """Escape template markers in the value by inserting a space, so that a message cannot inject a turn."""
        for marker in (self.opening, self.closing):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return value


def deduplicate_conversations(
    chat_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per part of each conversation that is not a prefix of a longer one.

    Conversations are compared by role and text, not turn number. Among duplicates, the lowest ``conv_id`` is kept.
    The output columns are ``conv_id``, ``part`` and ``n_copies``, the number of identical conversations.
    """
    parts = _drop_prefix_conversations(
        _assign_parts(
            _prepare_turns(chat_log), turns_per_part, ChatTemplate.trained_role
        )
    )
    return parts.select("conv_id", F.col("number").alias("part"), "n_copies")


def format_conversations(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render deduplicated conversations: ``conv_id``, ``part``, ``n_copies``, ``n_turns``, ``text``, ``loss_spans``.

    A conversation's full text is the concatenation of its ``n_parts`` parts (usually one), and ``turn_offset`` is
    the number of messages before a part. ``loss_spans`` covers the trained role's messages and their closing
    markers, as ``start`` and exclusive ``end`` code point offsets within the part. An empty log returns no rows.
    """
    messages = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    ).alias("messages")
    turns = _assign_parts(
        _prepare_turns(chat_log), turns_per_part, template.trained_role
    )
    deduplicated = (
        turns.groupBy(*_PART_KEY_COLUMNS)
        .agg(messages)
        .join(_drop_prefix_conversations(turns), _PART_KEY_COLUMNS)
    )

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), template.defused(message["role"]), F.lit("\n")
        )
        body = F.concat(template.defused(message["text"]), F.lit(template.closing))
        is_trained_role = message["role"] == template.trained_role
        return F.struct(
            header.alias("head"), body.alias("body"), is_trained_role.alias("trained")
        )

    rendered = deduplicated.withColumn(
        "messages", F.transform("messages", render_message)
    )
    turn_texts = F.transform(
        "messages",
        lambda message: F.concat(message["head"], message["body"], F.lit("\n")),
    )
    return rendered.select(
        "conv_id",
        F.col("number").alias("part"),
        "n_copies",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join(turn_texts, "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
        "n_parts",
        "turn_offset",
    )


def _prepare_turns(chat_log: DataFrame) -> DataFrame:
    turns = chat_log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        coalesce_text().alias("text"),
    )
    message = F.concat_ws("\n", F.length("role"), "role", "text")
    return turns.withColumn(
        "digest", F.unhex(F.sha2(message, 256)).substr(1, _DIGEST_BYTES)
    )


def _assign_parts(turns: DataFrame, turns_per_part: int, reply_role: str) -> DataFrame:
    """Add the ``part`` column. Only conversations with more than ``turns_per_part`` rows need a distributed sort."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    # Always 0. A literal would be optimized out of the grouping keys, so the next join would reshuffle the texts.
    unsplit_turns = turns.withColumn("part", F.isnull("conv_id").cast("long"))
    if long_conv_ids.isEmpty():
        return unsplit_turns
    long_conv_turns = materialize(
        join_listed(turns, long_conv_ids, "conv_id", "left_semi").distinct()
    )
    numbered = with_row_numbers(
        long_conv_turns,
        "position",
        [F.col(name) for name in ("conv_id", "turn", "digest")],
    )
    start_positions = materialize(
        numbered.groupBy("conv_id").agg(F.min("position").alias("start"))
    )
    turn_index = F.col("position") - F.col("start")
    indexed_turns = join_lookup(
        numbered, start_positions, "conv_id", "inner"
    ).withColumn("place", turn_index)
    split_turns = _split_between_exchanges(
        indexed_turns, turns_per_part, reply_role
    ).select(unsplit_turns.columns)
    return join_listed(
        unsplit_turns, long_conv_ids, "conv_id", "left_anti"
    ).unionByName(split_turns)


def _split_between_exchanges(
    turns: DataFrame, block_size: int, reply_role: str
) -> DataFrame:
    """Add ``part``, splitting each block of ``block_size`` turns at its first prompt that follows a reply.

    Blocks start one turn early so that ``lag`` sees the preceding turn. A block with no reply is split at its start.
    """
    turn_index = F.col("place")
    block = F.col("block")
    is_reply = F.col("role") == reply_role
    block_window = Window.partitionBy("conv_id", "block")
    is_exchange_start = ~is_reply & F.lag(is_reply).over(block_window.orderBy("place"))
    fallback_index = F.when(~F.bool_or(is_reply).over(block_window), block * block_size)
    split_index = F.coalesce(F.min("opening").over(block_window), fallback_index)
    return (
        turns.withColumn("block", F.floor((turn_index + 1) / block_size))
        .withColumn("opening", F.when(is_exchange_start, turn_index))
        .withColumn(
            "part",
            F.when((block == 0) | (turn_index >= split_index), block).otherwise(
                block - 1
            ),
        )
    )


def _drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    digests = materialize(turns.select(*_PART_KEY_COLUMNS, "turn", "digest").distinct())
    numbered = _with_running_aggregates(
        digests.withColumn("count", F.lit(1)), ["count"], F.sum, operator.add
    )
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "running_count", "digest")
        for half in _DIGEST_HALVES
    }
    hashed = materialize(
        _with_running_aggregates(
            numbered.withColumns(turn_hashes), _DIGEST_HALVES, F.bit_xor, _xor
        ).drop("digest")
    )

    prefix_hash_cols = (
        _xor(F.col(f"running_{half}"), F.col(half)).alias(half)
        for half in _DIGEST_HALVES
    )
    prefix_hashes = (
        hashed.filter(F.col("running_count") > 1).select(*prefix_hash_cols).distinct()
    )
    conv_hashes = hashed.groupBy("conv_id").agg(
        *(F.bit_xor(half).alias(half) for half in _DIGEST_HALVES)
    )
    distinct_convs = conv_hashes.groupBy(*_DIGEST_HALVES).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    non_prefix_convs = distinct_convs.join(
        prefix_hashes, list(_DIGEST_HALVES), "left_anti"
    ).drop(*_DIGEST_HALVES)
    parts = (
        hashed.groupBy(*_PART_KEY_COLUMNS)
        .agg((F.min("running_count") - 1).alias("turn_offset"))
        .join(non_prefix_convs, "conv_id")
    )
    conv_window = Window.partitionBy("conv_id")
    part_number = F.count("*").over(conv_window.orderBy("part")) - 1
    return parts.withColumns(
        {"number": part_number, "n_parts": F.count("*").over(conv_window)}
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _with_running_aggregates(
    turns: DataFrame,
    columns: list[str] | tuple[str, ...],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``running_<name>``: the cumulative aggregate within each part, combined with the totals of earlier parts."""
    part_window = (
        Window.partitionBy(*_PART_KEY_COLUMNS)
        .orderBy("turn", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_parts_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_totals = turns.groupBy(*_PART_KEY_COLUMNS).agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    carry = F.struct(
        *(aggregate(name).over(prior_parts_window).alias(name) for name in columns)
    )
    prior_totals = part_totals.select(*_PART_KEY_COLUMNS, carry.alias("carry")).filter(
        F.col("part") > 0
    )
    running_cols = {
        f"running_{name}": combine(
            aggregate(name).over(part_window),
            F.coalesce(F.col("carry")[name], F.lit(0)),
        )
        for name in columns
    }
    return (
        turns.join(prior_totals, _PART_KEY_COLUMNS, "left")
        .withColumns(running_cols)
        .drop("carry")
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["head"])
        end = start + F.length(message["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_value = F.struct(
        F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return F.aggregate(
        messages, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )
