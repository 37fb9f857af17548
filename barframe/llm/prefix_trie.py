"""Build a trie of conversation prefixes to estimate the savings from prefix caching or tree-structured batching.

The trie is built by van Emde Boas recursion. A *path* is a sequence of turns starting below a node with a known id.
Each path is split at half the height, and the *cut node* at the split is identified by a hash of the preceding turns.
The upper halves form one trie and the lower halves form a forest rooted at the cut nodes. The two are independent,
so they are split again in the same pass, and identical paths are merged along the way. Single-turn paths are the
nodes. Finally, the totals of each lower forest are rolled up into its cut node. Conversations of ``n`` turns
therefore take ``log n`` steps instead of ``n``.

Each path row has ``cuts`` (the ids of the cut nodes above it, the last being its parent at depth ``top``),
``symbols`` (the concatenated turn digests), ``words`` (the word count per turn), ``end`` (the id of its last node,
if the path is of full height) and ``continues`` (whether any conversation extends past it).
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.llm.batches import compute_text_struct
from barframe.llm.frames import join_lookup
from barframe.llm.turns import number_turns, normalize_turns
from barframe.llm.words import count_words
from barframe.operators.keyed import balanced_join
from barframe.scratch import materialize, workspace

# Maximum number of turns per row. Longer conversations are initially split across several rows.
ROW_TURNS = 1024

# Merging identical paths requires a shuffle, which costs more than splitting the duplicates a few times.
_CUTS_PER_SHUFFLE = 3
# Few nodes reach this depth, and rollups at or beyond it only scan those nodes.
_DEEP = 8
_NODE_ID_BYTES = 16
_ROOT_ID = bytes(_NODE_ID_BYTES)
_PATH_COLUMNS = ("cuts", "end", "top", "symbols", "words")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")

Materializer = Callable[[DataFrame], DataFrame]


class PrefixTrie(NamedTuple):
    """A prefix trie: ``nodes`` has one row per node, and ``ends`` maps each ``conv_id`` to its terminal ``node``.

    A ``node`` is a distinct prefix of ``depth`` turns, and ``symbol`` is the digest of its last turn. ``n_convs`` counts
    the conversations with that prefix, and ``conv_id`` is their minimum id. Each node also has ``parent``,
    ``parent_conv_id`` and ``n_children``. For its subtree, including the node itself, ``n_leaves`` counts the leaves and
    ``saved_tokens`` counts the words that need no reprocessing if each node's turn is processed only once.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn. Both are null for the root."""
        texts = (
            normalize_turns(conversations)
            .select("conv_id", _turn_digest(), "role", "text")
            .distinct()
        )
        join_key = F.struct("conv_id", "symbol").alias("turn_key")
        nodes = self.nodes.select("*", join_key)
        return balanced_join(
            nodes, texts.select(join_key, "role", "text"), ["turn_key"], "left"
        ).drop("turn_key")


def build_prefix_trie(
    conversations: DataFrame, ids: DataFrame | None = None, row_turns: int = ROW_TURNS
) -> PrefixTrie:
    """Build a trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``, comparing turns by role and text.

    Turns are ordered by ``turn`` (nulls first), then by role and text; a duplicate row counts as another turn. A null
    role or text is treated as empty, and texts and conversations are never truncated. Rows with a null ``conv_id``
    and extra columns are ignored. A ``conv_id`` that appears only in ``ids`` has no turns and ends at the root. With
    no conversations, the trie has no nodes. ``row_turns`` must be a power of two and only affects the node ids.
    """
    if row_turns < 2 or row_turns.bit_count() != 1:
        raise ValueError(f"row_turns must be a power of two from 2 on, not {row_turns}")
    n_words = compute_text_struct(lambda texts: [count_words(texts)], "n_words int")[
        "n_words"
    ]
    turns = number_turns(conversations, _turn_digest(), n_words.alias("n_words"))
    with workspace(conversations.sparkSession) as store:
        rows = store(
            _collect_turns(
                turns.withColumn("continues", F.col("depth") < F.col("n_turns")),
                row_turns,
            )
        )
        max_depth = rows.agg(F.max(F.col("top") + F.size("words"))).first()[0] or 0
        height = 1 << max(max_depth - 1, 1).bit_length()
        row_height = min(height, row_turns)
        paths = _build_row_paths(rows, height, row_turns, store)
        ends = materialize(_find_terminal_nodes(paths, row_height, ids))
        single_turns = _split_into_single_turns(
            paths.withColumn("n_convs", F.lit(1)), row_height
        )
        nodes = store(_to_nodes(single_turns))
        return PrefixTrie(
            materialize(
                _enrich_nodes(
                    nodes, _compute_subtree_totals(nodes, height, store), ends, store
                )
            ),
            ends,
        )


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, _NODE_ID_BYTES)


def _turn_digest() -> Column:
    return _digest(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias(
        "symbol"
    )


def _halved_heights(height: int) -> list[int]:
    return [height >> level for level in range(1, height.bit_length())]


def _struct_array(*structs: dict[str, Column]) -> Column:
    return F.array(
        *(
            F.struct(*(value.alias(name) for name, value in fields.items()))
            for fields in structs
        )
    )


def _cut(paths: DataFrame, cut_height: int) -> DataFrame:
    """Split each path into its first ``cut_height`` turns and, if any turns remain, a path below the cut node."""
    n_bytes = cut_height * _NODE_ID_BYTES
    has_remainder = F.size("words") > cut_height
    upper = {
        "cuts": F.col("cuts"),
        "end": F.col("cut"),
        "top": F.col("top"),
        "symbols": F.substring("symbols", 1, n_bytes),
        "words": F.slice("words", 1, cut_height),
        "continues": F.col("continues") | has_remainder,
    }
    lower = {
        "cuts": F.array_append("cuts", F.col("cut")),
        "end": F.col("end"),
        "top": F.col("top") + cut_height,
        "symbols": F.substring("symbols", n_bytes + 1, n_bytes),
        "words": F.slice("words", cut_height + 1, cut_height),
        "continues": F.col("continues"),
    }
    with_cut_id = paths.withColumn(
        "cut", _digest(F.concat(F.element_at("cuts", -1), upper["symbols"]))
    )
    other_cols = (name for name in paths.columns if name not in upper)
    return with_cut_id.select(
        *other_cols,
        F.inline(
            F.slice(_struct_array(upper, lower), 1, 1 + has_remainder.cast("int"))
        ),
    )


def _collect_turns(turns: DataFrame, row_turns: int) -> DataFrame:
    """Group each conversation into rows of at most ``row_turns`` turns."""
    top = (F.col("depth") - 1).bitwiseAND(-row_turns).alias("top")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", F.hex("symbol").alias("symbol"), "n_words"))
    )
    grouped = turns.groupBy("conv_id", top).agg(
        sorted_turns.alias("turns"), F.bool_and("continues").alias("continues")
    )
    symbols = F.unhex(F.array_join("turns.symbol", "")).alias("symbols")
    word_counts = F.col("turns.n_words").alias("words")
    return grouped.select("conv_id", "top", "continues", symbols, word_counts)


def _build_row_paths(
    rows: DataFrame, height: int, row_turns: int, store: Materializer
) -> DataFrame:
    """Convert materialized conversation rows to paths.

    Cut node ids between the rows of a long conversation come from the same recursion, treating each row as one turn.
    """
    root_path_cols = {
        "cuts": F.array(F.lit(_ROOT_ID)),
        "end": _digest(F.concat(F.lit(_ROOT_ID), "symbols")),
    }
    if height <= row_turns:
        return rows.withColumns(root_path_cols)

    is_short = (F.col("top") == 0) & (F.size("words") < row_turns)
    turn_cols = {
        "depth": F.expr(f"top DIV {row_turns} + 1"),
        "symbol": _digest(F.col("symbols")),
        "n_words": F.lit(0),
    }
    coarse_rows = store(
        _collect_turns(rows.filter(~is_short).withColumns(turn_cols), row_turns)
    )
    coarse_paths = _build_row_paths(coarse_rows, height // row_turns, row_turns, store)
    single_row_paths = reduce(
        _cut, _halved_heights(min(height // row_turns, row_turns)), coarse_paths
    )
    node_ids = single_row_paths.select(
        "conv_id", (F.col("top") * row_turns).alias("top"), "cuts", "end"
    )
    return (
        rows.filter(is_short)
        .withColumns(root_path_cols)
        .unionByName(store(rows.join(store(node_ids), ["conv_id", "top"])))
    )


def _split_into_single_turns(
    pending: DataFrame, height: int, active: DataFrame | None = None
) -> DataFrame:
    """Return the distinct single-turn paths in all forests of the given height.

    Materialized paths stay in ``pending`` until the height drops to their length, so that a few long conversations
    do not force all the short ones through extra shuffles.
    """
    if height == 1:
        return active
    cut_heights = _halved_heights(height)
    stage_heights = cut_heights[: (len(cut_heights) - 1) % _CUTS_PER_SHUFFLE + 1]
    reaches_cut = F.size("words") >= stage_heights[-1]
    paths = (
        pending.filter(reaches_cut)
        if active is None
        else active.unionByName(pending.filter(reaches_cut))
    )
    conv_aggs = F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    merged = (
        reduce(_cut, stage_heights, paths)
        .groupBy(*_PATH_COLUMNS)
        .agg(*conv_aggs, F.bool_or("continues").alias("continues"))
    )
    return _split_into_single_turns(
        pending.filter(~reaches_cut), stage_heights[-1], merged
    )


def _find_terminal_nodes(
    paths: DataFrame, height: int, ids: DataFrame | None
) -> DataFrame:
    terminal_paths = paths.filter(~F.col("continues"))
    for cut_height in _halved_heights(height):
        terminal_paths = _cut(terminal_paths, cut_height).filter(~F.col("continues"))
    ends = terminal_paths.select("conv_id", F.col("end").alias("node"))
    if ids is None:
        return ends
    distinct_ids = ids.select(F.col("conv_id").cast("long")).dropna().distinct()
    return ends.join(distinct_ids, "conv_id", "full").withColumn(
        "node", F.coalesce("node", F.lit(_ROOT_ID))
    )


def _to_nodes(single_turns: DataFrame) -> DataFrame:
    """Convert single-turn paths to non-root nodes, each with its own contribution to the subtree totals."""
    return single_turns.select(
        F.col("end").alias("node"),
        F.element_at("cuts", -1).alias("parent"),
        F.col("symbols").alias("symbol"),
        (F.col("top") + 1).alias("depth"),
        "cuts",
        "conv_id",
        "n_convs",
        (~F.col("continues")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")[0]).alias("saved_tokens"),
    )


def _compute_subtree_totals(
    nodes: DataFrame, height: int, store: Materializer
) -> DataFrame:
    """Compute descendant totals for each ``node`` of even ``depth``, from the tallest forests to the shortest.

    The bottom nodes of a lower forest were cut nodes at a greater height, so their descendants are already rolled up.
    Its other nodes still have only their own contribution, so summing the forest covers all descendants of its cut node.
    """
    contributions = nodes.select("node", "depth", "cuts", *_TOTAL_COLUMNS)
    depth = F.col("depth")
    deep_nodes = contributions.filter(depth >= _DEEP)
    rollups = contributions.limit(0)
    if height > 2 * _DEEP:
        deep_nodes = store(deep_nodes.hint("rebalance").sortWithinPartitions("depth"))
    for cut_height in _halved_heights(height)[:-1]:
        eligible = (deep_nodes if cut_height >= _DEEP else contributions).filter(
            depth >= cut_height
        )
        lower = eligible.union(rollups).filter((depth - 1).bitwiseAND(cut_height) != 0)
        # Each set bit of the zero-based depth corresponds to one ancestor cut node, not counting the root.
        cut_id = F.col("cuts")[F.bit_count((depth - 1).bitwiseAND(-cut_height))]
        rollup = (
            eligible.filter(depth % (2 * cut_height) == cut_height)
            .drop(*_TOTAL_COLUMNS)
            .join(_sum_totals_by_node(cut_id, lower), "node")
        )
        rollups = rollups.union(store(rollup))
    return rollups


def _sum_totals_by_node(node: Column, contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(node.alias("node")).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _enrich_nodes(
    nodes: DataFrame, rollups: DataFrame, ends: DataFrame, store: Materializer
) -> DataFrame:
    """Return all nodes, including the root, with their subtree totals, ``parent_conv_id`` and ``n_children``."""
    root = ends.groupBy(F.lit(_ROOT_ID).alias("node"), F.lit(0).alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    attribute_cols = ("parent", "symbol", "conv_id", "depth", "n_convs")
    node_fields = {
        name: F.col(name) for name in ("node", *attribute_cols, *_TOTAL_COLUMNS)
    } | {"is_child": F.lit(False)}
    # The last forests are single nodes of even depth, which are rolled up in the aggregation that counts children.
    parent_fields = (
        dict.fromkeys(node_fields, F.lit(None))
        | {"node": F.element_at("cuts", -1), "is_child": F.col("parent").isNotNull()}
        | {
            name: F.when(F.col("depth") % 2 == 0, F.col(name))
            for name in _TOTAL_COLUMNS
        }
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    parts = (
        root,
        _sum_totals_by_node(F.lit(_ROOT_ID), nodes),
        union_by_name(nodes, rollups).select(
            F.inline(_struct_array(node_fields, parent_fields))
        ),
    )
    aggregated = (
        reduce(union_by_name, parts)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in attribute_cols),
            F.count_if("is_child").alias("n_children"),
            F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
            F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
        )
    )
    all_nodes = store(aggregated)
    # A parent with a single conversation has the same conv_id as its child, so it needs no lookup.
    shared_parents = (
        all_nodes.filter("n_convs > 1 AND n_children > 0")
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    parent_conv_id = F.when(
        F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")
    ).alias("parent_conv_id")
    return join_lookup(all_nodes, shared_parents, "parent", "left").select(
        "node",
        "parent",
        "symbol",
        "conv_id",
        "depth",
        parent_conv_id,
        "n_convs",
        "n_children",
        *_TOTAL_COLUMNS,
    )
