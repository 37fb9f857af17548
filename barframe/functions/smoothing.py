"""Exponential moving averages implemented with native window aggregates.

An exponential moving average (EMA) is a recurrence, which Spark's window functions do not support.
Using pandas would add a second shuffle, because Spark loses the output partitioning after a Python step.
The recurrence is linear, however, so it has a closed form:

    state[t] = decay[t] * state[t - 1] + increment[t]
             = cum_decay[t] * (state[0] + sum of increment[i] / cum_decay[i] for i <= t)

where ``cum_decay`` is the cumulative product of ``decay``. That product would underflow on a long series,
so it is reset for each block of bars, and each block's final state is carried into the next.
The history is not truncated: every earlier bar contributes.
"""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from barframe.functions.layers import Layers
from barframe.functions.series import BY_TICKER, SeriesSpec
from barframe.functions.text import named, quoted

# EMAs with typical weights all use this block size, so they share window passes.
_BARS_PER_BLOCK = 1024
# A block ends before its cumulative product falls below this, so dividing by it does not overflow.
_MIN_DECAY_PRODUCT = 1e-150
# Lower bound on the decay factor after a very long gap: negligible, but avoids division by zero.
_MIN_DECAY_FACTOR = 1e-30


def weight_of_span(span: float) -> float:
    """Return the smoothing factor that gives an EMA the same lag as a simple moving average of ``span`` bars."""
    return 2 / (span + 1)


def exponential_average(
    name: str, values: Column, weight: float, series: SeriesSpec = BY_TICKER
) -> Layers:
    """Build the layers for the EMA of ``values``, which may reference first-layer columns.

    The EMA is null until the first non-null input, is seeded with that input, and is forward-filled
    over nulls. An input ``x`` that follows ``g`` nulls updates the average ``y`` to
    ``(gap_decay * y + weight * x) / (gap_decay + weight)``, where ``gap_decay = (1 - weight) ** (g + 1)``.

    The state is the latest input minus the average, so a constant input is reproduced exactly.
    """
    blocks = _SeriesBlocks(weight, series)
    preceding_window = series.before
    bar = F.col("_bar")
    value, previous, gap_decay, increment, cum_decay = (
        f"_{name}_{term}" for term in ("value", "previous", "fade", "in", "kept")
    )
    delta = f"({quoted(value)} - {quoted(previous)})"
    decay = f"greatest({quoted(gap_decay)} / ({quoted(gap_decay)} + {weight}D), {_MIN_DECAY_FACTOR}D)"
    state_layers, residual = blocks.solve(name, cum_decay, increment)
    return [
        {"_bar": F.row_number().over(series.in_order)},
        {
            **blocks.labelling(),
            value: values,
            previous: F.last(values, ignorenulls=True).over(preceding_window),
            gap_decay: F.pow(
                1.0 - weight,
                bar - F.max(F.when(values.isNotNull(), bar)).over(preceding_window),
            ),
        },
        {
            increment: F.expr(f"{decay} * {delta}"),
            cum_decay: blocks.running_product(F.expr(f"nvl2({delta}, {decay}, 1D)")),
        },
        *state_layers,
        {name: F.coalesce(quoted(value), quoted(previous)) - residual},
    ]


def zero_seeded_average(
    name: str, values: Column, weight: float, series: SeriesSpec = BY_TICKER
) -> Layers:
    """Build the layers for a second EMA, seeded with 0 and without gaps, to follow an ``exponential_average``.

    Each bar multiplies the average by ``1 - weight`` and adds its pre-weighted value, which saves
    three passes. The result is null where the value is null.
    """
    blocks = _SeriesBlocks(weight, series)
    increment = f"_{name}_in"
    cum_decay = f"_{name}_kept"
    state_layers, average = blocks.solve(name, cum_decay, increment)
    return [
        {
            **blocks.labelling(),
            increment: values,
            cum_decay: F.expr(f"pow({1 - weight}D, (_bar - 1) % {blocks.size} + 1)"),
        },
        *state_layers,
        {name: F.when(named(increment).isNotNull(), average)},
    ]


class _SeriesBlocks:
    """Splits a series indexed by ``_bar`` into blocks short enough that the cumulative decay does not underflow."""

    def __init__(self, weight: float, series: SeriesSpec):
        if not 0 < weight < 1:
            raise ValueError(f"the weight must lie between 0 and 1, not {weight}")
        self.size = min(
            _BARS_PER_BLOCK, int(math.log(_MIN_DECAY_PRODUCT) / math.log1p(-weight))
        )
        self._label = f"_block_of_{self.size}"
        self._series = series

    def labelling(self) -> dict[str, Column]:
        """Return the block index column, which the other methods require."""
        return {self._label: F.expr(f"(_bar - 1) DIV {self.size}")}

    def running_product(self, factor: Column) -> Column:
        """Return the cumulative product of ``factor`` within each block."""
        block_window = Window.partitionBy(*self._series.keys, self._label).orderBy(
            self._series.date
        )
        return F.product(factor).over(
            block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def solve(self, name: str, cum_decay: str, increment: str) -> tuple[Layers, Column]:
        """Return the extra layers and the closed-form state expression for the two named input columns."""
        scaled_sum = f"_{name}_scaled"
        prior_blocks = f"_{name}_earlier_blocks"
        keys = ", ".join(map(quoted, self._series.keys))
        date = quoted(self._series.date)
        # Both windows require ordering by (keys, block, date), so they share one sort.
        scaled_sum_sql = f"""
            sum(coalesce({quoted(increment)} / {quoted(cum_decay)}, 0))
            OVER (PARTITION BY {keys}, {self._label} ORDER BY {date} ROWS UNBOUNDED PRECEDING)"""
        prior_blocks_sql = f"""
            collect_list(if(_bar % {self.size} = 0, struct({quoted(cum_decay)} AS kept, {quoted(scaled_sum)} AS scaled), NULL))
            OVER (PARTITION BY {keys} ORDER BY {self._label}, {date}
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        initial_state_sql = f"aggregate({quoted(prior_blocks)}, 0D, (state, block) -> block.kept * (state + block.scaled))"
        state = F.expr(
            f"{quoted(cum_decay)} * ({initial_state_sql} + {quoted(scaled_sum)})"
        )
        return [
            {scaled_sum: F.expr(scaled_sum_sql)},
            {prior_blocks: F.expr(prior_blocks_sql)},
        ], state
