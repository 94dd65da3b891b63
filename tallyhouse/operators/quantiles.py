"""Exact order statistics without Spark's ``percentile``, which holds a group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

from tallyhouse.operators.ordered import with_running_aggregates, total
from tallyhouse.sources.parquet import stage

# Maps a group's size to a 1-based position within the group.
Position = Callable[[Column], Column]


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function that computes the position ``ceil(size * numerator / denominator)``."""
    return lambda size: call_function(
        "div", size * numerator + denominator - 1, lit(denominator)
    )


def after_half(size: Column) -> Column:
    """Return the position of the upper median; ``quantile_position(1, 2)`` gives the lower."""
    return call_function("div", size, lit(2)) + 1


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return one row per group with the value at each named position, sorting ascending and ignoring nulls."""
    value_counts_df = stage(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    frequency = col("count")
    count_below = col("below")
    cumulative_df = with_running_aggregates(
        value_counts_df,
        keys,
        [value_col],
        before={"below": total(frequency)},
        after={"above": total(frequency)},
    )
    group_size = count_below + frequency + col("above")
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.max(
                when(
                    position(group_size).between(
                        count_below + 1, count_below + frequency
                    ),
                    col(value_col),
                )
            ).alias(name)
            for name, position in positions.items()
        )
    )
