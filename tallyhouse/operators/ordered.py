"""Skew-resistant running aggregates over ordered groups.

A window sends each group to one task, which fails when a hot key, such as a guest account or a
frequently updated order, holds a third of the rows. Here a group larger than one task's share is
range-partitioned into slices at sampled boundaries. Each slice is windowed separately, then merged
with the partial aggregates of the preceding and following slices. The result is exact regardless
of the sample. If no group is skewed, a single plain window is used.

Row numbers, ``lag``, ``lead``, as-of joins and range counts can all be expressed as running aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_parallelism

# Session config key: groups with at most this many rows are never split.
MAX_UNSPLIT_ROWS_SETTING = "spark.tallyhouse.uncutGroupRows"
_DEFAULT_MAX_UNSPLIT_ROWS = 4_000
_SAMPLES_PER_TASK = 100
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged in any order."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    if_empty: int | None = None


# Running aggregates keyed by output column name.
Aggregates = Mapping[str, RunningAggregate]


def total(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``, which is 0 for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), if_empty=0
    )


def row_count() -> RunningAggregate:
    """Return a running row count."""
    return total(lit(1))


def largest(value: Column) -> RunningAggregate:
    """Return a running maximum, ignoring nulls. A struct starting with the sort key gives the latest row."""
    return RunningAggregate(value, F.max, greatest)


def smallest(value: Column) -> RunningAggregate:
    """Return a running minimum, ignoring nulls. A struct starting with the sort key gives the earliest row."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedSlices:
    """Slice boundaries for rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first).

    ``order`` must be unique within a group. An instance can be reused for any number of scans over
    the rows it was built from, or a subset of them, and all those scans share one shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    cut_count: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedSlices:
        """Compute the slice boundaries. This counts and samples ``df``, so it should be cheap to read."""
        spark = df.sparkSession
        num_rows = df.count()
        num_tasks = get_parallelism(spark)
        rows_per_task = max(
            int(
                spark.conf.get(MAX_UNSPLIT_ROWS_SETTING, str(_DEFAULT_MAX_UNSPLIT_ROWS))
            ),
            math.ceil(num_rows / num_tasks),
        )
        if num_rows <= rows_per_task:
            return cls(keys, order)

        # The sample has about 100 rows per task and yields four boundaries per task, at any data size.
        samples_per_task = min(_SAMPLES_PER_TASK, rows_per_task)
        sample_df = df.select(_point(keys, order).alias("point")).sample(
            samples_per_task / rows_per_task, seed=0
        )
        group_window = Window.partitionBy("point.group")
        boundaries_df = (
            sample_df.select(
                "point",
                count("*").over(group_window).alias("sampled"),
                row_number().over(group_window.orderBy("point")).alias("rank"),
            )
            .filter(col("sampled") >= samples_per_task)
            .filter(col("rank") % math.ceil(samples_per_task / _SLICES_PER_TASK) == 0)
            .agg(sort_array(collect_list("point")).alias("cuts"))
        )
        # Collect once, so that every stage and retried task uses the same boundaries.
        arrow_table = boundaries_df.toArrow()
        num_boundaries = len(arrow_table["cuts"][0])
        if not num_boundaries:
            return cls(keys, order)
        return cls(
            keys,
            order,
            spark.createDataFrame(arrow_table, boundaries_df.schema),
            num_boundaries,
        )

    def scan(
        self,
        df: DataFrame,
        before: Aggregates | None = None,
        after: Aggregates | None = None,
    ) -> DataFrame:
        """Add aggregates over the rows strictly ``before`` and ``after`` each row in its group."""
        agg_specs = {name: (agg, asc) for name, agg in (before or {}).items()}
        agg_specs |= {name: (agg, desc) for name, agg in (after or {}).items()}
        partition_cols = list(self.keys)
        if self.cuts is not None:
            df = df if "_slice" in df.columns else self._with_slice(df)
            partition_cols += ["_is_cut", "_slice"]

        windowed_df = df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    _preceding_rows_window(partition_cols, self.order, direction)
                )
                for name, (agg, direction) in agg_specs.items()
            }
        )
        if self.cuts is not None:
            windowed_df = self._add_other_slices(windowed_df, df, agg_specs)
        return windowed_df.withColumns(
            {
                name: coalesce(name, lit(agg.if_empty))
                for name, (agg, _) in agg_specs.items()
                if agg.if_empty is not None
            }
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign a slice index to each row of a split group by binary search over the boundaries.

        The search is unrolled so that it stays in generated code, where the boundaries are referenced
        rather than copied for each row. Each step explodes a single-element array, because the
        optimiser would collapse plain projections into each other and take exponential time.
        """
        boundaries = col("_cuts")
        slice_index = col("_slice")
        is_split = array_contains(
            self.cuts.select(array_distinct("cuts.group")).scalar(),
            _group_hash(self.keys),
        )
        df = df.withColumns(
            {
                "_is_cut": is_split,
                "_cuts": self.cuts.scalar(),
                "_point": _point(self.keys, self.order),
                "_slice": lit(0),
            }
        )
        for step in (
            1 << power for power in reversed(range(self.cut_count.bit_length()))
        ):
            should_advance = col("_is_cut") & (
                get(boundaries, slice_index + (step - 1)) <= col("_point")
            )
            df = df.withColumn(
                "_slice",
                explode(
                    array(
                        when(should_advance, slice_index + step).otherwise(slice_index)
                    )
                ),
            )
        return df.drop("_cuts", "_point")

    def _add_other_slices(
        self,
        windowed_df: DataFrame,
        df: DataFrame,
        agg_specs: Mapping[str, tuple[RunningAggregate, Callable]],
    ) -> DataFrame:
        """Merge in the partial aggregates of the group's other slices (at most two summary rows per boundary)."""
        group_cols = [*self.keys, "_is_cut"]
        partial_aggs_df = (
            df.filter("_is_cut")
            .groupBy(*group_cols, "_slice")
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, (agg, _) in agg_specs.items()
                )
            )
        )
        other_slices_df = partial_aggs_df.select(
            *group_cols,
            "_slice",
            *(
                agg.aggregate(name)
                .over(_preceding_rows_window(group_cols, ["_slice"], direction))
                .alias(f"_other_{name}")
                for name, (agg, direction) in agg_specs.items()
            ),
        )
        merged_cols = {
            name: agg.merge(col(name), col(f"_other_{name}"))
            for name, (agg, _) in agg_specs.items()
        }
        return (
            lookup(
                windowed_df,
                broadcast(other_slices_df),
                [*group_cols, "_slice"],
                match_nulls=True,
            )
            .withColumns(merged_cols)
            .drop(*(f"_other_{name}" for name in agg_specs))
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Aggregates | None = None,
    after: Aggregates | None = None,
) -> DataFrame:
    """Compute slice boundaries and add running aggregates in one call; see ``OrderedSlices``."""
    return (
        OrderedSlices.of(df, keys, order)
        .scan(df, before, after)
        .drop("_is_cut", "_slice")
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_group_hash(keys).alias("group"), *keys, *order)


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str], direction: Callable
) -> WindowSpec:
    # Following rows are scanned in reverse order, as an unbounded following frame takes quadratic time.
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
