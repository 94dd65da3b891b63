"""Channel attribution by removal effects in a Markov chain (Anderl et al., IJRM 2016).

A source's removal effect is the share of conversions whose journeys pass through it. With ``N`` the chain's
fundamental matrix and ``p`` each source's conversion probability, that share is::

    visits(source) * p(source) / (N(source, source) * conversions)

Only the diagonal of ``N`` is needed. Each task solves for blocks of its columns using the sparse transition list,
so the full dense matrix never has to be materialised.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.dataset import Dataset
from tallyhouse.operators.ordered import with_running_aggregates, smallest
from tallyhouse.plans.clickstream import PURCHASE, is_event_type, placed_events
from tallyhouse.sources.parquet import stage
from tallyhouse.warehouse.schema import FCT_EVENT

# Sentinel for the conversion state; no real source is empty. A null target marks a journey that did not convert.
CONVERSION_STATE = ""
TOLERANCE = 1e-13
# The chain is broadcast, so chains with more distinct transitions than this are rejected.
MAX_TRANSITIONS = 5_000_000

_BLOCK_VALUES = 1 << 19
_KRYLOV_DIMENSION = 32

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_transitions(events: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` transitions between consecutive events in customer journeys."""
    touchpoints = placed_events(events).filter(col("source") != "")
    flagged = touchpoints.select(
        "customer_id",
        "event_ts",
        "event_id",
        "source",
        is_event_type(PURCHASE).alias("converts"),
    )
    order_by = ["event_ts", "event_id"]
    with_next = with_running_aggregates(
        flagged,
        ["customer_id"],
        order_by,
        after={"next": smallest(struct(*order_by, "source"))},
    )
    target = when(col("converts"), CONVERSION_STATE).otherwise(col("next.source"))
    return with_next.groupBy("source", target.alias("target")).count()


def removal_effects(
    transitions: DataFrame,
    tolerance: float = TOLERANCE,
    max_moves: int = MAX_TRANSITIONS,
) -> DataFrame:
    """Return ``events``, ``removal_effect`` and ``credit_share`` per source; the last two are null without conversions.

    The solver stops when no residual exceeds ``tolerance`` times the solution's largest value. That value is then
    accurate to within ``tolerance`` times the longest expected journey length.
    """
    if (n_transitions := transitions.count()) > max_moves:
        raise ValueError(
            f"the chain has {n_transitions} distinct moves; group rare sources into channels, or raise max_moves"
        )
    spark = transitions.sparkSession
    chain = _build_transition_graph(transitions.toArrow())
    n_sources = len(chain["names"])
    broadcast_chain = spark.sparkContext.broadcast(chain)
    block_size = max(_BLOCK_VALUES // max(n_transitions, 1), 1)

    def solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_chain = broadcast_chain.value
        conversion_probs = _solve_linear_system(
            local_chain, local_chain["to_conversion"][:, None], tolerance
        )[:, 0].clip(0, 1)
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            block = np.arange(start, min(start + block_size, n_sources))
            diagonal = _solve_linear_system(
                local_chain,
                (np.arange(n_sources)[:, None] == block).astype(float),
                tolerance,
            )[block].diagonal()
            lost_conversions = (
                local_chain["visits"][block] * conversion_probs[block] / diagonal
            )
            yield pa.record_batch(
                {
                    "source": local_chain["names"].take(block),
                    "events": local_chain["events"][block],
                    "lost": lost_conversions,
                }
            )

    blocks = spark.range(
        0,
        n_sources,
        block_size,
        min(n_sources // block_size + 1, spark.sparkContext.defaultParallelism * 4),
    )
    losses = stage(
        blocks.mapInArrow(solve_blocks, "source string, events long, lost double")
    )
    conversions = (
        transitions.filter(col("target") == CONVERSION_STATE)
        .agg(F.sum("count"))
        .scalar()
    )
    share = when(
        conversions.isNotNull(), col("lost") / losses.agg(F.sum("lost")).scalar()
    )
    effect = col("lost") / conversions
    return losses.select(
        "source", "events", effect.alias("removal_effect"), share.alias("credit_share")
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to channels in proportion to their removal effects."""
    return removal_effects(
        stage(count_transitions(Dataset(spark, data_dir).table(FCT_EVENT)))
    )


def _build_transition_graph(transitions: pa.Table) -> dict:
    """Build a sparse graph over indexed sources. Self-loops don't affect hitting probabilities and are dropped."""
    transitions = transitions.sort_by(
        [("source", "ascending"), ("target", "ascending")]
    )
    names = transitions["source"].combine_chunks().unique()
    counts = transitions["count"].to_numpy()
    source, target = (
        pc.index_in(transitions[column], names).fill_null(-1).to_numpy()
        for column in ("source", "target")
    )
    is_conversion = (
        pc.equal(transitions["target"], CONVERSION_STATE).fill_null(False).to_numpy()
    )
    events, visits, conversions = (
        np.bincount(source, counts * mask, len(names))
        for mask in (1, source != target, is_conversion)
    )
    is_cross_channel = (target >= 0) & (target != source)
    source_ids, starts = np.unique(source[is_cross_channel], return_index=True)
    return {
        "names": names,
        "events": events.astype(np.int64),
        "visits": visits,
        "to_conversion": conversions / visits,
        "movers": source_ids,
        "starts": starts,
        "targets": target[is_cross_channel],
        "chances": (counts / visits[source])[is_cross_channel, None],
    }


def _solve_linear_system(chain: dict, rhs: np.ndarray, tolerance: float) -> np.ndarray:
    """Compute ``N @ rhs`` with the generalised conjugate residual method (Eisenstat, Elman and Schultz, 1983).

    The transition matrix is a contraction in the visit-weighted norm, so every iteration reduces the residual in it.
    """

    def inner_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("i,ij,ij->j", chain["visits"], a, b)

    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    basis = deque(maxlen=_KRYLOV_DIMENSION)
    while (
        unconverged := np.abs(residual).max(axis=0)
        > tolerance * np.abs(solution).max(axis=0)
    ).any():
        direction = residual * unconverged
        matvec = direction.copy()
        matvec[chain["movers"]] -= np.add.reduceat(
            chain["chances"] * direction[chain["targets"]], chain["starts"]
        )
        for prev_direction, prev_matvec in basis:
            projection = inner_product(matvec, prev_matvec)
            direction = direction - projection * prev_direction
            matvec = matvec - projection * prev_matvec
        norm = np.sqrt(inner_product(matvec, matvec)) + ~unconverged
        basis.append((direction / norm, matvec / norm))
        step_size = inner_product(residual, basis[-1][1])
        solution = solution + step_size * basis[-1][0]
        residual = residual - step_size * basis[-1][1]
    return solution
