"""PCA whitening of embeddings: project to uncorrelated components with zero mean and unit variance.

The cluster computes the mean first, then the covariance of the centred vectors, to avoid losing precision to a large
common offset. Only that square matrix is collected to the driver, where ``eigen`` decomposes it in mixed precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    forall,
    lit,
    posexplode,
    when,
)

from tallyhouse.llm.eigen import compute_refined_eigenpairs
from tallyhouse.llm.words import counts_to_offsets
from tallyhouse.session import create_small_df

# A variance below this fraction of the largest is rounding noise, and its axis can't be whitened.
RELATIVE_NOISE_THRESHOLD = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: per-dimension sums of ``count`` vectors, and their principal ``axes`` as columns.

    ``totals`` are exact for integer vectors. ``variances`` holds the variance along each axis, in descending order.
    ``trace`` is the total variance across all dimensions, including dropped axes.
    """

    count: int
    totals: tuple[float, ...]
    variances: np.ndarray
    axes: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.totals])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.trace


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce((F.size(vector) > 0) & all_finite, lit(False))


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on the vectors in ``column``, keeping the top ``components`` axes (all by default).

    Only valid vectors of the most common length are used, with ties broken by the shorter length. Rows are not
    deduplicated. Zero-variance axes are dropped, so empty input or identical vectors produce no axes. Axes with equal
    variance form an arbitrary orthonormal basis of their eigenspace.
    """
    vectors = df.select(col(column).alias("vector")).filter(
        is_valid_vector(col("vector"))
    )
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    n_dims, count = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    vectors = vectors.filter(F.size("vector") == n_dims)
    sums = vectors.select(posexplode("vector")).groupBy("pos").agg(F.sum("col"))
    totals = tuple(total for _, total in sorted(sums.collect()))

    covariance = compute_covariance(
        vectors, np.array([total / count for total in totals])
    )
    variances, axes = compute_refined_eigenpairs(covariance)
    axis_indices = np.flatnonzero(
        variances > RELATIVE_NOISE_THRESHOLD * variances.max(initial=0)
    )[:components]
    return WhiteningModel(
        count,
        totals,
        variances[axis_indices],
        axes[:, axis_indices],
        float(covariance.trace()),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace ``whitened``: the centred vector projected onto the model's axes and scaled to unit variance.

    All rows and other columns are preserved. The result is null if the vector is invalid or has the wrong length.
    """
    transform_bc = df.sparkSession.sparkContext.broadcast(
        (model.mean, model.axes / np.sqrt(model.variances))
    )

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mean, weights = transform_bc.value
        for vectors in batches:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            whitened = (
                vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean)) - mean
            ) @ weights
            offsets = counts_to_offsets(is_valid * weights.shape[1]).astype(np.int32)
            yield pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

    vector = col(column).cast("array<double>")
    valid_vector = when(
        is_valid_vector(vector) & (F.size(vector) == len(model.totals)), vector
    )
    return df.withColumn(
        "whitened",
        arrow_udf(project, "array<double>").asNondeterministic()(valid_vector),
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    This measures rounding error on the training data, and drift on new data.
    """
    n_components = len(model.variances)
    whitened = whiten(df.select(column), model, column).select("whitened").dropna()
    return float(
        np.abs(
            compute_covariance(whitened, np.zeros(n_components)) - np.eye(n_components)
        ).max(initial=0)
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write the model as a new Parquet table, one row per dimension, so it can be applied to new vectors later."""
    n_dims = len(model.totals)
    model_df = create_small_df(
        spark,
        place=np.arange(n_dims),
        count=np.full(n_dims, model.count),
        trace=np.full(n_dims, model.trace),
        total=np.array(model.totals),
        # Row i holds the variance of axis i and the loadings of dimension i on every axis.
        variance=pa.array(
            [*model.variances, *[None] * (n_dims - len(model.variances))], pa.float64()
        ),
        loadings=pa.array(list(model.axes), pa.list_(pa.float64())),
    )
    model_df.write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``. The round trip is bit-exact."""
    table = spark.read.parquet(path).toArrow().sort_by("place")
    count, trace = (
        max(table[name].to_pylist(), default=0) for name in ("count", "trace")
    )
    variances = table["variance"].drop_null().to_numpy()
    axes = (
        table["loadings"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(variances))
    )
    return WhiteningModel(
        count, tuple(table["total"].to_pylist()), variances, axes, trace
    )


def compute_covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Compute the population covariance of a single column of valid vectors. ``centre`` should be close to their mean.

    Each task emits one partial Gram matrix, and these are summed element-wise across the cluster.
    """
    size = len(centre) + 1
    if size == 1:
        return np.zeros((0, 0))
    double_vectors = vectors.toDF("vector").select(col("vector").cast("array<double>"))
    entries = double_vectors.mapInArrow(
        partial(_compute_partial_gram_matrix, centre), "entry int, product double"
    )
    sums = entries.groupBy("entry").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[sums["entry"].to_numpy()] = sums["product"].to_numpy()
    if not np.isfinite(upper).all():
        raise OverflowError("the vectors' squares don't fit a double; scale them down")
    moments = (upper + np.triu(upper, 1).T) / max(upper[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _compute_partial_gram_matrix(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's Gram matrix. A final column of ones gives the count and residual sums."""
    gram = np.zeros((len(centre) + 1,) * 2)
    for batch in batches:
        centred = np.ones((len(batch), len(gram)))
        centred[:, :-1] = (
            batch["vector"].flatten().to_numpy().reshape(len(batch), len(centre))
            - centre
        )
        gram += centred.T @ centred
    flat_indices = np.flatnonzero(np.triu(gram))
    yield pa.record_batch(
        {"entry": flat_indices.astype(np.int32), "product": gram.flat[flat_indices]}
    )
