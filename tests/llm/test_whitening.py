"""Tests for refining single-precision eigenpairs to double precision, and for PCA whitening."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.eigen import compute_refined_eigenpairs
from tallyhouse.llm.queries import build_whitening_report
from tallyhouse.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "well apart": np.arange(40.0, 0, -1),
    "closer than single precision": np.repeat([5.0, 2.0], 10) - 1e-9 * np.arange(20),
    "clusters within a cluster": 1
    - np.repeat([0, 1e-7, 1e-3], 5)
    - 1e-11 * np.arange(15),
    "over twelve decades": 10.0 ** -np.linspace(0, 12, 30),
    "equal and zero": np.repeat([3.0, 1.0, 0.0], 8),
    "huge": 1e200 * np.arange(5.0, 0, -1),
    "many": np.linspace(2, 1, 400),
    "one": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )[0]
    return eigenvectors * eigenvalues @ eigenvectors.T, eigenvectors


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision_using_only_single_precision_solves(
    monkeypatch, name
):
    spectrum = SPECTRA[name]
    original_eigh = np.linalg.eigh
    eigh_inputs = []
    monkeypatch.setattr(
        np.linalg,
        "eigh",
        lambda matrix: eigh_inputs.append(matrix) or original_eigh(matrix),
    )
    for seed in range(5):
        matrix, true_eigenvectors = make_matrix_with_spectrum(spectrum, seed)
        eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
        assert np.abs(eigenvalues - spectrum).max() < 1e-13 * spectrum[0]
        assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-13
        # An eigenvector's error along another eigenvector is bounded by rounding error divided by their eigenvalue gap.
        assert (
            np.abs(true_eigenvectors.T @ eigenvectors)
            * np.abs(spectrum - spectrum[:, None])
        ).max() <= 1e-13 * spectrum[0]
    assert {matrix.dtype for matrix in eigh_inputs} == {np.dtype("float32")}
    if name == "closer than single precision":
        assert {len(matrix) for matrix in eigh_inputs} == {20, 10}


def test_whitening_matches_numpy_reference_with_large_offset(spark):
    rng = np.random.default_rng(1)
    points = (
        np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 50).astype(
            int
        )
        + 10**9
    )
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, embedding array<long>"
    ).repartition(5)
    report = sorted(rows_of(build_whitening_report(vectors_df)))
    assert [row[:3] for row in report] == [
        (vec_id, component, 700) for vec_id in range(700) for component in range(1, 9)
    ]
    assert [row[3] for row in report[::8]] == (
        (700 * points - points.sum(axis=0)) ** 2
    ).sum(axis=1).tolist()

    centred = points - 10**9 - (points - 10**9).mean(axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / 700)
    )
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, :8]
    whitened, explained_ratio, error = (
        np.array([row[4:] for row in report]).reshape(700, 8, 3).transpose(2, 0, 1)
    )
    assert np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-8
    assert (
        np.allclose(explained_ratio, variances[:8] / variances.sum(), rtol=1e-12)
        and 0 < error.max() < 1e-12
    )


def test_fit_ignores_invalid_vectors_and_whiten_preserves_all_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (None, vector)
        for vector in [
            *invalid_vectors,
            [3.0, 5.0],
            [3.0, 5.0],
            [-1.0, 5.0],
            [-1.0, 5.0],
        ]
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"whitened": lit("mine"), "vector": lit("mine")}
    )
    model = fit_whitening(vectors_df)
    assert (model.count, model.mean.tolist(), model.variances.tolist()) == (
        4,
        [1, 5],
        [4],
    )
    expected = [*[None] * len(invalid_vectors), [1.0], [1.0], [-1.0], [-1.0]]
    assert rows_of(whiten(vectors_df, model), "whitened", "vector") == [
        (value, "mine") for value in expected
    ]
    drifted_df = spark.createDataFrame(
        [(1, [5.0, 0.0]), (2, [-3.0, 0.0])], VECTORS_SCHEMA
    )
    assert (identity_error(vectors_df, model), identity_error(drifted_df, model)) == (
        0,
        3,
    )


@pytest.mark.parametrize("rows", [[], [(1, [2, 3]), (2, [2, 3])]])
def test_zero_variance_yields_no_components(spark, rows):
    assert (
        build_whitening_report(
            spark.createDataFrame(rows, "vec_id long, embedding array<long>")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "totals, components", [((2**60 + 1, -3, 0), 2), ((0.1, 0.7), 0), ((), 0)]
)
def test_saved_model_round_trips_exactly(spark, tmp_path, totals, components):
    rng, dim = np.random.default_rng(2), len(totals)
    model = WhiteningModel(
        7 * dim,
        totals,
        rng.random(components),
        rng.random((dim, components)),
        1.5 * dim,
    )
    save_whitening(spark, model, str(tmp_path / "model"))
    np.testing.assert_equal(
        astuple(load_whitening(spark, str(tmp_path / "model"))), astuple(model)
    )
