"""Whitened vectors against a full eigendecomposition on one machine."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import whitening


@pytest.mark.parametrize("make", [
    lambda r: r.normal(size=(64, 200)), lambda r: r.normal(size=(17, 60)), lambda r: r.normal(size=(1, 5)),
    lambda r: r.normal(size=(40, 5)), lambda r: np.diag(2.0 ** -np.arange(30)), lambda r: np.eye(20)])
def test_components_are_the_strongest_eigenvectors(make):
    factor = make(np.random.default_rng(1))
    matrix = factor @ factor.T
    found = whitening.strongest_components(matrix)
    values = np.linalg.eigvalsh(matrix)[::-1]
    assert len(found.values) == min(16, np.linalg.matrix_rank(matrix))
    assert np.allclose(found.values, values[:len(found.values)], rtol=1e-12, atol=1e-13 * values[0])
    assert np.allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-12 * values[0])
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(found.values)), atol=1e-12)


def test_vectors_equal_a_plain_whitening(spark):
    draw = np.random.default_rng(2)
    rows = [(k, v) for k, v in enumerate((draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).tolist())]
    rows += [(500 + k, rows[0][1]) for k in range(50)] + [(3, rows[4][1]), (None, rows[5][1])]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [float("nan")] + [1.0] * 5), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(k, v, 0.0) for k, v in rows + odd], "vec_id long, embedding array<double>, whitened double")
    got = {}
    for row in whitening.whiten(table, most=4).collect():
        got.setdefault((row.vec_id, row.deviation), []).append(row)

    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = np.abs((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert len(got) == len(rows)
    for (key, _), vector, want in zip(rows, x, white, strict=True):
        found = sorted(got[key, int(((n * vector - sums) ** 2).sum())], key=lambda r: r.component)
        assert [r.component for r in found] == [1, 2, 3, 4] and {r.n for r in found} == {n}
        assert np.allclose(np.abs([r.whitened for r in found]), want, atol=1e-9)
        assert np.allclose([r.explained for r in found], values[::-1][:4] / values.sum())
        assert found[0].identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
