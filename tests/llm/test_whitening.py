"""Whitened embeddings against a dense eigendecomposition; the solver against matrices with known eigenpairs."""

import math

import numpy as np
import pytest

from plantpulse.llm.eigenpairs import leading_eigenpairs
from plantpulse.llm.whitening import whiten


@pytest.mark.parametrize("values", [np.geomspace(1, 1e-6, 60), 1 + 1e-3 * np.arange(60), np.ones(9), np.zeros(5), np.array([3.0]), np.append(np.zeros(20), 7.0)])
def test_known_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda columns: matrix @ columns, len(values), 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], rtol=0, atol=1e-13 * max(1, values.max()))
    assert np.linalg.norm(matrix @ vectors - vectors * found) <= 1e-12 * max(1, values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)


def expected(rows, components):
    """{vec_id: (n, deviation, |whitened| by component)} and the explained shares."""
    usable = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for _, v in usable)
    whole = {i: [math.floor(256 * c) for c in v] + [0] * (width - len(v)) for i, v in usable}
    fit = np.array(sorted(set(map(tuple, whole.values()))), dtype=float)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(width, width))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    deviation = lambda x: sum((n * c - int(s)) ** 2 for c, s in zip(x, sums))
    return {i: (n, deviation(x), abs((x - sums / n) @ vectors / np.sqrt(values))) for i, x in whole.items()}, values / np.cov(fit.T, bias=True).trace()


def check(df, rows, components=4):
    want, explained = expected(rows, components)
    got = df.collect()
    assert len(got) == components * len(want)
    for r in got:
        n, deviation, whitened = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - whitened[r.component - 1]) < 1e-8 and abs(r.explained - explained[r.component - 1]) < 1e-12


def test_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        table = spark.read.parquet(f"{folder}/embeddings.parquet")
        rows = {(r.vec_id, None if r.embedding is None else tuple(r.embedding)) for r in table.collect()}
        assert len({i for i, _ in rows}) == len(rows)
        check(whiten(table.dropDuplicates(["vec_id"])), rows)


def test_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(6) * [5, 4, 3, 2, 1, 1]).tolist()) for i in range(80)]
    rows += [(100, None), (101, [1.0, None, 2.0]), (102, [math.inf] * 6), (103, [math.nan] * 6), (104, [-0.0] * 6), (105, []), (106, [1.0, 2.0]), (107, [0.001] * 6)] + [(200 + i, rows[0][1]) for i in range(50)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, x string")
    check(whiten(table), rows)
    assert whiten(table.limit(0)).collect() == [] and whiten(table.where("vec_id = 100")).collect() == [] and whiten(table.where("vec_id = 105")).collect() == []
    one = whiten(table.where("vec_id >= 200")).collect()
    assert len(one) == 200 and all((r.n, r.deviation, r.whitened, r.explained) == (1, 0, 0.0, 0.0) for r in one)
    large = whiten(spark.createDataFrame([(1, [1e15, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")).collect()
    assert {r.deviation for r in large} == {None}
