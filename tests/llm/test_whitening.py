"""Whitening compared with a plain eigendecomposition. All vectors are made up for the tests."""

import numpy as np

from tripyard.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def rows_of(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(vectors)]


def test_whitening_matches_eigenvectors(spark):
    made = np.random.default_rng(1).normal(size=(400, 12)) * np.linspace(0.2, 2, 12)
    made[:100] = made[0]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    found = whitening.whiten(spark.createDataFrame(rows_of([*made, *odd]), SCHEMA).repartition(3)).collect()
    x = np.floor(1024 * made.astype(np.float32).astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    variances, directions = variances[::-1], directions[:, ::-1]
    assert len(found) == 400 * 8 and {row.vec_id for row in found} == set(range(400))
    for k in range(8):
        own = {row.vec_id: row for row in found if row.component == k + 1}
        white, expected = np.array([own[i].whitened for i in range(400)]), centred @ directions[:, k] / np.sqrt(variances[k])
        assert min(abs(white - expected).max(), abs(white + expected).max()) < 1e-9
        assert abs(own[0].explained - variances[k] / variances.sum()) < 1e-12 and own[0].identity_error < 1e-9
        assert all(own[i].deviation == int(((400 * x[i] - x.sum(axis=0)) ** 2).sum()) and own[i].n == 400 for i in range(400))


def test_components_without_variance_are_left_out(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(30)]
    found = whitening.whiten(spark.createDataFrame(rows_of(flat), SCHEMA)).collect()
    assert len(found) == 30 and {row.component for row in found} == {1} and abs(found[0].explained - 1) < 1e-12
    for none in ([], [None, [float("nan")]], [[1.0, 2.0]] * 9):
        assert whitening.whiten(spark.createDataFrame(rows_of(none), SCHEMA)).count() == 0
