"""Whitened vectors against numpy over all rows at once."""

import numpy as np
from pyspark.sql import functions as F

from studyloom.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, deviation string, copies int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)


def whitened(rows, **options):
    return whitening.whiten(rows.select("*", whitening.on_grid(F.col("embedding")).alias("x")), **options).collect()


def vectors():
    random = np.random.default_rng(4)
    plain = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6))).astype(np.float32).tolist()
    return plain + plain[:5] * 40


def test_distinct_vectors_are_whitened_as_numpy_does(spark):
    broken = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    whitening.HOT_ROWS = 10  # so that results are copied here too
    for count_repeats in (False, True):
        rows = whitened(table(spark, vectors() + broken), components=4, count_repeats=count_repeats)
        x = np.floor(64 * np.array(vectors())).astype(np.int64) + 1_000_000
        fit = x if count_repeats else np.unique(x, axis=0)
        n, total = len(fit), fit.sum(axis=0)
        covariance = np.cov(fit.T, bias=True)
        values, directions = np.linalg.eigh(covariance)
        assert sorted(row["vec_id"] for row in rows) == list(range(len(x)))
        expected = (x - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        found = np.array([row["whitened"] for row in sorted(rows, key=lambda row: row["vec_id"])])
        signs = np.sign((expected * found).sum(axis=0))
        assert np.allclose(found, expected * signs, atol=1e-8)
        assert np.allclose(rows[0]["explained"], values[::-1][:4] / values.sum())
        for row in rows:
            assert row["n"] == n and row["deviation"] == ((n * x[row["vec_id"]] - total) ** 2).sum()
            assert row["identity_error"] < 1e-9
    whitening.HOT_ROWS = 50_000


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [None], [[1.0, 2.0]] * 3):
        assert whitened(table(spark, rows)) == []


def test_components_without_variance_are_left_out(spark):
    rows = whitened(table(spark, [[float(i), 2.0 * i, 1.0] for i in range(20)]))
    assert len(rows) == 20 and all(len(row["whitened"]) == 1 for row in rows)
    assert max(abs(row["identity_error"]) for row in rows) < 1e-9
