"""Progression summaries against DuckDB SQL; fits against NumPy solutions."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from ledgerline.plans import progression as pg
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (pg.describe_numeric_query, pg.DESCRIBE_SQL),
    (pg.correlation_matrix, pg.CORRELATION_SQL),
    (pg.correlation_with_target, pg.CORRELATION_TARGET_SQL),
    (pg.scatter_density_query, pg.SCATTER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duckdb_frame(small, sql), rel=1e-9)


@pytest.fixture(scope="module")
def table(small):
    df = duckdb.connect().execute(f"SELECT * FROM '{small}/progression_cases.parquet'").df()
    return df[pg.FEATURES].to_numpy(), df[pg.LABEL].to_numpy(), df


def _lasso(z, y, alpha, iters=20000):
    n, d = z.shape
    yc = y - y.mean()
    w = np.zeros(d)
    col_sq = (z ** 2).sum(0) / n
    for _ in range(iters):
        prev = w.copy()
        for j in range(d):
            r = yc - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / col_sq[j] if col_sq[j] > 0 else 0.0
        if np.max(np.abs(w - prev)) < 1e-13:
            break
    return w


def test_least_squares_matches_numpy(spark, small, table):
    x, y, _ = table
    got = {r.term: r.coefficient for r in pg.linear_fit_coefficients(spark, small).collect()}
    a = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    for t, w in zip(["intercept", *pg.FEATURES], want):
        assert abs(got[t] - w) <= 1e-6 * max(1.0, abs(w)), (t, got[t], w)
    m = pg.progression_fit_metrics(spark, small).first()
    mse = float(np.mean((y - a @ want) ** 2))
    assert m.n == len(y) and abs(m.mse - mse) < 1e-6 * mse and 0 <= m.r2 <= 1


def test_split_is_repeatable_and_near_a_fifth(spark, small):
    a = {r.record_id: r.is_test for r in pg.regression_split(spark, small).collect()}
    b = {r.record_id: r.is_test for r in pg.regression_split(spark, small).repartition(7).collect()}
    assert a == b and 0.15 < sum(a.values()) / len(a) < 0.25
    big = spark.range(100000).withColumnRenamed("id", "record_id")
    share = big.select(pg.split_flag("record_id").cast("int").alias("t")).agg({"t": "avg"}).first()[0]
    assert 0.19 <= share <= 0.21


def test_comparison_and_reloaded_predictions(spark, small):
    comp = {r.model: r for r in pg.regression_model_comparison(spark, small).collect()}
    assert comp["all"].n_features == 10 and comp["selected"].n_features <= 10
    assert comp["all"].r2 <= 1 and comp["all"].n_test == comp["selected"].n_test
    first = {r.record_id: r for r in pg.regression_test_predictions(spark, small).collect()}
    again = {r.record_id: r for r in pg.regression_test_predictions(spark, small).collect()}
    assert len(first) == comp["all"].n_test
    for k, r in first.items():
        assert abs(r.predicted_all - again[k].predicted_all) <= 1e-6 * max(1, abs(r.predicted_all))
