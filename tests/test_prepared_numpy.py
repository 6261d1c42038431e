"""Prepared tumour tables against NumPy re-computations with the fitted parameters."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from ledgerline.plans import indices, tumor
from ledgerline.plans import corpus


@pytest.fixture(scope="module")
def cases(small) -> pd.DataFrame:
    return duckdb.connect().execute(f"SELECT * FROM '{small}/tumor_cases.parquet' ORDER BY case_id").df()


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _std(v):
    s = v.std()
    return (v - v.mean()) / s if s > 0 else np.zeros_like(v)


def test_numeric_pca_matches_numpy(spark, small, cases):
    df = spark.read.parquet(f"{small}/tumor_cases.parquet")
    model, k = tumor.fit_numeric_pca(df)
    lambdas = model.stages[0].steps()[1].values()
    z = []
    for c in tumor.NUMERIC:
        v = cases[c].fillna(cases[c].mean()).to_numpy()
        lam = lambdas[c]
        z.append(_std(_yj(v, lam) if lam is not None else v))
    z = np.column_stack(z)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    want_k = int(np.argmax(np.cumsum(vals) / vals.sum() > 0.8)) + 1
    assert k == want_k
    got = tumor.prep_numeric_pca(spark, small).toPandas().pivot(index="case_id", columns="component", values="value")
    for j in range(k):
        w = vecs[:, j] if vecs[np.argmax(np.abs(vecs[:, j])), j] > 0 else -vecs[:, j]
        p = z @ w
        want = (p - p.min()) / (p.max() - p.min())
        assert np.allclose(got[j + 1].to_numpy(), want, rtol=1e-3, atol=1e-6)


def test_positive_class_matches_numpy(spark, small, cases):
    pos_pd = cases[cases.target == 1]
    df = spark.read.parquet(f"{small}/tumor_cases.parquet").filter("target = 1")
    model, outputs = tumor.fit_positive_class(df)
    fills = model.stages[0].steps()[0].values()
    lambdas = model.stages[0].steps()[1].values()
    got = tumor.prep_positive_class(spark, small).toPandas().pivot(index="case_id", columns="feature", values="value")
    for c in tumor.NUMERIC:
        v = pos_pd[c].to_numpy()
        if c in lambdas:
            filled = np.where(np.isnan(v), np.nanmedian(v), v)
            assert abs(fills[c] - np.nanmedian(v)) < 1e-9 * max(1, abs(fills[c]))
            lam = lambdas[c]
            want = _std(_yj(filled, lam) if lam is not None else filled)
        else:
            filled = np.where(np.isnan(v), np.nanmean(v), v)
            want = _std(filled)
        assert np.allclose(got[c].to_numpy(), want, rtol=1e-3, atol=1e-9), c
    for c in tumor.CATEGORICAL:
        s = pos_pd[c].astype(object).map(lambda x: None if pd.isna(x) else
                                         (str(x).lower() if isinstance(x, (bool, np.bool_)) else str(x)))
        mode = s.value_counts().sort_index().idxmax()
        filled = s.fillna(mode)
        for cat in sorted(s.dropna().unique()):
            assert np.array_equal(got[f"{c}={cat}"].to_numpy(), (filled == cat).astype(float).to_numpy()), (c, cat)
    assert set(got.columns) == set(outputs)


def test_sketched_quartiles_are_within_one_percent(spark, small, cases):
    rows = {r.column_name: r for r in tumor.describe_numeric_approx(spark, small).collect()}
    for c in tumor.NUMERIC:
        v = np.sort(cases[c].dropna().to_numpy())
        n = len(v)
        for p, got in ((0.25, rows[c].q25), (0.5, rows[c].q50), (0.75, rows[c].q75)):
            positions = np.nonzero(v == got)[0]
            assert len(positions) and np.min(np.abs(positions - p * n)) <= 0.01 * n + 1
        assert rows[c]["count"] == n and abs(rows[c]["std"] - v.std(ddof=1)) < 1e-9 * max(1, v.std())


def test_text_features_shape(spark, small):
    feats = corpus.text_features(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet").filter("text IS NOT NULL")
    assert feats.count() == docs.count()
    row = feats.first()
    assert row.features.size == 1 << 18 and all(v >= 0 for v in row.features.values)


def test_index_report_is_consistent(spark, small):
    report = {r.index_code: r for r in indices.index_report(spark, small).collect()}
    extremes = {r.index_code: r for r in indices.index_extreme_days(spark, small).collect()}
    volume = {r.index_code: r for r in indices.index_mean_volume(spark, small).collect()}
    assert set(report) == set(volume)
    for code, r in report.items():
        assert r.n_rows == volume[code].n_rows
        if code in extremes and extremes[code].best_return is not None:
            assert r.best_return == extremes[code].best_return
            assert r.best_return_text == f"{extremes[code].best_return:,.2f}"


def test_summary_of_an_empty_column(spark):
    from ledgerline.operators.profiling import describe_numeric
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    rows = {r.column_name: r for r in describe_numeric(df, ["a", "b"], exact=False, empty_count=None).collect()}
    assert rows["b"]["count"] is None and rows["b"]["mean"] is None and rows["b"]["q50"] is None
    assert rows["a"]["count"] == 2 and rows["a"]["min"] == 1.0
    exact = {r.column_name: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert exact["b"]["count"] == 0 and exact["a"]["q50"] == 1.5
