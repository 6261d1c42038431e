"""Tumour profiling and preprocessing against DuckDB SQL and NumPy."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from ledgerline.operators import features as fx
from ledgerline.plans import tumor
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (tumor.preview_rows, tumor.PREVIEW_SQL),
    (tumor.target_class_counts, tumor.TARGET_COUNTS_SQL),
    (tumor.scaler_parameters, tumor.SCALER_SQL),
    (tumor.category_encoding, tumor.CATEGORY_CODES_SQL),
    (tumor.feature_fill_values, tumor.FILL_VALUES_SQL),
    (tumor.histogram_query, tumor.HISTOGRAM_SQL),
    (tumor.column_skewness, tumor.COLUMN_SKEWNESS_SQL),
    (tumor.skew_routing, tumor.SKEW_ROUTING_SQL),
    (tumor.null_counts_query, tumor.NULL_COUNTS_SQL),
    (tumor.quantile_bin_edges, tumor.QUANTILE_EDGES_SQL),
    (tumor.mutual_information_scores, tumor.MUTUAL_INFORMATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duckdb_frame(small, sql))


@pytest.fixture(scope="module")
def cases(small) -> pd.DataFrame:
    return duckdb.connect().execute(f"SELECT * FROM '{small}/tumor_cases.parquet'").df()


def _skew(v: np.ndarray):
    n = len(v)
    if n < 3:
        return None
    m2 = ((v - v.mean()) ** 2).mean()
    if m2 == 0:
        return 0.0
    m3 = ((v - v.mean()) ** 3).mean()
    return m3 / m2 ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2)


def test_skewness_and_ranks(spark, small, cases):
    got = {r.column_name: r for r in tumor.column_skewness(spark, small).collect()}
    for c in tumor.NUMERIC:
        v = cases[c].dropna().to_numpy()
        want = _skew(v)
        assert got[c].n == len(v)
        assert (want is None and got[c].skewness is None) or abs(got[c].skewness - want) < 1e-9 * max(1, abs(want))
    assert sorted(r.abs_rank for r in got.values()) == list(range(1, 12))


def test_null_counts_and_profile(spark, small, cases):
    nulls = {r.column_name: r for r in tumor.null_counts_query(spark, small).collect()}
    for c in cases.columns:
        assert nulls[c].null_count == int(cases[c].isna().sum())
    assert sorted(r.null_rank for r in nulls.values()) == list(range(1, 19))
    prof = {r.column_name: r for r in tumor.table_profile_query(spark, small).collect()}
    assert prof["hormone_positive"].kind == "categorical" and prof["case_id"].data_type == "bigint"
    assert prof["target"].data_type == "int" and prof["lesion_size_mm"].non_null == cases["lesion_size_mm"].count()


def _yj(x: np.ndarray, lam: float) -> np.ndarray:
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _loglik(x: np.ndarray, lam: float) -> float:
    return -len(x) / 2 * math.log(_yj(x, lam).var()) + (lam - 1) * float(np.sum(np.sign(x) * np.log1p(np.abs(x))))


def test_yeo_johnson_lambda_is_the_maximizer(spark, small, cases):
    got = {r.column_name: r for r in tumor.yeo_johnson_lambdas(spark, small).collect()}
    grid = np.linspace(-5, 5, 10001)
    for c in tumor.NUMERIC:
        x = cases[c].dropna().to_numpy()
        if x.std() == 0:
            assert got[c].__getitem__("lambda") is None
            continue
        best = grid[int(np.argmax([_loglik(x, g) for g in grid]))]
        assert abs(got[c]["lambda"] - best) <= 0.01 * max(1, abs(best)), (c, got[c]["lambda"], best)


def _quantile_edges(v: np.ndarray, bins=20):
    cand = np.quantile(v, np.linspace(0, 1, bins + 1))
    keep = [cand[0]] + [b for a, b in zip(cand, cand[1:]) if b - a > 1e-8]
    return keep if len(keep) > 1 else [keep[0], keep[0]]


def test_quantile_edges_exact_and_approx(spark, small, cases):
    exact = tumor.quantile_bin_edges(spark, small).toPandas()
    approx = tumor.quantile_bin_edges_approx(spark, small).toPandas()
    for c in tumor.NUMERIC:
        v = cases[c].fillna(cases[c].mean()).to_numpy()
        want = _quantile_edges(v)
        got = exact[exact.column_name == c].sort_values("edge_no").edge.tolist()
        assert len(got) == len(want) and np.allclose(got, want, rtol=1e-12, atol=1e-12), c
        ap = approx[approx.column_name == c].sort_values("edge_no").edge.tolist()
        assert ap[0] == v.min() and ap[-1] == v.max()
        assert all(b > a for a, b in zip(ap, ap[1:])) or len(ap) == 2


def test_mutual_information_matches_numpy(spark, small, cases):
    got = {r.column_name: r for r in tumor.mutual_information_scores(spark, small).collect()}
    y = cases["target"].to_numpy()
    for c in tumor.NUMERIC:
        v = cases[c].fillna(cases[c].mean()).to_numpy()
        edges = _quantile_edges(v)
        x = np.array([sum(1 for e in edges[1:-1] if e <= val) for val in v])
        joint = pd.crosstab(x, y).to_numpy() / len(y)
        px, py = joint.sum(1, keepdims=True), joint.sum(0, keepdims=True)
        nz = joint > 0
        mi = float((joint[nz] * np.log(joint[nz] / (px @ py)[nz])).sum())
        assert abs(got[c].mutual_info - mi) < 1e-9
    assert sum(r.selected for r in got.values()) == 5


def test_pca_ratios(spark, small, cases):
    rows = tumor.pca_explained_variance(spark, small).orderBy("component").collect()
    x = cases[tumor.NUMERIC].apply(lambda s: s.fillna(s.mean())).to_numpy()
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    ev = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    assert np.allclose([r.eigenvalue for r in rows], ev, atol=1e-9)
    k = int(np.argmax(np.cumsum(ev) / ev.sum() > 0.8)) + 1
    assert sum(r.kept for r in rows) == k


def test_prepared_tables_and_reload(spark, small, tmp_path):
    df = spark.read.parquet(f"{small}/tumor_cases.parquet")
    pos = df.filter("target = 1")
    model, outputs = tumor.fit_positive_class(pos)
    out = model.transform(pos)
    stats = out.agg(*[fx.F.avg(fx.F.col(f"`{c}`")).alias(c) for c in outputs if "=" not in c]).first()
    assert all(abs(v) < 1e-9 for v in stats)
    path = str(tmp_path / "positive-model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(pos)
    a = out.select("case_id", *[fx.F.col(f"`{c}`") for c in outputs]).orderBy("case_id").collect()
    b = again.select("case_id", *[fx.F.col(f"`{c}`") for c in outputs]).orderBy("case_id").collect()
    assert a == b
    pca = tumor.prep_numeric_pca(spark, small)
    assert pca.agg(fx.F.min("value"), fx.F.max("value")).first() == (0.0, 1.0)
    top = tumor.prep_binned_top_features(spark, small)
    assert top.groupBy("case_id").count().filter("count != 5").count() == 0
    assert top.filter("value != floor(value)").count() == 0


def test_skew_before_after(spark, small):
    rows = tumor.skew_before_after(spark, small).collect()
    assert rows and all(abs(r.skew_after) < abs(r.skew_before) for r in rows)
    routes = {r.column_name: r for r in tumor.skew_routing(spark, small).collect()}
    assert {r.column_name for r in rows} == {c for c, r in routes.items() if r.route == "skewed"}


def test_exact_quantiles_with_narrowed_brackets(spark):
    from ledgerline.operators import statistics as st
    rng = np.random.default_rng(7)
    vals = rng.lognormal(size=30000)
    df = spark.createDataFrame([(float(v), float(v) // 1) for v in vals], "a double, b double")
    long = st.long_values(df, ["a", "b"])
    n = 30000
    ranks = [0, 7, 14999, 15000, 29999]
    brackets = [(c, r, -math.inf, math.inf) for c in ("a", "b") for r in ranks]
    got = st._resolve(spark, long, brackets, None, max_values=500)
    for c, col in (("a", vals), ("b", np.floor(vals))):
        srt = np.sort(col)
        for r in ranks:
            assert got[(c, r)] == srt[r], (c, r)
    assert n == len(vals)


def test_exact_quantiles_of_repeated_values(spark):
    rng = np.random.default_rng(3)
    two = rng.integers(0, 2, 5000).astype(float)
    mixed = np.where(rng.random(5000) < 0.4, 3.0, rng.normal(size=5000) * 5)
    df = spark.createDataFrame([(2.5, float(a), float(b)) for a, b in zip(two, mixed)], "one double, two double, mixed double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    from ledgerline.operators.statistics import exact_quantiles
    got = {(r.column_name, r.prob): r.value for r in exact_quantiles(df, df.columns, probs).collect()}
    for name, values in (("one", np.full(5000, 2.5)), ("two", two), ("mixed", mixed)):
        for p in probs:
            assert got[(name, p)] == pytest.approx(np.quantile(values, p), abs=1e-12)


def test_constant_column_with_gaps_scales_to_zero(spark):
    from ledgerline.operators import features as fe
    df = spark.createDataFrame([(3.1 if i % 3 else None,) for i in range(1000)], "x double")
    filled = fe.FillMissing(fe.fit_means(df, ["x"])).transform(df)
    scaled = fe.AffineScale(fe.standard_spec(fe.fit_scaler(filled, ["x"]))).transform(filled)
    assert scaled.filter("x <> 0 or x is null").count() == 0


def test_empty_column_groups_fit_to_nothing(spark):
    from ledgerline.operators import features as fe
    df = spark.createDataFrame([(1.0,)], "x double")
    assert fe.fit_means(df, []) == fe.fit_medians(df, []) == fe.fit_yeo_johnson(df, []) == {}
