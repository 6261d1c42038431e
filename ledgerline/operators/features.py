"""Feature preparation: fitted fill values, scalers, power transforms, encoders, bins, PCA.

Every fit is a distributed aggregate whose result (a few numbers per column) reaches the
driver; every transform is a plain column expression. Fitted steps are ``pyspark.ml``
transformers whose parameters are JSON, so a ``PipelineModel`` of them saves and reloads
with the standard ML persistence.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.statistics import covariance_matrix, exact_quantiles, long_values, moments, spread
from ledgerline.sources.files import read_in_order, write_parquet

# Search range and refinement of the Yeo-Johnson parameter: a 21-point grid on [-5, 5],
# then two finer grids around the best point, each ten times finer (final step 0.005).
YJ_RANGE = (-5.0, 5.0)
# Parts of a column's range, on a logarithmic scale, that the parameter is searched on.
YJ_PARTS = 4096
# Two quantile edges closer than this are merged.
EDGE_EPSILON = 1e-8


class _JsonStep(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted step whose parameters are one JSON document."""

    spec = Param(Params._dummy(), "spec", "fitted parameters as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, spec: dict | None = None):
        super().__init__()
        self._setDefault(spec="{}")
        if spec is not None:
            self._set(spec=json.dumps(spec))

    def values(self) -> dict:
        return json.loads(self.getOrDefault(self.spec))


class FillMissing(_JsonStep):
    """Replace NULL (and NaN) in each column with its fitted fill value."""

    def _transform(self, df: DataFrame) -> DataFrame:
        spec = self.values()
        out = {}
        for c, v in spec.items():
            col = F.col(c)
            missing = col.isNull() | (F.isnan(col) if dict(df.dtypes)[c] in ("double", "float") else F.lit(False))
            out[c] = F.when(missing, F.lit(v).cast(dict(df.dtypes)[c])).otherwise(col)
        return df.withColumns(out) if out else df


class AffineScale(_JsonStep):
    """``(x - shift) / scale`` per column, 0 when the scale is 0; NULL stays NULL; no clipping."""

    def _transform(self, df: DataFrame) -> DataFrame:
        spec = self.values()
        out = {}
        for c, (shift, scale) in spec.items():
            x = F.col(c).cast("double")
            out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(
                F.lit(scale == 0 or scale is None), F.lit(0.0)).otherwise((x - F.lit(shift)) / F.lit(scale or 1.0))
        return df.withColumns(out) if out else df


def yeo_johnson(x: Column, lam: Column | float) -> Column:
    """The Yeo-Johnson transform of ``x`` for parameter ``lam``."""
    lam = F.lit(lam) if not isinstance(lam, Column) else lam
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1.0, lam) - 1.0) / lam)
    neg = F.when(F.abs(lam - 2.0) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1.0 - x, 2.0 - lam) - 1.0) / (2.0 - lam))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(neg)


class PowerTransform(_JsonStep):
    """Yeo-Johnson transform per column with its fitted parameter (NULL parameter: unchanged)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {c: (yeo_johnson(F.col(c).cast("double"), float(lam)) if lam is not None else F.col(c).cast("double"))
               for c, lam in self.values().items()}
        return df.withColumns(out) if out else df


class BinByEdges(_JsonStep):
    """Bin index of each value: the number of inner edges at or below it (closed on the left)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, edges in self.values().items():
            inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]]) if len(edges) > 2 else F.array().cast("array<double>")
            x = F.col(c).cast("double")
            out[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
                F.size(F.filter(inner, lambda e: e <= x)).cast("double"))
        return df.withColumns(out) if out else df


class CategoryCodes(_JsonStep):
    """Replace a category by its sorted code (unseen: -1), or expand it to one-hot indicators.

    With ``one_hot`` every category ``k`` becomes a column ``<col>=<category>`` holding 1 when
    the value is that category and 0 otherwise (all zeros for an unseen value).
    """

    def __init__(self, spec: dict | None = None, one_hot: bool = False):
        super().__init__(None if spec is None else {"codes": spec, "one_hot": one_hot})

    def _transform(self, df: DataFrame) -> DataFrame:
        spec = self.values()
        codes, one_hot = spec.get("codes", {}), spec.get("one_hot", False)
        out = {}
        drop = []
        for c, mapping in codes.items():
            text = F.col(c).cast("string")
            if one_hot:
                for cat in mapping:
                    out[f"{c}={cat}"] = F.when(text == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0))
                drop.append(c)
            else:
                lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in (kv[0], float(kv[1]))])
                out[c] = F.when(text.isNull(), F.lit(None).cast("double")).otherwise(
                    F.coalesce(F.try_element_at(lookup, text), F.lit(-1.0)))
        df = df.withColumns(out) if out else df
        return df.drop(*drop) if drop else df


class FittedSteps(_JsonStep):
    """Fitted steps of this module applied one after the other, saved and loaded as one document."""

    def __init__(self, steps: Sequence[_JsonStep] | None = None):
        super().__init__(None if steps is None else {"steps": [[type(s).__name__, s.values()] for s in steps]})

    def steps(self) -> list[_JsonStep]:
        kinds = {kind.__name__: kind for kind in _JsonStep.__subclasses__()}
        return [kinds[name]()._set(spec=json.dumps(values)) for name, values in self.values().get("steps", [])]

    def _transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps():
            df = step.transform(df)
        return df


class Projection(_JsonStep):
    """Linear projection onto fitted components: ``pc<k> = sum_i w_ik * x_i``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        spec = self.values()
        cols, comps = spec["columns"], spec["components"]
        out = {}
        for k, w in enumerate(comps, start=1):
            expr = None
            for c, wi in zip(cols, w):
                term = F.col(c).cast("double") * F.lit(float(wi))
                expr = term if expr is None else expr + term
            out[f"pc{k}"] = expr
        return df.withColumns(out)


# ---- fitting ---------------------------------------------------------------------------

def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of each column over non-NULL, non-NaN values; exactly its value for a constant column."""
    if not cols:
        return {}
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols}
    row = df.agg(*[F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x)).alias(c) for c, x in value.items()]).first()
    return {c: row[c] for c in cols}


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column."""
    got = {r["column_name"]: r["value"] for r in exact_quantiles(df, cols, [0.5]).collect()}
    return {c: got.get(c) for c in cols}


def modes_from_codes(codes: DataFrame, cols: Sequence[str]) -> tuple[dict[str, str | None], dict[str, dict[str, int]]]:
    """Modes (most rows, ties to the smallest text) and code maps from one category-count table."""
    modes: dict[str, tuple[int, str]] = {}
    out: dict[str, dict[str, int]] = {}
    for r in codes.orderBy("column_name", "code").collect():
        out.setdefault(r["column_name"], {})[r["category"]] = int(r["code"])
        cur = modes.get(r["column_name"])
        if cur is None or r["n"] > cur[0]:
            modes[r["column_name"]] = (int(r["n"]), r["category"])
    return {c: modes[c][1] if c in modes else None for c in cols}, out


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value of each column as text; ties go to the smallest text.

    Values are counted per column and value (combined map-side), then reduced per column.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("b"))
    got = {r["column_name"]: r["b"]["v"] for r in best.collect()}
    return {c: got.get(c) for c in cols}


def fit_category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, category, code, n)``: distinct non-NULL values as text in code-point order."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "category")
    counts = long.filter(F.col("category").isNotNull()).groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy("category")
    return counts.select("column_name", "category", (F.row_number().over(w) - 1).cast("int").alias("code"), "n")


def write_category_codes(df: DataFrame, cols: Sequence[str], path: str) -> DataFrame:
    """The table of ``fit_category_codes`` for any number of categories, kept in the new folder ``path``.

    Categories are sorted over all tasks and written; a code is a category's place among the
    written rows, so neither one task nor the driver ever holds a column's categories.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "category")
    counts = long.filter(F.col("category").isNotNull()).groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    write_parquet(counts.orderBy("column_name", "category"), path)
    placed = read_in_order(df.sparkSession, path)
    first = placed.groupBy("column_name").agg(F.min("position").alias("_first"))
    return placed.join(first, "column_name").select(
        "column_name", "category", (F.col("position") - F.col("_first")).cast("int").alias("code"), "n")


def encode_by_table(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each category by its code from a table of codes: NULL stays NULL, an unseen one becomes -1."""
    for c in cols:
        own = codes.filter(F.col("column_name") == c).select(F.col("category").alias("_category"), F.col("code").alias("_code"))
        code = F.when(F.col(c).isNotNull(), F.coalesce("_code", F.lit(-1)).cast("double"))
        df = df.join(own, F.col(c).cast("string") == F.col("_category"), "left").withColumn(c, code).drop("_category", "_code")
    return df


def codes_dict(codes: DataFrame) -> dict[str, dict[str, int]]:
    out: dict[str, dict[str, int]] = {}
    for r in codes.orderBy("column_name", "code").collect():
        out.setdefault(r["column_name"], {})[r["category"]] = int(r["code"])
    return out


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, mean, std_pop, min, max)`` over non-NULL values (NULL rows for empty columns)."""
    m = moments(df, cols).select("column_name", "mean", "std_pop", "min", "max")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(m, "column_name", "left")


def standard_spec(stats: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["column_name"]: (r["mean"] or 0.0, r["std_pop"] or 0.0) for r in stats.collect()}


def _log_histogram(df: DataFrame, cols: Sequence[str]) -> tuple[dict, dict[str, np.ndarray]]:
    """Count, ends and mean of every column, and count, mean and variance of ``sign(x) log(1 + |x|)`` in equal parts of its range."""
    x = F.col("value")
    long = spread(long_values(df, cols)).withColumn("t", F.signum(x) * F.log1p(F.abs(x)))
    ends = long.groupBy("column_name").agg(F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high"), F.avg(x).alias("mean"))
    found = {r["column_name"]: r for r in ends.collect()}
    live = [(c, r["low"], r["high"]) for c, r in found.items() if r["high"] > r["low"]]
    if not live:
        return found, {}
    ranges = df.sparkSession.createDataFrame(live, "column_name string, low double, high double")
    part = F.floor((F.col("t") - F.col("low")) / (F.col("high") - F.col("low")) * YJ_PARTS)
    parts = long.join(F.broadcast(ranges), "column_name").groupBy("column_name", part.alias("part")).agg(
        F.count("*").alias("n"), F.avg("t").alias("t"), F.var_pop("t").alias("v")).toPandas()
    return found, {c: own[["n", "t", "v"]].to_numpy(dtype=float).T for c, own in parts.groupby("column_name")}


def _transformed_moments(parts: np.ndarray, lam: float) -> tuple[float, float]:
    """Mean and population variance of the transformed values, with the spread inside each part to second order."""
    n, t, v = parts
    rate = np.where(t >= 0, lam, 2.0 - lam)
    size = np.abs(t)
    with np.errstate(over="ignore", invalid="ignore"):
        slope = np.exp(rate * size)
        value = np.sign(t) * (np.where(np.abs(rate) < 1e-12, size, np.expm1(rate * size) / np.where(rate == 0, 1.0, rate))
                              + rate * slope * v / 2)
        mean = np.average(value, weights=n)
        return float(mean), float(np.average((value - mean) ** 2 + slope ** 2 * v, weights=n))


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], with_scale: bool = False) -> dict[str, tuple]:
    """Maximum-likelihood Yeo-Johnson parameter in [-5, 5] per column, with the count used.

    NULL parameter for a column with fewer than two values or a constant one. One scan finds the
    columns' ranges and one a fine histogram of each, on which the parameter is searched. With
    ``with_scale`` each entry also has the mean and population deviation of the transformed values.
    """
    if not cols:
        return {}
    found, histograms = _log_histogram(df, cols)
    out = {}
    for c in cols:
        n, lam = (int(found[c]["n"]) if c in found else 0), None
        mean, deviation = (found[c]["mean"] if c in found else None), 0.0
        if c in histograms:
            parts, best, reach = histograms[c], 0.0, YJ_RANGE[1]

            def likelihood(at: float) -> float:
                variance = _transformed_moments(parts, at)[1]
                if not 0 < variance < math.inf:
                    return -math.inf
                return -n / 2.0 * math.log(variance) + (at - 1.0) * float(parts[0] @ parts[1])

            for points in (201, 41, 41):
                best = max(np.clip(np.linspace(best - reach, best + reach, points), *YJ_RANGE), key=likelihood)
                reach *= 4.0 / points
            lam = float(best)
            mean, variance = _transformed_moments(parts, lam)
            deviation = math.sqrt(variance)
        out[c] = (n, lam, mean, deviation) if with_scale else (n, lam)
    return out


def quantile_edges(df: DataFrame, cols: Sequence[str], n_bins: int = 20, exact: bool = True,
                   accuracy: int = 10000) -> dict[str, list[float]]:
    """Equal-frequency bin edges per column; an edge within 1e-8 of the previous candidate is dropped.

    ``exact`` uses interpolated quantiles; otherwise a sketch gives the inner edges and the
    ends are the exact minimum and maximum. A constant column keeps two equal edges.
    """
    probs = [i / n_bins for i in range(n_bins + 1)]
    if exact:
        q = {}
        for r in exact_quantiles(df, cols, probs).collect():
            q.setdefault(r["column_name"], {})[r["prob"]] = r["value"]
        cand = {c: [q[c][p] for p in probs] for c in q}
    else:
        exprs = []
        for c in cols:
            x = F.col(c).cast("double")
            exprs += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}"),
                      F.percentile_approx(x, probs[1:-1], accuracy).alias(f"q_{c}")]
        row = df.agg(*exprs).first()
        cand = {c: [row[f"lo_{c}"], *row[f"q_{c}"], row[f"hi_{c}"]] for c in cols if row[f"lo_{c}"] is not None}
    edges = {}
    for c, vals in cand.items():
        kept = [vals[0]] + [v for prev, v in zip(vals, vals[1:]) if v - prev > EDGE_EPSILON]
        if len(kept) == 1:
            kept = [kept[0], kept[0]]
        edges[c] = [float(v) for v in kept]
    return edges


def mutual_information(coded: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Mutual information (nats) of each discrete column with the label over all rows.

    Joint counts per (column, value, label) are aggregated map-side; marginals are window
    sums over that small table.
    """
    long = coded.select(F.col(label).alias("_y"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["_y"], list(cols), "column_name", "x")
    joint = long.groupBy("column_name", "x", "_y").agg(F.count(F.lit(1)).alias("nxy"))
    by_col = Window.partitionBy("column_name")
    px = Window.partitionBy("column_name", "x")
    py = Window.partitionBy("column_name", "_y")
    scored = joint.select("column_name", "nxy",
                          F.sum("nxy").over(by_col).alias("n"), F.sum("nxy").over(px).alias("nx"),
                          F.sum("nxy").over(py).alias("ny"))
    # Ratios first: products of counts would overflow on large tables.
    term = (F.col("nxy") / F.col("n")) * F.log((F.col("nxy") / F.col("nx")) / (F.col("ny") / F.col("n")))
    return scored.groupBy("column_name").agg(F.sum(term).alias("mutual_info"))


def fit_pca(df: DataFrame, cols: Sequence[str], ratio: float = 0.8) -> dict:
    """Eigen-decomposition of the sample covariance of ``cols`` (already centred and scaled).

    Returns eigenvalues (descending), explained and cumulative ratios, the number of
    components whose cumulative share first exceeds ``ratio``, and unit loadings oriented so
    the largest-magnitude loading of each component is positive.
    """
    cov = np.array(covariance_matrix(df, cols))
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    total = float(vals.sum())
    explained = (vals / total) if total > 0 else np.zeros_like(vals)
    cumulative = np.cumsum(explained)
    above = np.nonzero(cumulative > ratio)[0]
    k = int(above[0]) + 1 if len(above) else len(vals)
    return {"eigenvalues": vals.tolist(), "explained": explained.tolist(), "cumulative": cumulative.tolist(),
            "k": k, "components": vecs.T.tolist()}


def to_long(df: DataFrame, id_col: str, cols: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """``(id, feature, value)`` rows from wide feature columns."""
    wide = df.select(id_col, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    return wide.unpivot([id_col], [F.col(f"`{c}`") for c in cols], name, value)
