"""Tumour feature table: profiling, fitted preprocessing parameters and three prepared tables.

The table has a label ``target`` (0/1), eleven double features and five categorical ones
(strings and one boolean). The three preparations:

- positive cases: symmetric features mean-filled and standardized; skewed ones (absolute
  skewness above 1) median-filled, Yeo-Johnson transformed and standardized; categories
  mode-filled and one-hot encoded;
- all cases: numeric features mean-filled and cut into twenty equal-frequency bins,
  categories mode-filled and coded, the five most informative about the label kept;
- numeric features: mean-filled, power transformed, standardized, projected on the
  components explaining 80% of the variance, each rescaled to 0..1.

Each preparation is fitted once and kept as a ``PipelineModel`` that scores new tables.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import features as fx
from ledgerline.operators.profiling import describe_numeric, histogram, null_counts, table_profile, value_counts
from ledgerline.operators.relational import filter_by_label, first_rows
from ledgerline.operators.statistics import moments
from ledgerline.session import read_table, run_dir

ID = "case_id"
LABEL = "target"
NUMERIC = ["lesion_size_mm", "texture_score", "perimeter_mm", "area_mm2", "smoothness", "concavity",
           "symmetry", "density_shift", "node_count", "age_at_dx", "protocol_version"]
CATEGORICAL = ["menopause", "breast_side", "tumor_grade", "biopsy_method", "hormone_positive"]
SKEW_THRESHOLD = 1.0
TOP_FEATURES = 5
PCA_RATIO = 0.8


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tumor_cases")


# ---- profiling -------------------------------------------------------------------------

def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return first_rows(_cases(spark, root), [ID], 5)


def target_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(_cases(spark, root), LABEL)


def null_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(_cases(spark, root))


def table_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(_cases(spark, root))


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric(_cases(spark, root), NUMERIC, exact=False, empty_count=None)


def skewness_table(df: DataFrame, cols=NUMERIC) -> DataFrame:
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return names.join(moments(df, cols).select("column_name", "n", "skewness", "std_pop", "mean"), "column_name", "left")


def column_skewness(spark: SparkSession, root: str) -> DataFrame:
    sk = skewness_table(_cases(spark, root))
    w = Window.orderBy(F.abs("skewness").desc_nulls_last(), F.col("column_name").asc())
    return sk.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "skewness",
                     F.row_number().over(w).alias("abs_rank"))


def route_by_skew(df: DataFrame, cols=NUMERIC, threshold: float = SKEW_THRESHOLD,
                  with_stats: bool = False) -> DataFrame:
    """``(column_name, skewness, route, position)``: symmetric columns first in table order,
    then skewed ones by falling absolute skewness, ties by name. ``with_stats`` adds the
    column's non-NULL count, mean and population deviation from the same scan."""
    sk = skewness_table(df, cols)
    skewed = F.coalesce(F.abs("skewness") > threshold, F.lit(False))
    routed = sk.withColumn("route", F.when(skewed, F.lit("skewed")).otherwise(F.lit("symmetric")))
    w = Window.orderBy(F.when(F.col("route") == "symmetric", F.lit(0)).otherwise(F.lit(1)),
                       F.when(F.col("route") == "symmetric", F.col("_pos")),
                       F.abs("skewness").desc(), F.col("column_name"))
    extra = ["n", "mean", "std_pop"] if with_stats else []
    return routed.select("column_name", "skewness", "route", F.row_number().over(w).alias("position"), *extra)


def skew_routing(spark: SparkSession, root: str) -> DataFrame:
    return route_by_skew(filter_by_label(_cases(spark, root), LABEL, 1))


def histogram_query(spark: SparkSession, root: str) -> DataFrame:
    return histogram(_cases(spark, root), NUMERIC, 30)


# ---- fitted parameters -----------------------------------------------------------------

def feature_fill_values(spark: SparkSession, root: str) -> DataFrame:
    df = _cases(spark, root)
    means, medians, modes = fx.fit_means(df, NUMERIC), fx.fit_medians(df, NUMERIC), fx.fit_modes(df, CATEGORICAL)
    rows = [(c, "numeric", means[c], medians[c], None) for c in NUMERIC]
    rows += [(c, "categorical", None, None, modes[c]) for c in CATEGORICAL]
    return spark.createDataFrame(rows, "column_name string, kind string, mean double, median double, mode string")


def scaler_parameters(spark: SparkSession, root: str) -> DataFrame:
    return fx.fit_scaler(_cases(spark, root), NUMERIC)


def yeo_johnson_lambdas(spark: SparkSession, root: str) -> DataFrame:
    fit = fx.fit_yeo_johnson(_cases(spark, root), NUMERIC)
    return spark.createDataFrame([(c, n, lam) for c, (n, lam) in fit.items()],
                                 "column_name string, n bigint, lambda double")


def category_encoding(spark: SparkSession, root: str) -> DataFrame:
    return fx.write_category_codes(_cases(spark, root), CATEGORICAL, run_dir(spark, "category_encoding") + "/codes")


def _mean_filled(df: DataFrame) -> DataFrame:
    return fx.FillMissing(fx.fit_means(df, NUMERIC)).transform(df)


def _edges_frame(spark: SparkSession, edges: dict[str, list[float]]) -> DataFrame:
    rows = [(c, i, e) for c in NUMERIC if c in edges for i, e in enumerate(edges[c])]
    return spark.createDataFrame(rows, "column_name string, edge_no int, edge double")


def quantile_bin_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_frame(spark, fx.quantile_edges(_mean_filled(_cases(spark, root)), NUMERIC, 20, exact=True))


def quantile_bin_edges_approx(spark: SparkSession, root: str) -> DataFrame:
    return _edges_frame(spark, fx.quantile_edges(_mean_filled(_cases(spark, root)), NUMERIC, 20, exact=False))


# ---- binned and encoded features -------------------------------------------------------

def fit_binned_encoding(df: DataFrame) -> PipelineModel:
    """Mean fill, twenty-bin edges, mode fill and category codes, all fitted on ``df``."""
    means = fx.fit_means(df, NUMERIC)
    filled = fx.FillMissing(means).transform(df)
    edges = fx.quantile_edges(filled, NUMERIC, 20, exact=True)
    modes, codes = fx.modes_from_codes(fx.fit_category_codes(df, CATEGORICAL), CATEGORICAL)
    return PipelineModel(stages=[fx.FittedSteps([
        fx.FillMissing(means), fx.BinByEdges(edges), fx.FillMissing(modes), fx.CategoryCodes(codes, one_hot=False)])])


def mutual_information_table(df: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    model = model or fit_binned_encoding(df)
    coded = model.transform(df)
    mi = fx.mutual_information(coded, NUMERIC + CATEGORICAL, LABEL)
    w = Window.orderBy(F.col("mutual_info").desc(), F.col("column_name").asc())
    return (mi.withColumn("mi_rank", F.row_number().over(w))
            .withColumn("selected", F.col("mi_rank") <= TOP_FEATURES))


def mutual_information_scores(spark: SparkSession, root: str) -> DataFrame:
    return mutual_information_table(_cases(spark, root)).select("column_name", "mutual_info", "mi_rank", "selected")


def prep_binned_top_features(spark: SparkSession, root: str) -> DataFrame:
    df = _cases(spark, root)
    model = fit_binned_encoding(df)
    chosen = [r["column_name"] for r in mutual_information_table(df, model).filter("selected").collect()]
    chosen = [c for c in NUMERIC + CATEGORICAL if c in chosen]
    model.write().overwrite().save(run_dir(spark, "prep_binned_top_features") + "/model")
    return fx.to_long(model.transform(df), ID, chosen)


# ---- positive-class preparation --------------------------------------------------------

def fit_positive_class(df: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit the positive-class preparation on ``df`` (already limited to label 1)."""
    routes = {r["column_name"]: r for r in route_by_skew(df, with_stats=True).collect()}
    symmetric = [c for c in NUMERIC if routes[c]["route"] == "symmetric"]
    skewed = sorted((c for c in NUMERIC if routes[c]["route"] == "skewed"), key=lambda c: routes[c]["position"])
    means = fx.fit_means(df, symmetric)
    medians = fx.fit_medians(df, skewed)
    filled = fx.FillMissing({**means, **medians}).transform(df)
    fitted = fx.fit_yeo_johnson(filled, skewed, with_scale=True)
    lambdas = {c: f[1] for c, f in fitted.items()}
    scale = {c: (f[2] or 0.0, f[3] or 0.0) for c, f in fitted.items()}
    scale.update(fx.standard_spec(fx.fit_scaler(filled, symmetric)) if symmetric else {})
    modes, codes = fx.modes_from_codes(fx.fit_category_codes(df, CATEGORICAL), CATEGORICAL)
    model = PipelineModel(stages=[fx.FittedSteps([
        fx.FillMissing({**means, **medians}), fx.PowerTransform(lambdas), fx.AffineScale(scale),
        fx.FillMissing(modes), fx.CategoryCodes(codes, one_hot=True)])])
    indicators = [f"{c}={cat}" for c in CATEGORICAL for cat in codes.get(c, {})]
    return model, symmetric + skewed + indicators


def prep_positive_class(spark: SparkSession, root: str) -> DataFrame:
    df = filter_by_label(_cases(spark, root), LABEL, 1)
    model, outputs = fit_positive_class(df)
    model.write().overwrite().save(run_dir(spark, "prep_positive_class") + "/model")
    return fx.to_long(model.transform(df), ID, outputs)


def skew_before_after(spark: SparkSession, root: str) -> DataFrame:
    df = filter_by_label(_cases(spark, root), LABEL, 1)
    routes = route_by_skew(df).filter(F.col("route") == "skewed")
    skewed = [r["column_name"] for r in routes.collect()]
    before = {r["column_name"]: r["skewness"] for r in moments(df, skewed).collect()} if skewed else {}
    filled = fx.FillMissing(fx.fit_medians(df, skewed)).transform(df)
    lambdas = {c: lam for c, (_, lam) in fx.fit_yeo_johnson(filled, skewed).items()}
    after = {r["column_name"]: r["skewness"] for r in moments(fx.PowerTransform(lambdas).transform(filled), skewed).collect()} \
        if skewed else {}
    return spark.createDataFrame([(c, before.get(c), after.get(c)) for c in skewed],
                                 "column_name string, skew_before double, skew_after double")


# ---- principal components --------------------------------------------------------------

def _standardized(df: DataFrame, power: bool) -> tuple[list, DataFrame]:
    means = fx.fit_means(df, NUMERIC)
    stages = [fx.FillMissing(means)]
    cur = stages[0].transform(df)
    if power:
        fitted = fx.fit_yeo_johnson(cur, NUMERIC, with_scale=True)
        stages.append(fx.PowerTransform({c: f[1] for c, f in fitted.items()}))
        cur = stages[-1].transform(cur)
        stages.append(fx.AffineScale({c: (f[2] or 0.0, f[3] or 0.0) for c, f in fitted.items()}))
    else:
        stages.append(fx.AffineScale(fx.standard_spec(fx.fit_scaler(cur, NUMERIC))))
    return stages, stages[-1].transform(cur)


def pca_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    _, z = _standardized(_cases(spark, root), power=False)
    fit = fx.fit_pca(z, NUMERIC, PCA_RATIO)
    rows = [(i + 1, fit["eigenvalues"][i], fit["explained"][i], fit["cumulative"][i], i < fit["k"])
            for i in range(len(NUMERIC))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_ratio double, "
                                       "cumulative double, kept boolean")


def fit_numeric_pca(df: DataFrame) -> tuple[PipelineModel, int]:
    stages, z = _standardized(df, power=True)
    fit = fx.fit_pca(z, NUMERIC, PCA_RATIO)
    k = fit["k"]
    proj = fx.Projection({"columns": NUMERIC, "components": fit["components"][:k]})
    pcs = [f"pc{i}" for i in range(1, k + 1)]
    projected = proj.transform(z)
    row = projected.agg(*[F.min(c).alias(f"lo{c}") for c in pcs], *[F.max(c).alias(f"hi{c}") for c in pcs]).first()
    minmax = {c: (row[f"lo{c}"], (row[f"hi{c}"] - row[f"lo{c}"])) for c in pcs}
    return PipelineModel(stages=[fx.FittedSteps([*stages, proj, fx.AffineScale(minmax)])]), k


def prep_numeric_pca(spark: SparkSession, root: str) -> DataFrame:
    df = _cases(spark, root)
    model, k = fit_numeric_pca(df)
    model.write().overwrite().save(run_dir(spark, "prep_numeric_pca") + "/model")
    long = fx.to_long(model.transform(df), ID, [f"pc{i}" for i in range(1, k + 1)], "component", "value")
    return long.select(ID, F.substring("component", 3, 10).cast("int").alias("component"), "value")


# Expected results stated in DuckDB SQL.
_NUM_LIST = ", ".join(NUMERIC)
PREVIEW_SQL = "SELECT * FROM tumor_cases ORDER BY case_id LIMIT 5"
TARGET_COUNTS_SQL = """
SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM tumor_cases GROUP BY target
"""
SCALER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS std_pop, min({c}) AS min, max({c}) AS max "
    f"FROM tumor_cases" for c in NUMERIC)
CATEGORY_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, category, CAST(row_number() OVER (ORDER BY category COLLATE \"C\") - 1 AS INTEGER) "
    f"AS code, n FROM (SELECT CAST({c} AS VARCHAR) AS category, count(*) AS n FROM tumor_cases "
    f"WHERE {c} IS NOT NULL GROUP BY 1) s" for c in CATEGORICAL)
FILL_VALUES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, 'numeric' AS kind, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, "
     f"CAST(NULL AS VARCHAR) AS mode FROM tumor_cases" for c in NUMERIC]
    + [f"SELECT '{c}', 'categorical', NULL, NULL, (SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n "
       f"FROM tumor_cases WHERE {c} IS NOT NULL GROUP BY 1) s ORDER BY n DESC, v COLLATE \"C\" LIMIT 1)" for c in CATEGORICAL])
HISTOGRAM_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, CAST(b.bin AS INTEGER) AS bin,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30.0) END AS bin_low,
  CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30.0) END AS bin_high,
  coalesce(h.n, 0) AS n
FROM (SELECT min({c}) AS lo, max({c}) AS hi FROM tumor_cases) s
JOIN (SELECT unnest(generate_series(0, 29)) AS bin) b ON s.lo IS NOT NULL AND (s.hi > s.lo OR b.bin = 0)
LEFT JOIN (
  SELECT CASE WHEN s2.hi = s2.lo THEN 0 ELSE least(floor(({c} - s2.lo) / ((s2.hi - s2.lo) / 30.0)), 29) END AS bin,
         count(*) AS n
  FROM tumor_cases, (SELECT min({c}) AS lo, max({c}) AS hi FROM tumor_cases) s2
  WHERE {c} IS NOT NULL GROUP BY 1) h ON h.bin = b.bin""" for c in NUMERIC)


def _skew_sql(c: str) -> str:
    return f"CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END"


COLUMN_SKEWNESS_SQL = f"""
SELECT column_name, n, skewness,
       CAST(row_number() OVER (ORDER BY abs(skewness) DESC NULLS LAST, column_name) AS INTEGER) AS abs_rank
FROM ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, count({c}) AS n, {_skew_sql(c)} AS skewness FROM tumor_cases"
                          for c in NUMERIC)}) s
"""
SKEW_ROUTING_SQL = f"""
WITH s AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {i} AS pos, {_skew_sql(c)} AS skewness "
                               f"FROM tumor_cases WHERE target = 1" for i, c in enumerate(NUMERIC))})
SELECT column_name, skewness, CASE WHEN abs(skewness) > 1 THEN 'skewed' ELSE 'symmetric' END AS route,
  CAST(row_number() OVER (ORDER BY CASE WHEN abs(skewness) > 1 THEN 1 ELSE 0 END,
                                   CASE WHEN abs(skewness) > 1 THEN NULL ELSE pos END,
                                   abs(skewness) DESC, column_name) AS INTEGER) AS position
FROM s
"""
_ALL_COLUMNS = ["case_id", *NUMERIC, *CATEGORICAL, "target"]
NULL_COUNTS_SQL = f"""
SELECT column_name, null_count, null_count / total AS null_share,
       CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS null_rank
FROM ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in NUMERIC else ''}) "
    f"AS null_count, count(*) AS total FROM tumor_cases" for c in _ALL_COLUMNS)}) s
"""
_PROBS = "[" + ", ".join(str(i / 20) for i in range(21)) + "]"
QUANTILE_EDGES_SQL = f"""
WITH cand AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, unnest(q) AS e, generate_subscripts(q, 1) AS i FROM ("
    f"SELECT quantile_cont(coalesce({c}, m), {_PROBS}) AS q FROM tumor_cases, "
    f"(SELECT avg({c}) AS m FROM tumor_cases) a) s" for c in NUMERIC)}),
kept AS (SELECT column_name, e, i FROM (
           SELECT *, lag(e) OVER (PARTITION BY column_name ORDER BY i) AS prev FROM cand) s
         WHERE prev IS NULL OR e - prev > 1e-8),
numbered AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY i) - 1 AS INTEGER)
                    AS edge_no, e AS edge FROM kept)
SELECT * FROM numbered
UNION ALL SELECT column_name, 1, max(edge) FROM numbered GROUP BY column_name HAVING count(*) = 1
"""


def _mode_sql(c: str) -> str:
    return (f"(SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM tumor_cases "
            f"WHERE {c} IS NOT NULL GROUP BY 1) s ORDER BY n DESC, v COLLATE \"C\" LIMIT 1)")


MUTUAL_INFORMATION_SQL = f"""
WITH edges AS ({QUANTILE_EDGES_SQL}),
inner_edges AS (
  SELECT e.column_name, e.edge FROM edges e
  JOIN (SELECT column_name, max(edge_no) AS last FROM edges GROUP BY 1) m ON m.column_name = e.column_name
  WHERE e.edge_no > 0 AND e.edge_no < m.last),
vals AS ({' UNION ALL '.join(
    f"SELECT target, '{c}' AS column_name, coalesce({c}, (SELECT avg({c}) FROM tumor_cases)) AS v FROM tumor_cases"
    for c in NUMERIC)}),
binned AS (
  SELECT v.target, v.column_name,
         CAST((SELECT count(*) FROM inner_edges i WHERE i.column_name = v.column_name AND i.edge <= v.v) AS DOUBLE) AS x
  FROM vals v),
codes AS ({CATEGORY_CODES_SQL}),
cats AS ({' UNION ALL '.join(
    f"SELECT target, '{c}' AS column_name, coalesce(CAST({c} AS VARCHAR), {_mode_sql(c)}) AS category FROM tumor_cases"
    for c in CATEGORICAL)}),
coded AS (SELECT c.target, c.column_name, CAST(k.code AS DOUBLE) AS x FROM cats c
          JOIN codes k ON k.column_name = c.column_name AND k.category = c.category),
joint AS (SELECT column_name, x, target, count(*) AS nxy FROM (SELECT * FROM binned UNION ALL SELECT * FROM coded) a
          GROUP BY 1, 2, 3),
m AS (SELECT *, sum(nxy) OVER (PARTITION BY column_name) AS n, sum(nxy) OVER (PARTITION BY column_name, x) AS nx,
             sum(nxy) OVER (PARTITION BY column_name, target) AS ny FROM joint),
mi AS (SELECT column_name, sum(nxy / n * ln(nxy * n / (nx * ny))) AS mutual_info FROM m GROUP BY 1)
SELECT column_name, mutual_info,
       CAST(row_number() OVER (ORDER BY mutual_info DESC, column_name) AS INTEGER) AS mi_rank,
       row_number() OVER (ORDER BY mutual_info DESC, column_name) <= 5 AS selected
FROM mi
"""
