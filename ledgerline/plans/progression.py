"""Disease progression table: summaries, correlations, and the regression workflow.

The workflow splits rows by a hash of ``record_id``, standardizes on training rows, keeps the
features with a non-zero Lasso weight, refits least squares on all and on the kept features,
evaluates both on held-out rows, and saves the fitted pipelines.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.profiling import describe_numeric, scatter_density
from ledgerline.operators.regression import (coefficients, fit_linear, lasso_select, predict_rows,
                                             regression_metrics, split_flag, train_test_split)
from ledgerline.operators.statistics import correlation_pairs
from ledgerline.session import read_table, run_dir

ID = "record_id"
LABEL = "progression"
FEATURES = ["age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6"]
COLUMNS = FEATURES + [LABEL]
ALPHA = 0.1


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "progression_cases")


def describe_numeric_query(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric(_cases(spark, root), COLUMNS, exact=True)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return correlation_pairs(_cases(spark, root), COLUMNS, [(a, b) for a in COLUMNS for b in COLUMNS])


def correlation_with_target(spark: SparkSession, root: str) -> DataFrame:
    pairs = correlation_pairs(_cases(spark, root), COLUMNS, [(c, LABEL) for c in COLUMNS])
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("col_a").asc())
    return pairs.select(F.col("col_a").alias("column_name"), "corr", F.row_number().over(w).alias("corr_rank"))


def scatter_density_query(spark: SparkSession, root: str) -> DataFrame:
    return scatter_density(_cases(spark, root), "bmi", LABEL, 20)


def regression_split(spark: SparkSession, root: str) -> DataFrame:
    return _cases(spark, root).select(ID, split_flag(ID).alias("is_test"))


def linear_fit_coefficients(spark: SparkSession, root: str) -> DataFrame:
    w = coefficients(fit_linear(_cases(spark, root), FEATURES, LABEL), FEATURES)
    return spark.createDataFrame([(t, w[t]) for t in ["intercept", *FEATURES]], "term string, coefficient double")


def progression_fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    df = _cases(spark, root)
    return regression_metrics(predict_rows(fit_linear(df, FEATURES, LABEL), df), LABEL)


def lasso_coefficients(spark: SparkSession, root: str) -> DataFrame:
    weights, kept = lasso_select(_cases(spark, root), FEATURES, LABEL, ALPHA)
    return spark.createDataFrame([(c, weights[c], c in kept) for c in FEATURES],
                                 "feature string, coefficient double, selected boolean")


def compare_models(df: DataFrame, out: str | None = None) -> dict:
    """Fit both models on the training rows and score the test rows with the saved pipelines."""
    train, test = train_test_split(df, ID)
    _, kept = lasso_select(train, FEATURES, LABEL, ALPHA)
    models = {"all": (fit_linear(train, FEATURES, LABEL, scale=True, prediction="predicted_all"), FEATURES)}
    if kept:
        models["selected"] = (fit_linear(train, kept, LABEL, scale=True, prediction="predicted_selected"), kept)
    if out:
        for name, (model, _) in list(models.items()):
            model.write().overwrite().save(f"{out}/{name}")
            models[name] = (PipelineModel.load(f"{out}/{name}"), models[name][1])
    scored = test.select(ID, LABEL, *FEATURES)
    for name, (model, _) in models.items():
        scored = predict_rows(model, scored)
    if "selected" not in models:
        train_mean = train.agg(F.avg(LABEL)).first()[0]
        scored = scored.withColumn("predicted_selected", F.lit(train_mean))
    return {"scored": scored.select(ID, LABEL, "predicted_all", "predicted_selected"),
            "n_features": {"all": len(FEATURES), "selected": len(kept)}}


def _comparison(spark: SparkSession, result: dict) -> DataFrame:
    scored = result["scored"]
    parts = []
    for name in ("all", "selected"):
        m = regression_metrics(scored, LABEL, f"predicted_{name}")
        parts.append(m.select(F.lit(name).alias("model"), F.lit(result["n_features"][name]).cast("int").alias("n_features"),
                              F.col("n").alias("n_test"), "mse", "r2"))
    return parts[0].unionByName(parts[1])


def regression_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    result = compare_models(_cases(spark, root), run_dir(spark, "regression_model_comparison"))
    return _comparison(spark, result)


def regression_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    return compare_models(_cases(spark, root))["scored"]


def regression_workflow(spark: SparkSession, root: str) -> DataFrame:
    """Split, scale, select, refit, evaluate and save; returns the comparison with the model folder."""
    out = run_dir(spark, "regression_workflow")
    result = compare_models(_cases(spark, root), out)
    return _comparison(spark, result).withColumn("model_path", F.concat(F.lit(out + "/"), F.col("model")))


# Expected results stated in DuckDB SQL.
DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM progression_cases" for c in COLUMNS)
CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}, {b}) AS corr, count({a} + {b}) AS n_pairs FROM progression_cases"
    for a in COLUMNS for b in COLUMNS)
CORRELATION_TARGET_SQL = f"""
SELECT column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS corr_rank
FROM ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, corr({c}, progression) AS corr FROM progression_cases"
                          for c in COLUMNS)}) s
"""
SCATTER_SQL = """
WITH b AS (SELECT min(bmi) AS xlo, max(bmi) AS xhi, min(progression) AS ylo, max(progression) AS yhi
           FROM progression_cases WHERE bmi IS NOT NULL AND progression IS NOT NULL),
c AS (
  SELECT CAST(CASE WHEN xhi = xlo THEN 0 ELSE least(floor((bmi - xlo) / ((xhi - xlo) / 20.0)), 19) END AS INTEGER) AS x_bin,
         CAST(CASE WHEN yhi = ylo THEN 0 ELSE least(floor((progression - ylo) / ((yhi - ylo) / 20.0)), 19) END AS INTEGER)
           AS y_bin, count(*) AS n
  FROM progression_cases, b WHERE bmi IS NOT NULL AND progression IS NOT NULL GROUP BY 1, 2)
SELECT x_bin, y_bin,
  CASE WHEN xhi = xlo THEN xlo ELSE xlo + x_bin * ((xhi - xlo) / 20.0) END AS x_low,
  CASE WHEN xhi = xlo THEN xhi ELSE xlo + (x_bin + 1) * ((xhi - xlo) / 20.0) END AS x_high,
  CASE WHEN yhi = ylo THEN ylo ELSE ylo + y_bin * ((yhi - ylo) / 20.0) END AS y_low,
  CASE WHEN yhi = ylo THEN yhi ELSE ylo + (y_bin + 1) * ((yhi - ylo) / 20.0) END AS y_high, n
FROM c, b
"""
