"""Persistence of fitted pipelines: save the preprocessing and regression pipelines, reload
them, and check that the reloaded pipelines score new rows exactly as the originals did."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.regression import split_flag
from ledgerline.plans import progression, tumor
from ledgerline.session import read_table, run_dir


def save_load_pipeline(models: dict[str, PipelineModel], path: str) -> dict[str, PipelineModel]:
    """Save each named pipeline under ``path/<name>`` and load it back."""
    out = {}
    for name, model in models.items():
        model.write().overwrite().save(f"{path}/{name}")
        out[name] = PipelineModel.load(f"{path}/{name}")
    return out


def _mismatches(rows: DataFrame, model: PipelineModel, other: PipelineModel, outputs: list[str]) -> DataFrame:
    """Score each row with both models side by side and count the values that differ."""
    value = lambda c: F.col(f"`{c}`").cast("double")
    once = model.transform(rows.withColumn("_row", F.struct(*rows.columns))).select(
        "_row.*", F.array(*map(value, outputs)).alias("_first"))
    differs = [(~value(c).eqNullSafe(F.col("_first")[i])).cast("long") for i, c in enumerate(outputs)]
    return other.transform(once).agg((F.count("*") * len(outputs)).alias("n_scored"),
                                     F.coalesce(F.sum(sum(differs, F.lit(0))), F.lit(0)).alias("n_mismatched"))


def save_load_fitted_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, reload and rescore the three tumour preparations and the progression model.

    Preparations are fitted on their training rows and score the whole tumour table; the
    regression pipeline is fitted on the training split and scores the held-out rows. One
    row per pipeline: rows scored, values that differ after reloading (expected 0), folder.
    """
    out = run_dir(spark, "save_load_fitted_models")
    cases = read_table(spark, root, "tumor_cases")
    positive, positive_cols = tumor.fit_positive_class(cases.filter(F.col(tumor.LABEL) == 1))
    binned = tumor.fit_binned_encoding(cases)
    pca, k = tumor.fit_numeric_pca(cases)
    prog = read_table(spark, root, "progression_cases")
    flagged = prog.withColumn("is_test", split_flag(progression.ID))
    regression = progression.fit_linear(flagged.filter(~F.col("is_test")), progression.FEATURES, progression.LABEL,
                                        scale=True)
    models = {"prep_positive_class": positive, "prep_binned_top_features": binned, "prep_numeric_pca": pca,
              "progression_regression": regression}
    outputs = {"prep_positive_class": positive_cols, "prep_binned_top_features": tumor.NUMERIC + tumor.CATEGORICAL,
               "prep_numeric_pca": [f"pc{i}" for i in range(1, k + 1)]}
    reloaded = save_load_pipeline(models, out)
    rows = []
    for name, model in models.items():
        scored, columns = (flagged.filter("is_test"), ["prediction"]) if name == "progression_regression" else (cases, outputs[name])
        stats = _mismatches(scored, model, reloaded[name], columns).first()
        rows.append((name, int(stats["n_scored"]), int(stats["n_mismatched"]), f"{out}/{name}"))
    return spark.createDataFrame(rows, "pipeline string, n_scored bigint, n_mismatched bigint, path string")
