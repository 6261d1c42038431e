"""Predict how long a hospital stay will last from what is known at admission."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import hour_boundaries
from ledgerline.operators.estimators import column_branches, select_kinds
from ledgerline.operators.regression import regression_metrics, split_flag
from ledgerline.session import read_table, run_dir
from ledgerline.sources.files import write_json_report, write_parquet

OUTPUT = ["encounter_id", "los_hours", "is_test"]
RIDGE = 0.01


def admission_features(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Discharged encounters with their length, test flag and features; nothing later than admission is used."""
    known = patients.select("patient_id", "birth_date", "sex", "city")
    return encounters.filter("discharge_ts IS NOT NULL").join(known, "patient_id", "left").select(
        "encounter_id", hour_boundaries("admit_ts", "discharge_ts").alias("los_hours"),
        split_flag("encounter_id").alias("is_test"), "encounter_type", "department_id", "sex", "city",
        F.date_format("admit_ts", "EEEE").alias("weekday"), F.hour("admit_ts").cast("double").alias("hour"),
        (F.datediff("admit_ts", "birth_date") / 365.25).alias("age"))


def stay_length_pipeline(features: DataFrame) -> Pipeline:
    """Preparation by column type and a ridge regression as one unit.

    Numbers are filled with their mean and scaled. Categories are one-hot encoded; missing and
    unseen ones share a place of their own.
    """
    numbers, categories = select_kinds(features, exclude=OUTPUT)
    codes, flags = [f"{c}_code" for c in categories], [f"{c}_flags" for c in categories]
    return column_branches([
        [Imputer(inputCols=numbers, outputCols=[f"{c}_filled" for c in numbers]),
         VectorAssembler(inputCols=[f"{c}_filled" for c in numbers], outputCol="numbers"),
         StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True)],
        [StringIndexer(inputCols=categories, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
         OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False)],
        [VectorAssembler(inputCols=["scaled", *flags], outputCol="features"),
         LinearRegression(labelCol="los_hours", predictionCol="predicted_hours", regParam=RIDGE, solver="normal")]])


def stay_length_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on training stays, save and reload the model, report its test error and predict every stay."""
    out = run_dir(spark, "stay_length_model")
    write_parquet(admission_features(read_table(spark, root, "encounters"), read_table(spark, root, "patients")),
                  f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    stay_length_pipeline(features).fit(features.filter("NOT is_test")).write().save(f"{out}/model")
    scored = PipelineModel.load(f"{out}/model").transform(features).select(*OUTPUT, "predicted_hours")
    write_json_report(regression_metrics(scored.filter("is_test"), "los_hours", "predicted_hours"), f"{out}/report")
    return scored
