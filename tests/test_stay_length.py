"""The stay length model beats the mean and copes with unknown patients and categories."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.plans import stay_length


def test_beats_the_training_mean(spark, small):
    rows = stay_length.stay_length_model(spark, small).toPandas()
    test, train = rows[rows.is_test], rows[~rows.is_test]
    assert len(test) >= 500 and rows.predicted_hours.notna().all()
    error = lambda guess: ((test.los_hours - guess) ** 2).mean()
    assert error(test.predicted_hours) < error(train.los_hours.mean())


def test_predicts_what_training_never_saw(spark, data_root):
    root = os.path.join(data_root, "odd")
    encounters = spark.read.parquet(f"{root}/encounters.parquet")
    patients = spark.read.parquet(f"{root}/patients.parquet")
    features = stay_length.admission_features(encounters, patients)
    model = stay_length.stay_length_pipeline(features).fit(features.filter("NOT is_test"))
    unseen = encounters.withColumns({"patient_id": F.lit("nobody"), "department_id": F.lit("new"),
                                     "encounter_type": F.lit(None).cast("string")})
    scored = model.transform(stay_length.admission_features(unseen, patients))
    assert scored.count() > 0 and scored.filter("predicted_hours IS NULL OR isnan(predicted_hours)").count() == 0
