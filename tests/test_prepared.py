"""Preparation by column type and the risk model built on column types."""

import math

from pyspark.sql import functions as F

from ledgerline.plans.prepared import apply_preparation, feature_values, fit_preparation, prep_any_table


def test_small_table(spark):
    rows = [(1, 2.0, None, True, None, 5, 0), (2, math.nan, "b", None, None, 5, 1), (3, 4.0, "a", False, None, 5, 0), (4, None, "ä", True, None, 5, 1)]
    df = spark.createDataFrame(rows, "id int, x double, word string, flag boolean, void double, same int, label int")
    values = feature_values(df, "id", "label")
    got = {(r.row_id, r.column_name): (r.category, r.value) for r in apply_preparation(values, fit_preparation(values)).collect()}
    root2 = math.sqrt(2)
    expected = {(i, "x"): (None, v) for i, v in zip((1, 2, 3, 4), (-root2, 0.0, root2, 0.0))}
    expected |= {(i, "word"): (c, 1.0) for i, c in zip((1, 2, 3, 4), ("a", "b", "a", "ä"))}
    expected |= {(i, "flag"): (c, 1.0) for i, c in zip((1, 2, 3, 4), ("true", "true", "false", "true"))}
    expected |= {(i, "same"): (None, 0.0) for i in (1, 2, 3, 4)}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == c and abs(got[k][1] - v) < 1e-12 for k, (c, v) in expected.items())


def test_numbers_are_centred(spark, tiny):
    means = prep_any_table(spark, tiny).where("category IS NULL").groupBy("table_name", "column_name").agg(F.avg("value").alias("m"))
    found = means.collect()
    assert len(found) > 20 and all(abs(r.m) < 1e-9 for r in found)
