"""The ML estimators fit the same parameters as the preparation functions and compose."""

from __future__ import annotations

import math
from pyspark.sql import functions as F
from ledgerline.operators import features as fx


def test_many_categories_are_encoded_by_a_table(spark, tmp_path):
    df = spark.range(30_000).selectExpr("id", "CASE WHEN id % 10 > 0 THEN concat('k', id % 9000) END AS a",
                                        "id % 3 = 0 AS b").repartition(7)
    codes = fx.write_category_codes(df, ["a", "b"], str(tmp_path / "codes"))
    seen = {c: sorted({str(r[0]) for r in df.selectExpr(f"CAST({c} AS string)").distinct().collect() if r[0] is not None}) for c in "ab"}
    want = {(c, value): code for c in "ab" for code, value in enumerate(seen[c])}
    assert {(r.column_name, r.category): r.code for r in codes.collect()} == want
    later = df.unionByName(spark.createDataFrame([(-1, "new", None)], df.schema))
    for r in fx.encode_by_table(later.withColumn("was", F.struct("a", "b")), codes, ["a", "b"]).collect():
        assert r.a == (None if r.was.a is None else want.get(("a", r.was.a), -1))
        assert r.b == (None if r.was.b is None else float(r.was.b))
