"""Streaming jobs equal their batch counterparts, however rows are split into batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerline.streaming import customers as sc
from ledgerline.streaming import vitals as sv


def _land(df, folder, key, order):
    """Write one Parquet file per value of ``key`` into ``folder``, in ``order``."""
    keys = [r[0] for r in df.select(key).distinct().orderBy(key).collect()]
    for i, k in enumerate(keys):
        df.filter(F.col(key) == k).orderBy(order).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:04d}")
    return len(keys)


def test_claim_keeps_one_winner_within_and_across_chunks():
    import pandas as pd

    class State:
        exists = False
        value = None

        def update(self, v):
            self.exists, self.value = True, v

    state = State()
    chunks = [pd.DataFrame({"record_no": [5, 3]}), pd.DataFrame({"record_no": [4, 1, 9]})]
    out = pd.concat(list(sc._claim(("k",), iter(chunks), state)))
    winners = out[out.rejection_reason.isna()]
    assert list(winners.record_no) == [1] and state.value == (1,) and len(out) == 5
    again = pd.concat(list(sc._claim(("k",), iter([pd.DataFrame({"record_no": [0]})]), state)))
    assert again.rejection_reason.tolist() == ["duplicate_customer_id"]


@pytest.mark.parametrize("files_per_batch, newest_first", [(1, False), (100, False), (2, True)])
def test_vitals_streams_equal_batch(spark, tiny, files_per_batch, newest_first):
    vitals = spark.read.parquet(f"{tiny}/vitals_iot.parquet")
    work = tempfile.mkdtemp(prefix="vitstream-")
    months = vitals.withColumn("_m", F.quarter("received_ts") + 4 * F.year("received_ts"))
    keys = sorted((r[0] for r in months.select("_m").distinct().collect()), reverse=newest_first)
    for half, part in enumerate((keys[:len(keys) // 2], keys[len(keys) // 2:])):
        # The second half arrives after the first run has ended, and the stream is started again.
        for key in part:
            months.filter(F.col("_m") == key).drop("_m").coalesce(1).write.parquet(f"{work}/land/{half}-{key}")
        source = spark.readStream.schema(sv.VITALS_DDL).option("maxFilesPerTrigger", files_per_batch)
        sv.run_vitals(source.parquet(f"{work}/land/*"), f"{work}/readings", f"{work}/ckpt", f"{work}/hourly")
    distinct = vitals.dropDuplicates(["vital_id"])
    readings = sv.stored_readings(spark, f"{work}/readings").select(*sv.VITAL_COLUMNS)
    assert readings.count() == distinct.count() and readings.exceptAll(distinct).count() == 0
    hours = sv.current_windows(spark, f"{work}/hourly")
    expected = sv.hourly_aggregates(sv.hourly_partials(distinct))
    assert hours.agg(F.sum("readings")).first()[0] == distinct.count()
    assert hours.count() == expected.count() and hours.exceptAll(expected).count() == 0


def test_customer_stream_without_valid_or_rejected_rows(spark):
    # Made-up customers: the first batch holds no valid row, the second no rejected one.
    work = tempfile.mkdtemp(prefix="custstream-")
    good = ("C1", "Ada", "Rossi", "ada@example.com", "1", "Rome", "Italy", "2024-01-02", "10", "yes")
    for number, row in enumerate([(None,) * 10, good]):
        spark.createDataFrame([(number, f"b{number}", *row)], sc.RAW_SCHEMA).write.parquet(f"{work}/land/{number}")
        source = spark.readStream.schema(sc.RAW_SCHEMA).parquet(f"{work}/land/*")
        sc.run_customer_stream(source, f"{work}/out", f"{work}/ckpt")
        sc.register_stream_tables(spark, f"{work}/out", "few_customers", "few_rejected")
        assert spark.table("few_customers").count() == number
    assert sc.read_stream_output(spark, f"{work}/out", "quarantine").count() == 1
