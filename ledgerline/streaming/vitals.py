"""Streaming vitals: remove re-sent readings, and keep hourly aggregates per patient current.

Copies of a reading are identical, so they share its ``vital_id`` and its measurement day. Each
micro-batch is compared with the readings already stored for the days it touches, whenever they
were stored: nothing is remembered in memory and nothing is too late.

Hourly aggregates are kept as sums per patient, hour and micro-batch, taken from the batch's new
readings. Reading the table adds these up, so late readings simply count where they belong.

Every batch writes below its own ``batch_id`` and only looks at earlier ones. A batch replayed
after a failure therefore replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_dir
from ledgerline.sources.files import path_exists, read_table_stream

VITALS_DDL = ("vital_id bigint, patient_id string, measure_ts timestamp_ntz, heart_rate decimal(38,0), "
              "spo2 decimal(38,0), systolic_bp decimal(38,0), diastolic_bp decimal(38,0), temperature_c double, "
              "received_ts timestamp_ntz")
VITAL_COLUMNS = [c.split()[0] for c in VITALS_DDL.split(", ")]
STORED_DDL = f"{VITALS_DDL}, measure_day date, batch_id bigint"
PARTIALS_DDL = ("patient_id string, window_start timestamp_ntz, readings bigint, heart_rates bigint, "
                "heart_rate_sum double, max_heart_rate decimal(38,0), min_spo2 decimal(38,0), batch_id bigint")


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """The table of distinct readings, with the batch and measurement day it is stored by."""
    return spark.read.schema(STORED_DDL).parquet(path)


def _store_new(batch: DataFrame, batch_id: int, path: str) -> None:
    spark = batch.sparkSession
    new = batch.select(*VITAL_COLUMNS).dropDuplicates(["vital_id"]).withColumn("measure_day", F.to_date("measure_ts"))
    if path_exists(spark, path):
        first, last = batch.agg(F.min(F.to_date("measure_ts")), F.max(F.to_date("measure_ts"))).first()
        earlier = stored_readings(spark, path).filter(
            (F.col("batch_id") < batch_id) & (F.col("measure_day").between(first, last) | F.col("measure_day").isNull()))
        new = new.join(earlier.select("vital_id"), "vital_id", "left_anti")
    # In order of time, the statistics of a file's parts tell later batches which of them to read.
    _write_batch(new.select(*VITAL_COLUMNS, "measure_day").sortWithinPartitions("measure_ts"), batch_id, path)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Sums per patient and tumbling hour ``[h, h+1h)`` of the zone-less measurement time."""
    m = F.col("measure_ts")
    start = F.make_timestamp_ntz(F.year(m), F.month(m), F.dayofmonth(m), F.hour(m), F.lit(0), F.lit(0))
    return readings.groupBy("patient_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("heart_rate").alias("heart_rates"),
        F.sum(F.col("heart_rate").cast("double")).alias("heart_rate_sum"),
        F.max("heart_rate").alias("max_heart_rate"), F.min("spo2").alias("min_spo2"))


def hourly_aggregates(partials: DataFrame) -> DataFrame:
    """Readings, mean and highest heart rate and lowest saturation per patient and hour."""
    return partials.groupBy("patient_id", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("heart_rate_sum"), F.sum("heart_rates")).alias("avg_heart_rate"),
        F.max("max_heart_rate").alias("max_heart_rate"), F.min("min_spo2").alias("min_spo2")).select(
            "patient_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "readings", "avg_heart_rate", "max_heart_rate", "min_spo2")


def run_vitals(stream: DataFrame, readings: str, checkpoint: str, hourly: str | None = None) -> None:
    """Process what has arrived: store new readings and, with ``hourly``, their sums per hour."""
    def process(batch: DataFrame, batch_id: int) -> None:
        _store_new(batch, batch_id, readings)
        if hourly:
            new = stored_readings(batch.sparkSession, readings).filter(F.col("batch_id") == batch_id)
            _write_batch(hourly_partials(new), batch_id, hourly)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_windows(spark: SparkSession, hourly: str) -> DataFrame:
    """Hourly aggregates over all readings processed so far."""
    return hourly_aggregates(spark.read.schema(PARTIALS_DDL).parquet(hourly))


def vitals_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sensor table into an append-only table of distinct readings; return that table."""
    out = run_dir(spark, "vitals_dedup_stream")
    run_vitals(read_table_stream(spark, root, "vitals_iot", VITALS_DDL), f"{out}/readings", f"{out}/_ckpt")
    return stored_readings(spark, f"{out}/readings").select(*VITAL_COLUMNS)


def vitals_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sensor table into distinct readings and hourly sums; return the current hours."""
    out = run_dir(spark, "vitals_hourly_stream")
    run_vitals(read_table_stream(spark, root, "vitals_iot", VITALS_DDL), f"{out}/readings", f"{out}/_ckpt", f"{out}/hourly")
    return current_windows(spark, f"{out}/hourly")
