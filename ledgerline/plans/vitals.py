"""Bedside vitals summaries over the whole sensor table.

Re-sent readings are exact copies sharing a ``vital_id``; they are removed once by a shuffle
on ``vital_id`` (an even key), after which every summary is an ordinary aggregation that
Spark combines map-side, so the monitored patient holding a tenth of the rows never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import read_table

# Relative accuracy asked of the percentile sketch: 1 / 10000 of the count.
PERCENTILE_ACCURACY = 10000
# Log2 of the register count of the distinct-count sketch (relative error about 0.8%).
# The HLL sketch counts small days exactly, where the HyperLogLog++ estimate is biased low.
DISTINCT_LG_K = 14


def distinct_readings(vitals: DataFrame) -> DataFrame:
    """One row per ``vital_id``; copies are identical, so any copy stands for the reading."""
    return vitals.dropDuplicates(["vital_id"])


def daily_summary(vitals: DataFrame) -> DataFrame:
    """Per patient and day: distinct readings, mean heart rate, spo2 range and top temperature."""
    return (distinct_readings(vitals)
            .groupBy("patient_id", F.to_date("measure_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(F.col("heart_rate").cast("double")).alias("avg_heart_rate"),
                 F.min("spo2").alias("min_spo2"), F.max("spo2").alias("max_spo2"),
                 F.max("temperature_c").alias("max_temperature_c")))


def heart_rate_percentiles(vitals: DataFrame) -> DataFrame:
    """Exact count and sketched median and 90th percentile of heart rate per patient."""
    hr = F.col("heart_rate").cast("double")
    return (distinct_readings(vitals).groupBy("patient_id")
            .agg(F.count(hr).alias("n_heart_rate"),
                 F.percentile_approx(hr, [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"))
            .select("patient_id", "n_heart_rate", F.col("_p")[0].alias("hr_p50"), F.col("_p")[1].alias("hr_p90")))


def distinct_patients_per_day(vitals: DataFrame) -> DataFrame:
    """Rows per day (copies included) and a sketched count of distinct patients."""
    return (vitals.groupBy(F.to_date("measure_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", DISTINCT_LG_K)).alias("approx_patients")))


# Plausibility limits of bedside readings; outside them a reading is flagged, never changed.
HEART_RATE_RANGE = (20, 250)
SPO2_MIN = 50
CELSIUS_MAX = 45.0


def quality_flags(vitals: DataFrame) -> DataFrame:
    """One row per distinct reading with flags for sensor glitches and unit or order mistakes.

    ``hr_glitch``: heart rate outside 20..250; ``spo2_glitch``: saturation below 50;
    ``pressure_swapped``: systolic below diastolic; ``temperature_fahrenheit``: a temperature
    above 45, which only a Fahrenheit reading reaches. NULL readings are not flagged.
    """
    hr, spo2 = F.col("heart_rate"), F.col("spo2")
    flags = {
        "hr_glitch": F.coalesce((hr < HEART_RATE_RANGE[0]) | (hr > HEART_RATE_RANGE[1]), F.lit(False)),
        "spo2_glitch": F.coalesce(spo2 < SPO2_MIN, F.lit(False)),
        "pressure_swapped": F.coalesce(F.col("systolic_bp") < F.col("diastolic_bp"), F.lit(False)),
        "temperature_fahrenheit": F.coalesce(F.col("temperature_c") > CELSIUS_MAX, F.lit(False)),
    }
    out = distinct_readings(vitals).select("vital_id", "patient_id", "measure_ts", *[v.alias(k) for k, v in flags.items()])
    return out.withColumn("any_flag", F.col("hr_glitch") | F.col("spo2_glitch") | F.col("pressure_swapped")
                          | F.col("temperature_fahrenheit"))


def vitals_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Plausibility flags of every distinct bedside reading."""
    return quality_flags(read_table(spark, root, "vitals_iot"))


def vitals_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_summary(read_table(spark, root, "vitals_iot"))


def vitals_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return heart_rate_percentiles(read_table(spark, root, "vitals_iot"))


def vitals_distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_patients_per_day(read_table(spark, root, "vitals_iot"))


QUALITY_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM vitals_iot)
SELECT vital_id, patient_id, measure_ts,
  coalesce(heart_rate < 20 OR heart_rate > 250, false) AS hr_glitch,
  coalesce(spo2 < 50, false) AS spo2_glitch,
  coalesce(systolic_bp < diastolic_bp, false) AS pressure_swapped,
  coalesce(temperature_c > 45.0, false) AS temperature_fahrenheit,
  coalesce(heart_rate < 20 OR heart_rate > 250, false) OR coalesce(spo2 < 50, false)
    OR coalesce(systolic_bp < diastolic_bp, false) OR coalesce(temperature_c > 45.0, false) AS any_flag
FROM d
"""

# Expected result stated in DuckDB SQL (exact; the sketched queries are checked against exact counts in tests).
DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM vitals_iot)
SELECT patient_id, CAST(measure_ts AS DATE) AS day, count(*) AS readings,
       avg(CAST(heart_rate AS DOUBLE)) AS avg_heart_rate, min(spo2) AS min_spo2, max(spo2) AS max_spo2,
       max(temperature_c) AS max_temperature_c
FROM d GROUP BY 1, 2
"""
