"""Hospital stays over time: readmissions per department and bedside vitals per stay.

Both match intervals of one patient with events of the same patient. One patient may hold a large
share of all rows, so neither job pairs a patient's rows: events are first summed up per patient
and block of days, and every stay then looks up the few blocks it covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import nan_to_null
from ledgerline.operators.series import null_safe_join
from ledgerline.session import read_table

READMISSION_DAYS = 30
# Each block of days is this many times as wide as one of the level below: a power of two.
FAN_BITS = 5
FAN = 1 << FAN_BITS
STAY = ["encounter_id", "patient_id", "admit_ts", "discharge_ts"]


def _day(ts: str) -> Column:
    return F.unix_date(F.to_date(ts))


def mark_readmissions(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Discharged inpatient rows with ``readmitted``: another inpatient stay began within ``days``.

    Time is cut into blocks of ``days`` days, so an admission that counts lies in the discharge's
    block or the next one. Of each block it is enough to know the last and the first admission,
    and the last and first of any other stay, since a stay never readmits itself.
    """
    block = lambda ts: F.floor(_day(ts) / days)
    inpatient = encounters.filter("encounter_type = 'inpatient'")
    admitted = inpatient.groupBy("patient_id", block("admit_ts").alias("block"), "encounter_id").agg(
        F.min("admit_ts").alias("first"), F.max("admit_ts").alias("last"))
    ends = admitted.groupBy("patient_id", "block").agg(
        F.min(F.struct("first", "encounter_id")).alias("a"), F.max(F.struct("last", "encounter_id")).alias("z"))
    other = lambda end: F.col("encounter_id") != F.col(f"{end}.encounter_id")
    known = admitted.join(ends, ["patient_id", "block"]).groupBy("patient_id", "block").agg(
        F.first("a").alias("a"), F.first("z").alias("z"),
        F.min(F.when(other("a"), F.col("first"))).alias("other_first"),
        F.max(F.when(other("z"), F.col("last"))).alias("other_last"))
    same = known.select("patient_id", "block", "z", "other_last")
    following = known.select("patient_id", (F.col("block") - 1).alias("block"), "a", "other_first")
    last = F.when(other("z"), F.col("z.last")).otherwise(F.col("other_last"))
    first = F.when(other("a"), F.col("a.first")).otherwise(F.col("other_first"))
    again = (last > F.col("discharge_ts")) | (first <= F.col("discharge_ts") + F.expr(f"INTERVAL {days} DAYS"))
    return (inpatient.filter("discharge_ts IS NOT NULL").withColumn("block", block("discharge_ts"))
            .join(same, ["patient_id", "block"], "left").join(following, ["patient_id", "block"], "left")
            .select(*encounters.columns, F.coalesce(again, F.lit(False)).alias("readmitted")))


def readmissions_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Discharges per department and the share followed by another admission within 30 days."""
    marked = mark_readmissions(read_table(spark, root, "encounters"))
    counted = marked.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if("readmitted").alias("readmitted"))
    return counted.join(read_table(spark, root, "departments"), "department_id", "left").select(
        "department_id", "department_name", "discharges", "readmitted",
        (F.col("readmitted") / F.col("discharges")).alias("readmission_rate"))


def daily_census(encounters: DataFrame) -> DataFrame:
    """Inpatients in house per department at the end of every day, from the first admission to the last event.

    Overlapping rows of one encounter are merged first. Every stretch in house then counts once when
    it begins and once when it ends, so a stay of years costs no more than a short one.
    ``still_open`` are those in house that no row with a discharge accounts for.
    """
    who = ["department_id", "encounter_id", "patient_id"]
    inpatient = encounters.filter("encounter_type = 'inpatient'")
    days = inpatient.agg(F.min(_day("admit_ts")).alias("first_day"),
                         F.greatest(F.max(_day("admit_ts")), F.max(_day("discharge_ts"))).alias("last_day"))
    rows = inpatient.select(*who, _day("admit_ts").alias("begin"), _day("discharge_ts").alias("end"))
    # Far later than any day of the table.
    rows = rows.withColumn("closed", F.col("end").isNotNull()).fillna({"end": 2**31 - 1}).filter("begin < end").distinct()

    def changes(part: DataFrame, name: str) -> DataFrame:
        before = Window.partitionBy(*who).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
        added = part.withColumn("begin", F.greatest("begin", F.max("end").over(before))).filter("begin < end")
        steps = F.inline(F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("step")),
                                 F.struct(F.col("end").alias("day"), F.lit(-1).alias("step"))))
        return added.select("department_id", steps).groupBy("department_id", "day").agg(F.sum("step").alias(name))

    departments = inpatient.select("department_id").distinct()
    # One row holds the first and the last day.
    spine = departments.crossJoin(F.broadcast(days)).select(
        "department_id", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    for part, name in ((rows, "all_steps"), (rows.filter("closed"), "closed_steps")):
        spine = null_safe_join(spine, changes(part, name), ["department_id", "day"], "left")
    until = Window.partitionBy("department_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(until), F.lit(0))
    return spine.select("department_id", F.date_from_unix_date("day").alias("day"), total("all_steps").alias("in_house"),
                        (total("all_steps") - total("closed_steps")).alias("still_open"))


def dept_daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Occupied beds per department and day, for bed planning."""
    names = read_table(spark, root, "departments").select("department_id", "department_name")
    return daily_census(read_table(spark, root, "encounters")).join(names, "department_id", "left").select(
        "department_id", "department_name", "day", "in_house", "still_open")


def _covered_blocks(start: Column, end: Column, level: int, top: int) -> Column:
    """The aligned blocks of ``FAN ** level`` days needed to make up the days from ``start`` to before ``end``.

    Days that fill a wider block are left to the next level; ``top`` is the last one.
    """
    def inside(width: int) -> tuple[Column, Column]:
        return F.ceil(start / width), F.floor(end / width)

    def numbers(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

    low, high = inside(FAN ** level)
    if level == top:
        return numbers(low, high)
    wide_low, wide_high = inside(FAN ** (level + 1))
    return F.when(wide_low < wide_high, F.concat(numbers(low, wide_low * FAN), numbers(wide_high * FAN, high))) \
        .otherwise(numbers(low, high))


def vitals_per_stay(encounters: DataFrame, vitals: DataFrame) -> DataFrame:
    """Readings of each distinct stay from admission to discharge, or to the last one of an open stay.

    Whole days come from daily sums, and long stretches from sums of ``FAN`` days, of ``FAN`` times as
    many and so on, so that even a stay of years needs few of them. Each width is summed up from the
    one below, so a reading is moved about once per width. Only on the days of admission and discharge
    are single readings compared with the stay's times. Copies of a reading count once; a stay
    without readings has 0.
    """
    # Copies agree in patient and time, so one exchange by patient and day serves to drop them, to
    # sum up days and to look at single readings. It is shared as long as no use adds a filter of its
    # own below it, so times are known to be there and days cannot be NULL.
    keys = ["patient_id", "day", "measure_ts", "vital_id"]
    readings = vitals.filter("patient_id IS NOT NULL AND measure_ts IS NOT NULL").select(
        "patient_id", F.coalesce(_day("measure_ts"), F.lit(0)).alias("day"), "measure_ts", "vital_id", F.col("heart_rate").cast("double"),
        "spo2", nan_to_null("temperature_c").alias("temperature")).repartition("patient_id", "day").groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in ("heart_rate", "spo2", "temperature")]).select(
        "patient_id", "measure_ts", "day", F.lit(1).cast("long").alias("n"), F.col("heart_rate").alias("hr_sum"),
        F.col("heart_rate").isNotNull().cast("long").alias("hr_n"), "spo2", "temperature")
    sums = [F.sum("n").alias("n"), F.sum("hr_sum").alias("hr_sum"), F.sum("hr_n").alias("hr_n"),
            F.min("spo2").alias("spo2"), F.max("temperature").alias("temperature")]
    values = ["n", "hr_sum", "hr_n", "spo2", "temperature"]
    first, last = vitals.agg(F.min(_day("measure_ts")), F.max(_day("measure_ts"))).first()
    first, last = first or 0, last or 0
    top = 0
    while (last - first) // FAN ** top >= 2 * FAN:
        top += 1

    stays = encounters.select(*STAY).distinct()
    # Days are counted from the first one with readings.
    since = lambda day: day - F.lit(first)
    begin = F.greatest(since(_day("admit_ts")) + 1, F.lit(0))
    end = F.least(F.coalesce(since(_day("discharge_ts")), F.lit(last - first + 1)), F.lit(last - first + 1))
    blocks = readings.groupBy("patient_id", "day").agg(*sums).withColumn("block", since(F.col("day")).cast("long"))
    whole = []
    for level in range(top + 1):
        # Days keep their own numbers, by which the readings are already dealt out.
        place = "block" if level else "day"
        wanted = F.explode(_covered_blocks(begin, end, level, top))
        wanted = stays.select(*STAY, wanted.alias("block")).withColumn("day", (F.col("block") + first).cast("int"))
        whole.append(wanted.select(*STAY, place).join(blocks, ["patient_id", place]).select(*STAY, *values))
        blocks = blocks.groupBy("patient_id", F.shiftright("block", FAN_BITS).alias("block")).agg(*sums)
    edges = F.array_distinct(F.array_compact(F.array(_day("admit_ts"), _day("discharge_ts"))))
    inside = (F.col("measure_ts") >= F.col("admit_ts")) & F.coalesce(F.col("measure_ts") <= F.col("discharge_ts"), F.lit(True))
    partial = stays.withColumn("day", F.explode(edges)).join(readings, ["patient_id", "day"]).filter(inside).select(
        *STAY, *values)
    none = stays.select(*STAY, F.lit(0).cast("long").alias("n"), *[
        F.lit(None).cast(readings.schema[v].dataType).alias(v) for v in values[1:]])
    return reduce(DataFrame.unionByName, [none, *whole, partial]).groupBy(*STAY).agg(*sums).select(
        *STAY, F.col("n").alias("readings"), F.try_divide("hr_sum", "hr_n").alias("avg_heart_rate"),
        F.col("spo2").alias("min_spo2"), F.col("temperature").alias("max_temperature_c"))


def encounter_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Bedside vitals of every hospital stay, for clinical review."""
    return vitals_per_stay(read_table(spark, root, "encounters"), read_table(spark, root, "vitals_iot"))


# Expected results stated in DuckDB SQL.
READMISSIONS_SQL = """
WITH i AS (SELECT * FROM encounters WHERE encounter_type = 'inpatient'),
d AS (
  SELECT department_id, EXISTS (
    SELECT 1 FROM i n WHERE n.patient_id = i.patient_id AND n.encounter_id <> i.encounter_id
      AND n.admit_ts > i.discharge_ts AND n.admit_ts <= i.discharge_ts + INTERVAL 720 HOUR) AS again
  FROM i WHERE discharge_ts IS NOT NULL)
SELECT d.department_id, p.department_name, count(*) AS discharges, count(*) FILTER (again) AS readmitted,
       count(*) FILTER (again) / count(*) AS readmission_rate
FROM d LEFT JOIN departments p ON p.department_id = d.department_id GROUP BY 1, 2
"""
ENCOUNTER_VITALS_SQL = """
WITH s AS (SELECT DISTINCT encounter_id, patient_id, admit_ts, discharge_ts FROM encounters),
v AS (SELECT DISTINCT ON (vital_id) * FROM vitals_iot)
SELECT s.encounter_id, s.patient_id, s.admit_ts, s.discharge_ts, count(v.vital_id) AS readings,
       avg(CAST(v.heart_rate AS DOUBLE)) AS avg_heart_rate, min(v.spo2) AS min_spo2,
       max(CASE WHEN isnan(v.temperature_c) THEN NULL ELSE v.temperature_c END) AS max_temperature_c
FROM s LEFT JOIN v ON v.patient_id = s.patient_id AND v.measure_ts >= s.admit_ts
  AND (s.discharge_ts IS NULL OR v.measure_ts <= s.discharge_ts)
GROUP BY 1, 2, 3, 4
"""
DAILY_CENSUS_SQL = """
WITH i AS (SELECT * FROM encounters WHERE encounter_type = 'inpatient'),
     d AS (SELECT CAST(unnest(generate_series(min(admit_ts)::DATE, greatest(max(admit_ts), max(discharge_ts))::DATE,
                                              INTERVAL 1 DAY)) AS DATE) AS day FROM i),
     h AS (SELECT i.department_id, d.day, i.encounter_id, i.patient_id, bool_and(i.discharge_ts IS NULL) AS still
           FROM i JOIN d ON i.admit_ts < d.day + INTERVAL 1 DAY
            AND (i.discharge_ts IS NULL OR i.discharge_ts >= d.day + INTERVAL 1 DAY)
           GROUP BY 1, 2, 3, 4)
SELECT p.department_id, n.department_name, d.day, count(h.encounter_id) AS in_house,
       count(h.encounter_id) FILTER (h.still) AS still_open
FROM (SELECT DISTINCT department_id FROM i) p CROSS JOIN d
LEFT JOIN h ON h.department_id IS NOT DISTINCT FROM p.department_id AND h.day = d.day
LEFT JOIN departments n ON n.department_id = p.department_id
GROUP BY 1, 2, 3
"""
