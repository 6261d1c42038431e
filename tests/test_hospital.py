"""Hospital model, KPI views, masking, key checks and vitals summaries."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from ledgerline.operators.clinical import MASK, length_of_stay
from ledgerline.plans import hospital, vitals
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (hospital.admissions_by_dept_view, hospital.ADMISSIONS_SQL),
    (hospital.avg_stay_by_dept_view, hospital.AVG_STAY_SQL),
    (hospital.outcome_by_dept_view, hospital.OUTCOME_SQL),
    (hospital.encounter_length_of_stay, hospital.LENGTH_OF_STAY_SQL),
    (hospital.masked_patients, hospital.MASKED_PATIENTS_SQL),
    (hospital.key_violations, hospital.KEY_VIOLATIONS_SQL),
    (vitals.vitals_daily_summary, vitals.DAILY_SUMMARY_SQL),
    (vitals.vitals_quality_flags, vitals.QUALITY_FLAGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duckdb_frame(small, sql))


def test_hour_boundaries(spark):
    df = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 11, 1)),
        (dt.datetime(2024, 1, 1, 10, 1), dt.datetime(2024, 1, 1, 10, 59)),
        (dt.datetime(2024, 1, 1, 12, 0), dt.datetime(2024, 1, 1, 9, 30)),
        (dt.datetime(2024, 1, 1, 12, 0), None),
    ], "admit_ts timestamp_ntz, discharge_ts timestamp_ntz")
    got = [(r.los_hours, r.is_open) for r in length_of_stay(df).collect()]
    assert got == [(1, False), (0, False), (-3, False), (None, True)]


def test_model_tables_and_rerun(spark, tiny):
    first = {r.table_name: r.rows_loaded for r in hospital.hospital_model_tables(spark, tiny).collect()}
    again = {r.table_name: r.rows_loaded for r in hospital.hospital_model_tables(spark, tiny).collect()}
    assert first == again and len(first) == 9 and first["staff"] == 0
    con = duckdb.connect()
    assert first["vitals_iot"] == con.execute(f"SELECT count(*) FROM '{tiny}/vitals_iot.parquet'").fetchone()[0]
    types = dict(spark.table("hospital_core.vitals_iot").dtypes)
    assert types["heart_rate"] == "decimal(38,0)" and types["measure_ts"] == "timestamp_ntz"
    assert spark.table("hospital_core.patients").filter("created_at IS NULL").count() == 0


def test_masking_never_leaks(spark, tiny):
    masked = hospital.masked_patients(spark, tiny)
    nurse = masked.filter("role = 'ROLE_NURSE'")
    for c in ("fiscal_code", "email", "phone", "address", "first_name", "last_name"):
        assert nurse.filter(f"{c} <> '{MASK}' OR {c} IS NULL").count() == 0
    doctor = masked.filter("role = 'ROLE_DOCTOR'").drop("role")
    assert doctor.exceptAll(spark.read.parquet(f"{tiny}/patients.parquet")).count() == 0


def test_role_extract_follows_grants(spark, tiny):
    rows = {(r.role, r.object_name): r for r in hospital.role_extract(spark, tiny).collect()}
    assert ("ROLE_ANALYST", "patients") not in rows and ("ROLE_ANALYST", "admissions_by_dept") in rows
    assert ("ROLE_DATA_ENGINEER", "admissions_by_dept") not in rows
    assert rows[("ROLE_NURSE", "patients")].masked and not rows[("ROLE_DOCTOR", "patients")].masked
    assert ("ROLE_ADMIN_STAFF", "departments") in rows and ("ROLE_ADMIN_STAFF", "vitals_iot") not in rows
    nurse = spark.table(rows[("ROLE_NURSE", "patients")].view_name)
    assert nurse.filter(f"email <> '{MASK}' OR email IS NULL OR fiscal_code <> '{MASK}'").count() == 0
    doctor = spark.table(rows[("ROLE_DOCTOR", "patients")].view_name)
    assert doctor.exceptAll(spark.table("hospital_core.patients")).count() == 0
    assert rows[("ROLE_NURSE", "patients")].n_rows == spark.read.parquet(f"{tiny}/patients.parquet").count()


def test_sketches_are_close(spark, small):
    con = duckdb.connect()
    exact = dict(con.execute(f"SELECT CAST(measure_ts AS DATE), count(DISTINCT patient_id) FROM "
                             f"'{small}/vitals_iot.parquet' GROUP BY 1").fetchall())
    for r in vitals.vitals_distinct_patients_approx(spark, small).collect():
        assert abs(r.approx_patients - exact[r.day]) <= 0.05 * exact[r.day]
    hr = con.execute(f"SELECT patient_id, list(CAST(heart_rate AS DOUBLE) ORDER BY heart_rate) FROM "
                     f"(SELECT DISTINCT * FROM '{small}/vitals_iot.parquet') WHERE heart_rate IS NOT NULL "
                     f"GROUP BY 1").fetchall()
    values = dict(hr)
    for r in vitals.vitals_percentiles_approx(spark, small).collect():
        vs = values.get(r.patient_id, [])
        assert r.n_heart_rate == len(vs)
        for p, got in ((0.5, r.hr_p50), (0.9, r.hr_p90)):
            if not vs:
                assert got is None
                continue
            tol = 0.01 * len(vs)
            positions = [i for i, v in enumerate(vs) if v == got]
            assert positions and min(abs(i - p * len(vs)) for i in positions) <= tol + 1


def test_kpi_query_leaves_the_mart_alone(spark, tiny, small):
    hospital.hospital_mart(spark, tiny)
    before = spark.table(f"{hospital.schema_name('analytics')}.{hospital.VIEWS['admissions_by_dept']}").collect()
    hospital.admissions_by_dept_view(spark, small).collect()
    after = spark.table(f"{hospital.schema_name('analytics')}.{hospital.VIEWS['admissions_by_dept']}").collect()
    assert sorted(before, key=str) == sorted(after, key=str)


def test_load_time_is_filled_in(spark, tmp_path):
    hospital.create_model_tables(spark, str(tmp_path), prefix="defaults", tables=["patients"])
    spark.sql("INSERT INTO defaults_core.patients (patient_id, sex) VALUES ('P1', 'F')")
    row = spark.table("defaults_core.patients").first()
    assert row.patient_id == "P1" and row.created_at is not None and row.city is None
