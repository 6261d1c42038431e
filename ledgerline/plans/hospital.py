"""Hospital mart: typed core tables in the catalog, KPI views, masked extracts per role.

Four schemas hold the layers: ``<prefix>_raw`` (staging), ``<prefix>_core`` (the nine typed
tables), ``<prefix>_analytics`` (KPI views) and ``<prefix>_security``; per-role views live in
``<prefix>_role_<role>``, with personal fields masked at read time for roles without clear access. Each
load points the core tables at a fresh folder below the shared output folder, so a rerun
replaces the tables without touching files of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.clinical import (CORE_TABLES, MASK, MASKED_COLUMNS, PRIVILEGED_ROLES, ROLES,
                                           length_of_stay, masked_for_roles, readable_objects)
from ledgerline.operators.quality import key_violations as key_violations_of
from ledgerline.session import read_table, run_dir, shared_dir
from ledgerline.sources.files import write_parquet

PREFIX = "hospital"
LAYERS = ("raw", "core", "analytics", "security")

# Declared columns of the nine core tables (timestamps without zone, readings decimal(38,0)).
CORE_DDL = {
    "patients": "patient_id STRING, fiscal_code STRING, first_name STRING, last_name STRING, birth_date DATE, "
                "sex STRING, email STRING, phone STRING, address STRING, city STRING, gdpr_consent BOOLEAN, "
                "created_at TIMESTAMP_NTZ",
    "departments": "department_id STRING, department_name STRING",
    "staff": "staff_id STRING, full_name STRING, role_type STRING, department_id STRING, email STRING",
    "encounters": "encounter_id STRING, patient_id STRING, department_id STRING, admit_ts TIMESTAMP_NTZ, "
                  "discharge_ts TIMESTAMP_NTZ, encounter_type STRING, outcome STRING",
    "diagnoses": "diagnosis_id STRING, encounter_id STRING, icd10_code STRING, diagnosis_desc STRING, "
                 "diagnosis_ts TIMESTAMP_NTZ",
    "procedures": "procedure_id STRING, encounter_id STRING, procedure_code STRING, procedure_desc STRING, "
                  "procedure_ts TIMESTAMP_NTZ",
    "lab_results": "lab_id STRING, encounter_id STRING, test_name STRING, result_value STRING, unit STRING, "
                   "result_ts TIMESTAMP_NTZ",
    "medications": "med_id STRING, encounter_id STRING, drug_name STRING, dose STRING, start_ts TIMESTAMP_NTZ, "
                   "end_ts TIMESTAMP_NTZ",
    "vitals_iot": "vital_id BIGINT, patient_id STRING, measure_ts TIMESTAMP_NTZ, heart_rate DECIMAL(38,0), "
                  "spo2 DECIMAL(38,0), systolic_bp DECIMAL(38,0), diastolic_bp DECIMAL(38,0), "
                  "temperature_c DOUBLE, received_ts TIMESTAMP_NTZ",
}
# What a column gets when an insert leaves it out.
DEFAULTS = {"patients": {"created_at": "localtimestamp()"}}
KEYS = {"patients": "patient_id", "departments": "department_id", "encounters": "encounter_id",
        "vitals_iot": "vital_id"}
LOADED = ("patients", "departments", "encounters", "vitals_iot")
VIEWS = {"admissions_by_dept": "vw_admissions_by_dept", "avg_stay_by_dept": "vw_avg_los_hours_by_dept",
         "outcome_by_dept": "vw_outcome_by_dept"}


def schema_name(layer: str, prefix: str = PREFIX) -> str:
    return f"{prefix}_{layer}"


def create_model_tables(spark: SparkSession, location: str, prefix: str = PREFIX,
                        tables=CORE_TABLES) -> None:
    """Create the layer schemas and (re)create the typed core tables at ``location/<table>``.

    Dropping a table here drops only its catalog entry: the tables are external, and the new
    definitions point to the new folder.
    """
    warehouse = f"{shared_dir(spark)}/ledgerline-warehouse"
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema_name(layer, prefix)} "
                  f"LOCATION '{warehouse}/{schema_name(layer, prefix)}.db'")
    core = schema_name("core", prefix)
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {core}.{t}")
        spark.sql(f"CREATE TABLE {core}.{t} ({CORE_DDL[t]}) USING parquet LOCATION '{location}/{t}'")
        for column, value in DEFAULTS.get(t, {}).items():
            spark.sql(f"ALTER TABLE {core}.{t} ALTER COLUMN {column} SET DEFAULT {value}")


def _table_columns(t: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in _split_ddl(CORE_DDL[t])]


def _split_ddl(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + [cur]


def load_model_table(spark: SparkSession, df: DataFrame, table: str, prefix: str = PREFIX) -> None:
    """Replace a core table's rows with ``df``, cast to the declared types; keys are not enforced."""
    cols = []
    for name, typ in _table_columns(table):
        c = F.col(name).cast(typ)
        if table == "patients" and name == "created_at":
            c = F.coalesce(c, F.localtimestamp())
        cols.append(c.alias(name))
    df.select(*cols).write.insertInto(f"{schema_name('core', prefix)}.{table}", overwrite=True)


def register_source_tables(spark: SparkSession, root: str, tables, prefix: str = PREFIX) -> str:
    """Register input tables in ``<prefix>_source`` as external catalog tables over their files.

    Nothing is copied and nothing is ever written through these tables; dropping one drops
    only its catalog entry. Returns the schema name.
    """
    schema = schema_name("source", prefix)
    warehouse = f"{shared_dir(spark)}/ledgerline-warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{warehouse}/{schema}.db'")
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {schema}.{t}")
        spark.sql(f"CREATE TABLE {schema}.{t} ({CORE_DDL[t]}) USING parquet "
                  f"LOCATION '{root.rstrip('/')}/{t}.parquet'")
    return schema


def publish_kpi_views(spark: SparkSession, prefix: str = PREFIX, tables_schema: str | None = None) -> dict[str, str]:
    """Publish the three department KPI views over catalog tables (the core tables by default).

    Encounters are summed up per department id; names are joined to those few rows.
    """
    core, analytics = tables_schema or schema_name("core", prefix), schema_name("analytics", prefix)
    hour = "make_timestamp_ntz(year({0}), month({0}), day({0}), hour({0}), 0, 0)"
    stay = f"timestampdiff(HOUR, {hour.format('admit_ts')}, {hour.format('discharge_ts')})"
    summaries = {
        "admissions_by_dept": ("count(*) AS total_encounters", "true", ""),
        "avg_stay_by_dept": (f"avg({stay}) AS avg_los_hours", "discharge_ts IS NOT NULL", ""),
        "outcome_by_dept": ("count(*) AS total", "true", ", outcome"),
    }
    bodies = {}
    for kpi, (measure, kept, by) in summaries.items():
        bodies[kpi] = f"""
            WITH summed AS (SELECT department_id{by}, {measure} FROM {core}.encounters
                            WHERE {kept} GROUP BY department_id{by})
            SELECT department_id, department_name{by}, {measure.split(' AS ')[1]}
            FROM summed LEFT JOIN {core}.departments USING (department_id)"""
    names = {}
    for kpi, body in bodies.items():
        name = f"{analytics}.{VIEWS[kpi]}"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body}")
        names[kpi] = name
    return names


def load_model(spark: SparkSession, root: str, tables=LOADED, prefix: str = PREFIX) -> str:
    """Create all nine core tables in a fresh folder and load ``tables`` from ``root``."""
    location = run_dir(spark, "hospital_model") + "/core"
    create_model_tables(spark, location, prefix)
    for t in tables:
        load_model_table(spark, read_table(spark, root, t), t, prefix)
    return location


def hospital_model_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create and load the model, publish the KPI views, and count the rows of each core table."""
    load_model(spark, root)
    publish_kpi_views(spark)
    core = schema_name("core")
    rows = [(t, spark.table(f"{core}.{t}").count()) for t in CORE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def _kpi(spark: SparkSession, root: str, kpi: str) -> DataFrame:
    """Publish the KPI views over one folder's tables in schemas of their own, beside the mart's."""
    prefix = f"{PREFIX}_kpi"
    schema = schema_name("analytics", prefix)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} "
              f"LOCATION '{shared_dir(spark)}/ledgerline-warehouse/{schema}.db'")
    source = register_source_tables(spark, root, ("encounters", "departments"), prefix)
    return spark.table(publish_kpi_views(spark, prefix, source)[kpi])


def admissions_by_dept_view(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per department, as the published KPI view."""
    return _kpi(spark, root, "admissions_by_dept")


def avg_stay_by_dept_view(spark: SparkSession, root: str) -> DataFrame:
    """Mean stay in hour boundaries per department, as the published KPI view."""
    return _kpi(spark, root, "avg_stay_by_dept")


def outcome_by_dept_view(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per department and outcome, as the published KPI view."""
    return _kpi(spark, root, "outcome_by_dept")


def encounter_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    enc = read_table(spark, root, "encounters")
    return length_of_stay(enc).select("encounter_id", "patient_id", "department_id", "admit_ts",
                                      "discharge_ts", "los_hours", "is_open")


def masked_patients(spark: SparkSession, root: str) -> DataFrame:
    """Every patient row once per role, with personal fields masked for roles without clear access."""
    patients = read_table(spark, root, "patients")
    return masked_for_roles(patients).select("role", *patients.columns)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary-key values of the four loaded tables."""
    out = None
    for t, key in KEYS.items():
        one = key_violations_of(read_table(spark, root, t), key, t)
        out = one if out is None else out.unionByName(one)
    return out


def publish_role_views(spark: SparkSession, prefix: str = PREFIX, roles=ROLES) -> list[tuple]:
    """Publish, per role, views over the core tables and KPI views that role may read.

    Views live in ``<prefix>_role_<role>``; the patients view applies the mask for roles
    without clear access, so masking happens when the data is read and nothing is copied.
    Returns ``(role, object, kind, view name, masked, source)`` per published view.
    """
    core, analytics = schema_name("core", prefix), schema_name("analytics", prefix)
    warehouse = f"{shared_dir(spark)}/ledgerline-warehouse"
    published = []
    for role in roles:
        tables, views = readable_objects(role)
        schema = f"{prefix}_role_{role.lower()}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{warehouse}/{schema}.db'")
        for t in tables:
            masked = t == "patients" and role not in PRIVILEGED_ROLES
            source = f"{core}.{t}"
            if masked:
                cols = ", ".join(f"'{MASK}' AS {name}" if name in MASKED_COLUMNS else name
                                 for name, _ in _table_columns(t))
                body = f"SELECT {cols} FROM {source}"
            else:
                body = f"SELECT * FROM {source}"
            spark.sql(f"CREATE OR REPLACE VIEW {schema}.{t} AS {body}")
            published.append((role, t, "table", f"{schema}.{t}", masked, source))
        if views:
            for kpi, view in VIEWS.items():
                source = f"{analytics}.{view}"
                spark.sql(f"CREATE OR REPLACE VIEW {schema}.{kpi} AS SELECT * FROM {source}")
                published.append((role, kpi, "view", f"{schema}.{kpi}", False, source))
    return published


def _role_summary(spark: SparkSession, published: list[tuple]) -> DataFrame:
    """Row counts of the published role views; each underlying object is counted once."""
    counts = {src: spark.table(src).count() for src in sorted({p[5] for p in published})}
    rows = [(role, obj, kind, counts[src], masked, name) for role, obj, kind, name, masked, src in published]
    return spark.createDataFrame(
        rows, "role string, object_name string, object_kind string, n_rows bigint, masked boolean, view_name string")


def role_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per-role views of the loaded tables and KPI views, masked and limited to each role's grants."""
    load_model(spark, root)
    publish_kpi_views(spark)
    return _role_summary(spark, publish_role_views(spark))


def materialize_role_extracts(spark: SparkSession, published: list[tuple], out: str) -> None:
    """Write the published role views as Parquet folders ``<out>/<role>/<object>``, for hand-off."""
    for role, obj, _, name, _, _ in published:
        write_parquet(spark.table(name), f"{out}/{role.lower()}/{obj}")


def hospital_mart(spark: SparkSession, root: str) -> DataFrame:
    """Whole mart: model tables loaded, KPI views published, per-role views published.

    Returns the row counts of the core tables and of every role's views in one table.
    """
    load_model(spark, root)
    publish_kpi_views(spark)
    core = schema_name("core")
    tables = [(t, spark.table(f"{core}.{t}").count()) for t in CORE_TABLES]
    base = spark.createDataFrame([("ACCOUNTADMIN", t, "core_table", n) for t, n in tables],
                                 "role string, object_name string, object_kind string, n_rows bigint")
    roles = _role_summary(spark, publish_role_views(spark)).select("role", "object_name", "object_kind", "n_rows")
    return base.unionByName(roles)


# Expected results stated in DuckDB SQL.
ADMISSIONS_SQL = """
SELECT e.department_id, d.department_name, count(*) AS total_encounters
FROM encounters e LEFT JOIN departments d ON d.department_id = e.department_id GROUP BY 1, 2
"""
AVG_STAY_SQL = """
SELECT e.department_id, d.department_name,
       avg(date_diff('hour', date_trunc('hour', e.admit_ts), date_trunc('hour', e.discharge_ts)))::DOUBLE
         AS avg_los_hours
FROM encounters e LEFT JOIN departments d ON d.department_id = e.department_id
WHERE e.discharge_ts IS NOT NULL GROUP BY 1, 2
"""
OUTCOME_SQL = """
SELECT e.department_id, d.department_name, e.outcome, count(*) AS total
FROM encounters e LEFT JOIN departments d ON d.department_id = e.department_id GROUP BY 1, 2, 3
"""
LENGTH_OF_STAY_SQL = """
SELECT encounter_id, patient_id, department_id, admit_ts, discharge_ts,
       date_diff('hour', date_trunc('hour', admit_ts), date_trunc('hour', discharge_ts)) AS los_hours,
       discharge_ts IS NULL AS is_open
FROM encounters
"""
MASKED_PATIENTS_SQL = """
SELECT r.role, p.patient_id,
  CASE WHEN r.clear THEN p.fiscal_code ELSE '***MASKED***' END AS fiscal_code,
  CASE WHEN r.clear THEN p.first_name ELSE '***MASKED***' END AS first_name,
  CASE WHEN r.clear THEN p.last_name ELSE '***MASKED***' END AS last_name,
  p.birth_date, p.sex,
  CASE WHEN r.clear THEN p.email ELSE '***MASKED***' END AS email,
  CASE WHEN r.clear THEN p.phone ELSE '***MASKED***' END AS phone,
  CASE WHEN r.clear THEN p.address ELSE '***MASKED***' END AS address,
  p.city, p.gdpr_consent, p.created_at
FROM patients p, (VALUES ('ACCOUNTADMIN', true), ('ROLE_DATA_ENGINEER', true), ('ROLE_DOCTOR', true),
                         ('ROLE_NURSE', false), ('ROLE_ADMIN_STAFF', false), ('ROLE_ANALYST', false)) r(role, clear)
"""
KEY_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS key_value, count(*) AS n_rows,
         count(DISTINCT p) AS n_distinct_rows FROM patients p GROUP BY patient_id
  UNION ALL
  SELECT 'departments', CAST(department_id AS VARCHAR), count(*), count(DISTINCT d) FROM departments d
  GROUP BY department_id
  UNION ALL
  SELECT 'encounters', CAST(encounter_id AS VARCHAR), count(*), count(DISTINCT e) FROM encounters e
  GROUP BY encounter_id
  UNION ALL
  SELECT 'vitals_iot', CAST(vital_id AS VARCHAR), count(*), count(DISTINCT v) FROM vitals_iot v
  GROUP BY vital_id)
SELECT * FROM v WHERE key_value IS NULL OR n_rows > 1
"""
