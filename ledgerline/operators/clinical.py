"""Hospital data operators: stay lengths, department KPIs, personal-data masking and role grants.

Masking here transforms data for extracts; it is not an access-control boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import hour_boundaries
from ledgerline.operators.relational import join_left_dimension

# Roles that read personal fields in clear.
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "ROLE_DATA_ENGINEER", "ROLE_DOCTOR")
# Every role of the model.
ROLES = ("ACCOUNTADMIN", "ROLE_DATA_ENGINEER", "ROLE_DOCTOR", "ROLE_NURSE", "ROLE_ADMIN_STAFF", "ROLE_ANALYST")
# Personal fields of the patients table that are masked for other roles.
MASKED_COLUMNS = ("fiscal_code", "email", "phone", "address", "first_name", "last_name")
MASK = "***MASKED***"

CORE_TABLES = ("patients", "departments", "staff", "encounters", "diagnoses", "procedures",
               "lab_results", "medications", "vitals_iot")
# Core tables each role may read, and whether it may read the KPI views.
GRANTS = {
    "ACCOUNTADMIN": (CORE_TABLES, True),
    "ROLE_DATA_ENGINEER": (CORE_TABLES, False),
    "ROLE_DOCTOR": (("patients", "encounters", "diagnoses", "procedures", "lab_results", "medications",
                     "vitals_iot"), True),
    "ROLE_NURSE": (("patients", "encounters", "lab_results", "medications", "vitals_iot"), True),
    "ROLE_ADMIN_STAFF": (("encounters", "departments"), True),
    "ROLE_ANALYST": ((), True),
}


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Add ``los_hours`` (hour boundaries crossed, NULL while open) and ``is_open``."""
    return encounters.withColumns({
        "los_hours": hour_boundaries("admit_ts", "discharge_ts"),
        "is_open": F.col("discharge_ts").isNull(),
    })


def admissions_by_dept(encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Encounters per department id (NULL and unknown ids included) with the department name."""
    return (join_left_dimension(encounters.select("department_id"), departments, "department_id")
            .groupBy("department_id", "department_name")
            .agg(F.count(F.lit(1)).alias("total_encounters")))


def avg_stay_by_dept(encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Mean hour-boundary stay per department over discharged encounters."""
    discharged = length_of_stay(encounters.filter(F.col("discharge_ts").isNotNull()))
    return (join_left_dimension(discharged.select("department_id", "los_hours"), departments, "department_id")
            .groupBy("department_id", "department_name")
            .agg(F.avg("los_hours").alias("avg_los_hours")))


def outcome_by_dept(encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Encounters per department and outcome, outcomes compared as exact text."""
    return (join_left_dimension(encounters.select("department_id", "outcome"), departments, "department_id")
            .groupBy("department_id", "department_name", "outcome")
            .agg(F.count(F.lit(1)).alias("total")))


def mask_columns(df: DataFrame, role, columns: Sequence[str] = MASKED_COLUMNS,
                 allowed: Sequence[str] = PRIVILEGED_ROLES) -> DataFrame:
    """Replace ``columns`` with the mask unless ``role`` (a name or a column) is allowed.

    The mask replaces NULL values too, so a masked column never reveals which values exist.
    """
    role_col = F.lit(role) if isinstance(role, str) else role
    clear = role_col.isin(*allowed)
    return df.withColumns({c: F.when(clear, F.col(c)).otherwise(F.lit(MASK)) for c in columns})


def masked_for_roles(patients: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """One copy of every patient row per role, masked as that role sees it."""
    with_role = patients.select(F.explode(F.array(*[F.lit(r) for r in roles])).alias("role"), *patients.columns)
    return mask_columns(with_role, F.col("role"))


def readable_objects(role: str) -> tuple[tuple[str, ...], bool]:
    """Core tables and KPI-view access of a role; an unknown role reads nothing."""
    return GRANTS.get(role, ((), False))
