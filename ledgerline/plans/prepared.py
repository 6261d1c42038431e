"""Prepare any feature table for modelling, told only its id and label: columns are told apart by type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.estimators import select_kinds
from ledgerline.session import read_table, run_dir
from ledgerline.sources.files import read_parquet, write_parquet

# Tables with their id and label.
FEATURE_TABLES = {"tumor_cases": ("case_id", "target"), "progression_cases": ("record_id", "progression"), "part": ("p_partkey", None)}


def feature_values(df: DataFrame, id_col: str, label: str | None = None) -> DataFrame:
    """One row per row and feature: ``row_id``, ``column_name`` and the ``number`` or the ``category``; NaN becomes NULL."""
    numbers, categories = select_kinds(df, exclude=[id_col, label])
    parts = []
    for columns, kind, other in ((numbers, "number", "category"), (categories, "category", "number")):
        if columns:
            types = {"number": "double", "category": "string"}
            long = df.select(F.col(id_col).cast("long").alias("row_id"), *[F.col(c).cast(types[kind]).alias(c) for c in columns]) \
                .unpivot("row_id", columns, "column_name", kind)
            parts.append(long.select("row_id", "column_name", F.col(kind), F.lit(None).cast(types[other]).alias(other)))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.withColumn("number", F.when(~F.isnan("number"), F.col("number")))


def fit_preparation(values: DataFrame) -> DataFrame:
    """What each feature needs: ``mean`` and ``deviation`` of numbers, the most frequent category as ``fill``.

    Missing numbers count as the mean in the deviation. A feature without any value has no row.
    """
    rows = F.count("*").cast("double")
    # Rounding must not give a constant column a deviation.
    spread = F.when(F.min("number") == F.max("number"), 0.0).otherwise(F.stddev_pop("number") * F.sqrt(F.count("number") / rows))
    mean = F.when(F.min("number") == F.max("number"), F.min("number")).otherwise(F.avg("number"))
    numbers = values.groupBy("column_name").agg(mean.alias("mean"), spread.alias("deviation")).where("mean IS NOT NULL")
    counts = values.where("category IS NOT NULL").groupBy("column_name", "category").agg(F.count("*").alias("n"))
    fills = counts.groupBy("column_name").agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("fill"))
    return numbers.join(fills, "column_name", "full")


def apply_preparation(values: DataFrame, fitted: DataFrame) -> DataFrame:
    """Standardized numbers and, for categories, the indicators that are 1."""
    centred = F.coalesce("number", "mean") - F.col("mean")
    scaled = F.when(F.col("deviation") == 0, 0.0).otherwise(centred / F.col("deviation"))
    # One row per column is always small enough to broadcast.
    return values.join(F.broadcast(fitted), "column_name").select(
        "row_id", "column_name", F.coalesce("category", "fill").alias("category"),
        F.when(F.col("mean").isNull(), 1.0).otherwise(scaled).alias("value"))


def prep_any_table(spark: SparkSession, root: str) -> DataFrame:
    """Prepare all feature tables; each fitted preparation is kept beside the others for later rows."""
    out, prepared = run_dir(spark, "prep_any_table"), None
    for name, (id_col, label) in FEATURE_TABLES.items():
        values = feature_values(read_table(spark, root, name), id_col, label)
        write_parquet(fit_preparation(values), f"{out}/{name}")
        rows = apply_preparation(values, read_parquet(spark, f"{out}/{name}")).select(F.lit(name).alias("table_name"), "*")
        prepared = rows if prepared is None else prepared.unionAll(rows)
    return prepared
