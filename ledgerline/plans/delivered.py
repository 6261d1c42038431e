"""Loads of delivered files that say little about themselves: no shared key, no column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_dir
from ledgerline.sources.files import infer_column_types, read_csv_text, read_in_order, read_parquet, with_types, write_parquet


def attach_labels(spark: SparkSession, features: str, labels: str) -> DataFrame:
    """Give the n-th row of the files in ``features`` the n-th row of those in ``labels``.

    The two sides may be cut into files at different rows. Feature rows without a counterpart
    get NULL, surplus labels are dropped. ``position`` counts the feature rows from 1.
    """
    return read_in_order(spark, features).join(read_in_order(spark, labels), "position", "left")


def load_csv_tables(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Write the CSV files in ``<folder>/<name>`` as typed tables and describe their columns.

    One row per column: ``table_name``, ``column_name``, ``position`` from 1, ``data_type``, ``n_missing`` and
    the smallest and largest of the converted numbers.
    """
    out, rows = run_dir(spark, "csv_tables"), []
    for name in names:
        text = read_csv_text(spark, f"{folder}/{name}")
        types = infer_column_types(text)
        write_parquet(with_types(text, types), f"{out}/{name}")
        numbers = [c for c, kind, _ in types if kind in ("bigint", "double")]
        ends = [f(F.col(f"`{c}`").cast("double")).alias(f"{f.__name__}{i}") for i, c in enumerate(numbers) for f in (F.min, F.max)]
        found = read_parquet(spark, f"{out}/{name}").agg(F.count("*"), *ends).first()
        for position, (column, kind, missing) in enumerate(types, 1):
            least, most = (found[f"{f}{numbers.index(column)}"] if column in numbers else None for f in ("min", "max"))
            rows.append((name, column, position, kind, missing, least, most))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "n_missing bigint, min_value double, max_value double")
