"""Relational building blocks: renames, filters, joins, sorts and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from ledgerline.functions.columns import number_from_text

def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the listed columns, renamed ``old -> new``, in mapping order."""
    return df.select(*[F.col(f"`{a}`").alias(b) for a, b in mapping.items()])


def rename_if_present(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename drifting column names to canonical ones; names that are absent are ignored."""
    present = {a: b for a, b in aliases.items() if a in df.columns and a != b}
    return df.withColumnsRenamed(present) if present else df


def drop_sentinel(df: DataFrame, col: str, value: float = -1) -> DataFrame:
    """Drop rows holding the sentinel; NULL rows are dropped too."""
    return df.filter(F.col(col) != F.lit(value))


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with any of ``cols`` NULL."""
    return df.dropna(subset=list(cols))


def filter_numeric_text(df: DataFrame, col: str, above: float = 7) -> DataFrame:
    """Keep rows whose text parses as a decimal number strictly above ``above``; the column stays text."""
    return df.filter(F.coalesce(number_from_text(col) > F.lit(above), F.lit(False)))


def filter_by_label(df: DataFrame, label: str, value=1) -> DataFrame:
    """Keep one class of the label."""
    return df.filter(F.col(label) == F.lit(value))


def columns_by_kind(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric or categorical columns; booleans count as categorical."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        numeric = isinstance(f.dataType, NumericType)
        categorical = isinstance(f.dataType, (StringType, BooleanType))
        if (kind == "numeric" and numeric) or (kind == "categorical" and categorical):
            out.append(f.name)
    return out


def join_left_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join of a fact table to a dimension; the planner broadcasts a small one by its size."""
    return fact.join(dim, key, "left")


def first_rows(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``; Spark takes a top-n per partition, then merges."""
    return df.orderBy(*order).limit(n)
