"""Table profiling: class counts, missing values, schema profile, summaries and binned counts.

Histograms and density grids replace plots: they are counts of equal-width bins, computed
with one min/max aggregate and one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StringType

from ledgerline.operators.statistics import exact_quantiles, long_values, moments


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value (NULL its own group) and their share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(col, "n", (F.col("n") / total).alias("share"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing), their share and a gap-free rank."""
    spark = df.sparkSession
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        exprs.append(F.count_if(missing).alias(f.name))
    row = df.agg(*exprs).first()
    rows = [(f.name, int(row[f.name])) for f in df.schema.fields]
    total = int(row["_rows"])
    out = spark.createDataFrame(rows, "column_name string, null_count bigint")
    w = Window.orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    return out.select("column_name", "null_count",
                      (F.col("null_count") / F.lit(total) if total else F.lit(None).cast("double")).alias("null_share"),
                      F.row_number().over(w).alias("null_rank"))


def kind_of(data_type) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    if isinstance(data_type, (StringType, BooleanType)):
        return "categorical"
    return "other"


def table_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: position, Spark SQL type, kind, non-NULL count, and the row count."""
    spark = df.sparkSession
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields]).first()
    rows = [(f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType), int(row[f.name]), int(row["_rows"]))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "column_name string, position int, data_type string, kind string, non_null bigint, n_rows bigint")


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000,
                     empty_count: int | None = 0) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column; exact or sketched quartiles.

    A column without values gets ``empty_count`` as its count (0, or NULL with ``None``).
    """
    spark = df.sparkSession
    m = moments(df, cols).select("column_name", "n", "mean", "std", "min", "max")
    if exact:
        q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
        quart = q.groupBy("column_name").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("value"))
        quart = quart.toDF("column_name", "q25", "q50", "q75")
    else:
        long = long_values(df, cols)
        quart = long.groupBy("column_name").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
            "column_name", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(m, "column_name", "left").join(quart, "column_name", "left")
            .select("column_name", F.coalesce(F.col("n"), F.lit(empty_count)).cast("bigint").alias("count"), "mean", "std",
                    "min", "q25", "q50", "q75", "max"))


def _bin_expr(v, lo, hi, bins: int):
    w = (hi - lo) / F.lit(float(bins))
    return F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((v - lo) / w), F.lit(bins - 1)).cast("int"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins per column, empty bins included.

    ``bin_low``/``bin_high`` are ``lo + k*w`` and ``lo + (k+1)*w``; the maximum falls in the last
    bin; a constant column has the single bin 0 with both bounds equal to its value.
    """
    long = long_values(df, cols)
    stats = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    counts = (long.join(F.broadcast(stats), "column_name")
              .groupBy("column_name", _bin_expr(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    spine = stats.select("column_name", "lo", "hi", F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0)))
                                                              .otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (spine.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * w).alias("bin_low"),
                    F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("bin_high"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def scatter_density(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts of rows on a ``bins`` by ``bins`` grid of two columns; only non-empty cells."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    b = pts.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"), F.max("y").alias("yhi")).first()
    if b["xlo"] is None:
        return df.sparkSession.createDataFrame(
            [], "x_bin int, y_bin int, x_low double, x_high double, y_low double, y_high double, n bigint")
    xlo, xhi, ylo, yhi = (F.lit(float(b[k])) for k in ("xlo", "xhi", "ylo", "yhi"))
    counts = pts.groupBy(_bin_expr(F.col("x"), xlo, xhi, bins).alias("x_bin"),
                         _bin_expr(F.col("y"), ylo, yhi, bins).alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))

    def bounds(k, lo, hi):
        w = (hi - lo) / F.lit(float(bins))
        return (F.when(hi == lo, lo).otherwise(lo + F.col(k) * w), F.when(hi == lo, hi).otherwise(lo + (F.col(k) + 1) * w))

    (xl, xh), (yl, yh) = bounds("x_bin", xlo, xhi), bounds("y_bin", ylo, yhi)
    return counts.select("x_bin", "y_bin", xl.alias("x_low"), xh.alias("x_high"), yl.alias("y_low"),
                         yh.alias("y_high"), F.col("n").cast("bigint").alias("n"))
