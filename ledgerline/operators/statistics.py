"""Column statistics computed as distributed aggregates.

``exact_quantiles`` gives interpolated quantiles without holding a column in one task: a
quantile sketch brackets each needed order statistic, one pass counts the values below
each bracket and keeps only the values inside it, and a window over those few values picks
the exact one. Everything else is one ``agg`` over all columns at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Accuracy of the sketch that brackets order statistics (rank error about n / 10000).
BRACKET_ACCURACY = 10000
# Most values whose distinct ones are put in order together; a larger bracket is narrowed first.
MAX_BRACKET_VALUES = 2_000_000
# Even probabilities at which an oversized bracket is re-sketched.
REFINE_GRID = [i / 1000 for i in range(1001)]


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value",
                keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` (cast to double) into ``(keep..., name, value)`` rows, NULLs dropped."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    long = cast.unpivot(list(keep), list(cols), name, value)
    return long.filter(F.col(value).isNotNull())


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input has fewer partitions than cores.

    Large inputs already have many scan partitions and pass through unchanged; a small
    single-file input would otherwise put CPU-heavy work into one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Quantiles with linear interpolation: the p-quantile sits at position ``p * (n - 1)``.

    One aggregate gives each column's count and a sketch at ``p`` and ``p +- 3/accuracy``;
    those sketch values bracket the order statistics around ``p * (n - 1)``. One grouped
    count checks each bracket, and only distinct values inside a bracket are put in order, so
    a value that fills much of a column is never gathered.
    Returns ``(column_name, prob, value)``; a column without values gives no rows.
    """
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column_name string, prob double, value double")
    long = spread(long_values(df, cols))
    delta = 3.0 / accuracy
    probe_ps = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-delta, 0.0, delta)})
    stats = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"),
                                            F.percentile_approx("value", probe_ps, accuracy).alias("q")).collect()
    brackets, seen = [], set()
    for r in stats:
        c, n, sketch = r["column_name"], int(r["n"]), dict(zip(probe_ps, r["q"]))
        for p in probs:
            pos = p * (n - 1)
            lo_v = float(sketch[min(1.0, max(0.0, p - delta))])
            hi_v = float(sketch[min(1.0, max(0.0, p + delta))])
            for rank in (math.floor(pos), math.ceil(pos)):
                if (c, rank) not in seen:
                    seen.add((c, rank))
                    brackets.append((c, rank, lo_v, hi_v))
    picked = _resolve(spark, long, brackets, {r['column_name']: int(r['n']) for r in stats}) if brackets else {}
    rows = []
    for r in stats:
        c, n = r["column_name"], int(r["n"])
        for p in probs:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = picked[(c, lo)], picked[(c, hi)]
            rows.append((c, float(p), a + (pos - lo) * (b - a)))
    return spark.createDataFrame(rows, "column_name string, prob double, value double")


def _rank_counts(long: DataFrame, bounds: dict[str, list[float]]) -> dict[str, tuple[list[int], list[int]]]:
    """For each column's sorted bounds, how many values lie strictly below and at-or-below each.

    Every value is keyed by how many bounds lie below it and whether it equals the next one;
    counting those keys is a tiny aggregate, with no copy of a row per bound.
    """
    spark = long.sparkSession
    table = spark.createDataFrame([(c, b) for c, b in bounds.items()], "column_name string, bounds array<double>")
    v = F.col("value")
    keyed = long.join(F.broadcast(table), "column_name").select(
        "column_name", F.size(F.filter("bounds", lambda b: b < v)).alias("i"),
        F.exists("bounds", lambda b: b == v).alias("eq"))
    hist = keyed.groupBy("column_name", "i", "eq").agg(F.count(F.lit(1)).alias("n")).collect()
    out = {}
    for c, bs in bounds.items():
        m = len(bs)
        at = [0] * (m + 1)
        eq = [0] * (m + 1)
        for h in hist:
            if h["column_name"] == c:
                at[h["i"]] += h["n"]
                if h["eq"]:
                    eq[h["i"]] += h["n"]
        lt, le, run = [], [], 0
        for j in range(m):
            lt.append(run + at[j] - eq[j])
            run += at[j]
            le.append(run)
        out[c] = (lt, le)
    return out


def _resolve(spark, long: DataFrame, brackets, counts, max_values: int | None = None) -> dict[tuple[str, int], float]:
    """Exact values at the bracketed ranks.

    A rank that falls on a repeated bracket end is that end. Otherwise the distinct values
    strictly inside the bracket are counted and their counts added up; a bracket with too many
    values for that is first narrowed, as often as it takes.
    """
    max_values = MAX_BRACKET_VALUES if max_values is None else max_values
    waiting, found, ready = {(c, r): (lo, hi) for c, r, lo, hi in brackets}, {}, []
    while waiting:
        bounds: dict[str, set[float]] = {}
        for (c, _), ends in waiting.items():
            bounds.setdefault(c, set()).update(ends)
        ordered = {c: sorted(b) for c, b in bounds.items()}
        below = _rank_counts(long, ordered)
        large = {}
        for (c, r), (lo, hi) in waiting.items():
            lt, le = below[c]
            i, j = ordered[c].index(lo), ordered[c].index(hi)
            if lt[i] <= r < le[i]:
                found[(c, r)] = lo
            elif lt[j] <= r < le[j]:
                found[(c, r)] = hi
            elif le[i] <= r < lt[j]:
                inside = (c, r, lo, hi, le[i], lt[j] - le[i])
                if inside[5] > max_values:
                    large[(c, r)] = inside
                else:
                    ready.append(inside[:5])
            else:
                # The sketch missed the rank: look outside the bracket, on the side where it lies.
                large[(c, r)] = (c, r, -math.inf, lo, 0, lt[i]) if r < lt[i] else \
                    (c, r, hi, math.inf, le[j], counts[c] - le[j])
        waiting = {}
        for key, ends in _narrow(spark, long, list(large.values())).items():
            if ends == large[key][2:4]:
                ready.append(large[key][:5])
            else:
                waiting[key] = ends
    if ready:
        chosen = spark.createDataFrame(ready, "column_name string, rank long, lo double, hi double, below long")
        inside = (long.join(F.broadcast(chosen), "column_name")
                  .filter((F.col("value") > F.col("lo")) & (F.col("value") < F.col("hi"))))
        counted = inside.groupBy("column_name", "rank", "below", "value").agg(F.count(F.lit(1)).alias("n"))
        upto = Window.partitionBy("column_name", "rank").orderBy("value")
        hits = (counted.withColumn("_past", F.col("below") + F.sum("n").over(upto))
                .filter((F.col("_past") > F.col("rank")) & (F.col("_past") - F.col("n") <= F.col("rank")))
                .select("column_name", "rank", "value").collect())
        found.update({(h["column_name"], h["rank"]): float(h["value"]) for h in hits})
    return found


def _narrow(spark, long: DataFrame, large: list[tuple]) -> dict[tuple[str, int], tuple[float, float]]:
    """Closer ends around each rank, from a sketch of the values strictly inside its bracket."""
    if not large:
        return {}
    table = spark.createDataFrame([(c, r, lo, hi) for c, r, lo, hi, _, _ in large],
                                  "column_name string, rank long, lo double, hi double")
    inside = (long.join(F.broadcast(table), "column_name")
              .filter((F.col("value") > F.col("lo")) & (F.col("value") < F.col("hi"))))
    sketches = {(r["column_name"], r["rank"]): r["q"] for r in inside.groupBy("column_name", "rank").agg(
        F.percentile_approx("value", REFINE_GRID, BRACKET_ACCURACY).alias("q")).collect()}
    step = REFINE_GRID[1] + 3.0 / BRACKET_ACCURACY
    out = {}
    for c, r, _, _, below, size in large:
        share = (r - below) / max(1, size)
        grid = dict(zip(REFINE_GRID, sketches[(c, r)]))
        out[(c, r)] = (float(grid[max(p for p in REFINE_GRID if p <= max(0.0, share - step))]),
                       float(grid[min(p for p in REFINE_GRID if p >= min(1.0, share + step))]))
    return out


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column over non-NULL values: n, mean, population and sample deviation, min, max, skewness.

    ``skewness`` is bias-adjusted (``g1 * sqrt(n(n-1)) / (n-2)``): NULL below three values and 0
    for a constant column.
    """
    long = long_values(df, cols)
    n = F.count(F.lit(1))
    # Rounding can give a constant column a mean beside its value and a tiny deviation.
    constant = F.min("value") == F.max("value")
    exact = lambda spread: F.when(constant, F.lit(0.0)).otherwise(spread)
    agg = long.groupBy("column_name").agg(
        n.alias("n"), F.when(constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
        exact(F.stddev_pop("value")).alias("std_pop"), exact(F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        exact(F.var_pop("value")).alias("_var"), F.skewness("value").alias("_g1"))
    nn = F.col("n").cast("double")
    adjusted = F.when(F.col("n") < 3, F.lit(None).cast("double")).when(
        F.col("_var") == 0, F.lit(0.0)).otherwise(F.col("_g1") * F.sqrt(nn * (nn - 1)) / (nn - 2))
    std = F.when(F.col("n") >= 2, F.col("std"))
    return agg.select("column_name", "n", "mean", "std_pop", std.alias("std"), "min", "max",
                      adjusted.alias("skewness"))


def pair_sums(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """``n``, sum of x, sum of x squared and sum of x times y over the rows where both columns x and y have a value.

    An array of shape (4, columns, columns). Values are taken from their column's mean, which keeps
    sums exact enough to subtract. Every task adds up its rows in one such array with matrix
    products, and the arrays are added cell by cell: no row is multiplied.
    """
    d = len(cols)
    numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    # A constant column must become zero exactly.
    centre = numbers.agg(*[F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)).alias(c) for c in numbers.columns]).first()
    shift = np.array([v or 0.0 for v in centre], dtype=float)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, d, d))
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float)
            known = np.column_stack([column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns])
            x, known = np.where(known, values - shift, 0.0), known.astype(float)
            sums += np.stack([known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x])
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])

    cells = numbers.mapInArrow(add, "sums array<double>").select(F.posexplode("sums").alias("cell", "part")) \
        .groupBy("cell").agg(F.sum("part").alias("total")).collect()
    out = np.zeros(4 * d * d)
    for r in cells:
        out[r["cell"]] = r["total"]
    return out.reshape(4, d, d)


def pair_covariances(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows per pair, sum of products of deviations, and sum of squared deviations of the pair's first column."""
    n, x, xx, xy = sums
    rows = np.maximum(n, 1.0)
    squares = xx - x * x / rows
    # What rounding leaves of a column that is constant where the other has values.
    squares[squares <= 1e-13 * xx] = 0.0
    return n, xy - x * x.T / rows, squares


def correlation_pairs(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(col_a, col_b, corr, n_pairs)`` for the given pairs; each pair drops only its own NULL rows."""
    place = {c: i for i, c in enumerate(cols)}
    n, products, squares = pair_covariances(pair_sums(df, cols))
    out = []
    for a, b in pairs:
        i, j = place[a], place[b]
        spread_of_both = math.sqrt(squares[i, j] * squares[j, i])
        r = None if not spread_of_both else 1.0 if a == b else float(np.clip(products[i, j] / spread_of_both, -1.0, 1.0))
        out.append((a, b, r, int(n[i, j])))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, corr double, n_pairs bigint")


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> list[list[float]]:
    """Sample covariance (divisor n - 1) of every pair of columns; 0 with fewer than two rows."""
    n, products, _ = pair_covariances(pair_sums(df, cols))
    return np.where(n > 1, products / np.maximum(n - 1, 1), 0.0).tolist()
