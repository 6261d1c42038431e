"""Ordered-series operators: trailing windows, lags, period closes and period returns.

A plain ``Window.partitionBy(series)`` puts a whole series into one task, which fails when
one series holds a large share of the rows. ``series_window`` instead numbers the rows of
every series with a distributed prefix count, cuts each series into chunks of bounded
size, and copies the last ``halo`` rows of each chunk into the next one. Window frames that
look back at most ``halo`` rows then give exactly the answer of the unchunked window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per chunk of one series; a chunk is sorted by one task.
CHUNK_ROWS = 1 << 20


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns come from ``left``."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def series_index(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                 bucket: Column) -> DataFrame:
    """Add ``_idx``, the 0-based position of each row within its series in ``order``.

    ``bucket`` must not decrease along ``order`` (a day for time-ordered rows). Rows are
    counted per series and bucket, the counts are summed cumulatively per series, and each
    row adds its number within its bucket. The widest task holds one bucket of one series.
    """
    by = list(by)
    tagged = df.withColumn("_bucket", bucket)
    key = by + ["_bucket"]
    counts = tagged.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*key).orderBy(*order)
    indexed = null_safe_join(tagged, offsets, key)
    return (indexed.withColumn("_idx", F.col("_off") + F.row_number().over(within) - 1)
            .drop("_off", "_bucket"))


def series_window(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                  bucket: Column, halo: int,
                  columns: Callable[[WindowSpec], dict[str, Column]],
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Evaluate window expressions per series whose frames reach back at most ``halo`` rows.

    ``columns`` receives the window (ordered by position within the series) and returns the
    new columns by name. Results equal a window over the whole series.
    """
    by = list(by)
    indexed = series_index(df, by, order, bucket)
    chunk = F.floor(F.col("_idx") / F.lit(chunk_rows))
    in_tail = (F.col("_idx") % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    copies = F.when(F.lit(halo > 0) & in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (indexed.withColumn("_copy", F.explode(copies))
              .withColumn("_chunk", chunk + F.col("_copy")))
    w = Window.partitionBy(*by, "_chunk").orderBy("_idx")
    new_cols = columns(w)
    out = spread.select("*", *[expr.alias(name) for name, expr in new_cols.items()])
    return out.filter(F.col("_copy") == 0).drop("_copy", "_chunk", "_idx")


def moving_average(df: DataFrame, value: str, n: int = 10, by: Sequence[str] = (),
                   order: Sequence[Column | str] = (), bucket: Column | None = None,
                   name: str | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean of ``value`` over each row and the up to ``n - 1`` rows before it in its series."""
    bucket = bucket if bucket is not None else F.lit(0)
    name = name or f"{value}_ma{n}"
    return series_window(
        df, by, order, bucket, n - 1,
        lambda w: {name: F.avg(value).over(w.rowsBetween(-(n - 1), 0))}, chunk_rows)


def pct_change(current: Column, previous: Column) -> Column:
    """``(current / previous - 1) * 100``; NULL when either is NULL or ``previous`` is 0."""
    return (F.try_divide(current, previous) - F.lit(1.0)) * F.lit(100.0)


def daily_return(df: DataFrame, value: str, by: Sequence[str] = (),
                 order: Sequence[Column | str] = (), bucket: Column | None = None,
                 name: str = "daily_return", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Percentage change of ``value`` against the previous row of the same series."""
    bucket = bucket if bucket is not None else F.lit(0)
    return series_window(
        df, by, order, bucket, 1,
        lambda w: {name: pct_change(F.col(value), F.lag(value, 1).over(w))}, chunk_rows)


def period_last(df: DataFrame, ts: str, value: str, period_start: Column,
                by: Sequence[str] = (), tie: str | None = None) -> DataFrame:
    """Per series and period, the non-NULL ``value`` with the latest ``ts`` (ties: largest ``tie``).

    Returns ``by``, ``period`` (the period's first day) and ``close``. Periods whose values
    are all NULL get a NULL close. This is a plain aggregation, split map-side.
    """
    order_fields = [F.col(ts)] + ([F.col(tie)] if tie else [])
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct(*order_fields, F.col(value).alias("_v"))))
    return (df.withColumn("period", period_start)
            .groupBy(*by, "period").agg(latest["_v"].alias("close")))


def period_spine(closes: DataFrame, by: Sequence[str], step: str) -> DataFrame:
    """Every period from each series' first to its last, empty ones included.

    ``step`` is ``"month"`` or ``"year"``. The spine has one row per series and period, so it is
    bounded by the calendar, not by the data.
    """
    interval = F.expr(f"INTERVAL 1 {step.upper()}")
    bounds = closes.groupBy(*by).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    return bounds.select(*by, F.explode(F.sequence("_lo", "_hi", interval)).alias("period"))


def period_returns(df: DataFrame, ts: str, value: str, step: str, by: Sequence[str] = (),
                   tie: str | None = None, day: str | None = None) -> DataFrame:
    """Period-end close and period-over-period return per series, empty periods kept.

    Output: ``by``, ``period_end`` (last day of the month or 31 December), ``close`` and
    ``period_return``. A gap (NULL close) is not filled, so the next return is NULL too.
    ``day`` names a date column that places each row in its period (default: date of ``ts``).
    """
    by = list(by)
    day_col = F.col(day) if day else F.to_date(F.col(ts))
    start = F.trunc(day_col, "month") if step == "month" else F.trunc(day_col, "year")
    closes = period_last(df, ts, value, start, by, tie)
    spine = period_spine(closes, by, step)
    full = null_safe_join(spine, closes, by + ["period"], "left")
    w = Window.partitionBy(*by).orderBy("period")
    end = F.last_day("period") if step == "month" else F.make_date(F.year("period"), F.lit(12), F.lit(31))
    return full.select(*by, end.alias("period_end"), "close",
                       pct_change(F.col("close"), F.lag("close", 1).over(w)).alias("period_return"))




def latest_rows(df: DataFrame, order: str, n: int = 5, by: Sequence[str] = (),
                rank_name: str = "rank_from_end") -> DataFrame:
    """The ``n`` rows with the latest ``order`` per series, numbered 1 for the latest.

    Spark evaluates the ``rank <= n`` filter as a per-group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return (df.withColumn(rank_name, F.row_number().over(w))
            .filter(F.col(rank_name) <= n))


def weekday_mean(df: DataFrame, value: str, day: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean and count of non-NULL ``value`` per series and full weekday name of ``day``."""
    return (df.withColumn("day_name", F.date_format(F.col(day), "EEEE"))
            .groupBy(*by, "day_name")
            .agg(F.avg(value).alias("mean_return"), F.count(value).alias("n_returns")))


def extreme_values(df: DataFrame, value: str, ts: str, day: str, by: Sequence[str] = ()) -> DataFrame:
    """Largest and smallest non-NULL ``value`` per series with the day of its earliest ``ts``."""
    v, t = F.col(value), F.col(ts)
    best = F.min(F.when(v.isNotNull(), F.struct((-v).alias("k"), t.alias("t"), F.col(day).alias("d"), v.alias("v"))))
    worst = F.min(F.when(v.isNotNull(), F.struct(v.alias("k"), t.alias("t"), F.col(day).alias("d"), v.alias("v"))))
    return (df.groupBy(*by).agg(best.alias("_b"), worst.alias("_w"))
            .select(*by, F.col("_b.d").alias("best_date"), F.col("_b.v").alias("best_return"),
                    F.col("_w.d").alias("worst_date"), F.col("_w.v").alias("worst_return")))
