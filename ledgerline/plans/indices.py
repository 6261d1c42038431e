"""Stock index report: daily, monthly and yearly returns, weekday means, extremes and volume.

Quotes carry their own zone offset; every figure is computed on the UTC instant, so a Monday
midnight quote at +01:00 is a Sunday. Unparseable instants are kept only by the volume mean,
and NaN prices or volumes count as missing. Every index is its own series (``index_code``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import format_metric, nan_to_null, timestamp_utc, utc_date
from ledgerline.operators.series import daily_return, extreme_values, latest_rows, period_returns, weekday_mean
from ledgerline.session import read_table, run_dir
from ledgerline.sources.files import write_parquet

BY = ["index_code"]


def typed_quotes(raw: DataFrame) -> DataFrame:
    """``quote_id, index_code, ts`` (UTC instant or NULL), ``date`` (UTC day), ``close``, ``volume``."""
    ts = timestamp_utc("quoted_at")
    return raw.select("quote_id", "index_code", ts.alias("ts"), utc_date(ts).alias("date"),
                      nan_to_null("close").alias("close"), nan_to_null("volume").alias("volume"))


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Return of each quote against the index's previous quote in (ts, quote_id) order."""
    timed = quotes.filter(F.col("ts").isNotNull())
    return (daily_return(timed, "close", by=BY, order=["ts", "quote_id"], bucket=F.col("date"))
            .select("quote_id", "index_code", "ts", "date", "close", "daily_return"))


def monthly_returns(quotes: DataFrame) -> DataFrame:
    """Month-end close and month-over-month return, every month from first to last kept."""
    timed = quotes.filter(F.col("ts").isNotNull())
    return period_returns(timed, "ts", "close", "month", BY, tie="quote_id", day="date")


def yearly_returns(quotes: DataFrame) -> DataFrame:
    """Year-end close and year-over-year return."""
    timed = quotes.filter(F.col("ts").isNotNull())
    return period_returns(timed, "ts", "close", "year", BY, tie="quote_id", day="date")


def weekday_mean_return(daily: DataFrame) -> DataFrame:
    return weekday_mean(daily, "daily_return", "date", BY).select(
        "index_code", "day_name", "mean_return", "n_returns")


def extreme_days(daily: DataFrame) -> DataFrame:
    return extreme_values(daily, "daily_return", "ts", "date", BY)


def mean_volume(quotes: DataFrame) -> DataFrame:
    """Mean volume over every quote of the index, whatever its instant."""
    return quotes.groupBy("index_code").agg(
        F.avg("volume").alias("mean_volume"), F.count(F.lit(1)).alias("n_rows"),
        F.count("volume").alias("n_volume"))


def monthly_volatility(daily: DataFrame) -> DataFrame:
    """Sample deviation of the daily returns of each UTC month, in percentage points; NULL for a single return."""
    returned = daily.filter(F.col("daily_return").isNotNull())
    return returned.groupBy("index_code", F.last_day("date").alias("period_end")).agg(
        F.count("daily_return").alias("returns"), F.stddev_samp("daily_return").alias("volatility"))


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Deepest fall of each index from its highest close so far, with peak, trough and recovery.

    An index that never falls has 0 and no dates; a fall not made good yet has no recovery. The
    highest close so far comes from the highs of earlier days and the rows of the same day, so a
    long series is not ordered as a whole.
    """
    rows = quotes.filter(F.col("ts").isNotNull() & (F.col("close") > 0)).withColumn("at", F.struct("ts", "quote_id"))
    earlier = Window.partitionBy(*BY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*BY, "date").agg(F.max("close").alias("day_high")).select(
        *BY, "date", F.max("day_high").over(earlier).alias("before"))
    so_far = Window.partitionBy(*BY, "date").orderBy("ts", "quote_id").rowsBetween(Window.unboundedPreceding, 0)
    falls = rows.join(days, [*BY, "date"]).withColumn("high", F.greatest("before", F.max("close").over(so_far)))
    trough = falls.groupBy(*BY).agg(F.min(F.struct(
        ((F.col("close") / F.col("high") - 1) * 100).alias("drawdown"), "at", "date", "close", "high")).alias("trough"))
    peak = (F.col("at") < F.col("trough.at")) & (F.col("close") == F.col("trough.high"))
    recovered = (F.col("at") > F.col("trough.at")) & (F.col("close") >= F.col("trough.high"))
    found = rows.join(trough, BY).groupBy(*BY).agg(
        F.first("trough").alias("trough"), F.max(F.when(peak, F.struct("at", "date"))).alias("peak"),
        F.min(F.when(recovered, F.struct("at", "date"))).alias("recovery"))
    fell = lambda column: F.when(F.col("trough.drawdown") < 0, F.col(column))
    return found.select(
        *BY, F.col("trough.drawdown").alias("max_drawdown"), fell("peak.date").alias("peak_date"),
        fell("trough.high").alias("peak_close"), fell("trough.date").alias("trough_date"),
        fell("trough.close").alias("trough_close"), fell("recovery.date").alias("recovery_date"))


def latest_months(monthly: DataFrame, n: int = 5) -> DataFrame:
    return (latest_rows(monthly, "period_end", n, BY)
            .select("index_code", "period_end", "close", "period_return", "rank_from_end"))


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return typed_quotes(read_table(spark, root, "index_quotes"))


def index_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(_quotes(spark, root))


def index_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return monthly_returns(_quotes(spark, root))


def index_yearly_returns(spark: SparkSession, root: str) -> DataFrame:
    return yearly_returns(_quotes(spark, root))


def index_weekday_mean_return(spark: SparkSession, root: str) -> DataFrame:
    return weekday_mean_return(daily_returns(_quotes(spark, root)))


def index_extreme_days(spark: SparkSession, root: str) -> DataFrame:
    return extreme_days(daily_returns(_quotes(spark, root)))


def index_mean_volume(spark: SparkSession, root: str) -> DataFrame:
    return mean_volume(_quotes(spark, root))


def index_latest_months(spark: SparkSession, root: str) -> DataFrame:
    return latest_months(monthly_returns(_quotes(spark, root)))


def index_monthly_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How widely each index's daily returns spread within each month."""
    return monthly_volatility(daily_returns(_quotes(spark, root)))


def index_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Deepest fall of each index from an earlier high."""
    return max_drawdown(_quotes(spark, root))


def index_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every section of the report and return one summary row per index.

    Sections go to ``daily``, ``monthly``, ``yearly``, ``weekday``, ``extremes``, ``volume`` and
    ``latest_months`` below a fresh run folder. The summary joins the per-index sections
    (one row per index each) and adds display text: returns to two decimals, volume to none.
    """
    out = run_dir(spark, "index_report")
    quotes = _quotes(spark, root)

    def section(name: str, df: DataFrame) -> DataFrame:
        write_parquet(df, f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    daily = section("daily", daily_returns(quotes))
    monthly = section("monthly", monthly_returns(quotes))
    section("yearly", yearly_returns(quotes))
    section("weekday", weekday_mean_return(daily))
    read = {"extremes": section("extremes", extreme_days(daily)), "volume": section("volume", mean_volume(quotes)),
            "latest_months": section("latest_months", latest_months(monthly))}
    last_month = read["latest_months"].filter(F.col("rank_from_end") == 1).select(
        "index_code", F.col("period_end").alias("last_period_end"),
        F.col("close").alias("last_month_close"), F.col("period_return").alias("last_month_return"))
    summary = (read["volume"].join(read["extremes"], "index_code", "left")
               .join(last_month, "index_code", "left"))
    return summary.select(
        "index_code", "n_rows", "mean_volume", "best_date", "best_return", "worst_date", "worst_return",
        "last_period_end", "last_month_close", "last_month_return",
        format_metric("best_return", 2).alias("best_return_text"),
        format_metric("worst_return", 2).alias("worst_return_text"),
        format_metric("mean_volume", 0).alias("mean_volume_text"),
        F.lit(out).alias("report_dir"))


# Expected results stated in DuckDB SQL.
_TYPED = r"""
SELECT quote_id, index_code,
  timezone('UTC', CASE
    WHEN regexp_full_match(quoted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
      THEN try_strptime(quoted_at, '%Y-%m-%d %H:%M:%S%z')
    WHEN regexp_full_match(quoted_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      THEN try_strptime(replace(quoted_at, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
    WHEN regexp_full_match(quoted_at, '\d{4}-\d{2}-\d{2}')
      THEN try_strptime(quoted_at || ' 00:00:00+00:00', '%Y-%m-%d %H:%M:%S%z')
  END) AS ts,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM index_quotes
"""

DAILY_RETURNS_SQL = f"""
WITH q AS ({_TYPED})
SELECT quote_id, index_code, ts, CAST(ts AS DATE) AS date, close,
  (close / nullif(lag(close) OVER (PARTITION BY index_code ORDER BY ts, quote_id), 0) - 1) * 100
    AS daily_return
FROM q WHERE ts IS NOT NULL
"""


def _period_sql(step: str) -> str:
    end = "last_day(m.period)" if step == "month" else "make_date(year(m.period), 12, 31)"
    return f"""
WITH q AS ({_TYPED}),
t AS (SELECT *, CAST(date_trunc('{step}', ts) AS DATE) AS period FROM q WHERE ts IS NOT NULL),
closes AS (
  SELECT index_code, period, close FROM (
    SELECT index_code, period, close,
           row_number() OVER (PARTITION BY index_code, period ORDER BY ts DESC, quote_id DESC) AS rn
    FROM t WHERE close IS NOT NULL) s WHERE rn = 1),
months AS (
  SELECT index_code, CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 {step.upper()})) AS DATE)
         AS period
  FROM t GROUP BY index_code)
SELECT m.index_code, {end} AS period_end, c.close,
  (c.close / nullif(lag(c.close) OVER (PARTITION BY m.index_code ORDER BY m.period), 0) - 1) * 100
    AS period_return
FROM months m LEFT JOIN closes c ON c.index_code = m.index_code AND c.period = m.period
"""


MONTHLY_RETURNS_SQL = _period_sql("month")
YEARLY_RETURNS_SQL = _period_sql("year")

WEEKDAY_MEAN_RETURN_SQL = f"""
SELECT index_code, dayname(date) AS day_name, avg(daily_return) AS mean_return,
       count(daily_return) AS n_returns
FROM ({DAILY_RETURNS_SQL}) d GROUP BY 1, 2
"""

EXTREME_DAYS_SQL = f"""
WITH d AS ({DAILY_RETURNS_SQL}),
b AS (SELECT index_code, date, daily_return FROM (
        SELECT *, row_number() OVER (PARTITION BY index_code ORDER BY daily_return DESC, ts) AS rn
        FROM d WHERE daily_return IS NOT NULL) s WHERE rn = 1),
w AS (SELECT index_code, date, daily_return FROM (
        SELECT *, row_number() OVER (PARTITION BY index_code ORDER BY daily_return ASC, ts) AS rn
        FROM d WHERE daily_return IS NOT NULL) s WHERE rn = 1)
SELECT i.index_code, b.date AS best_date, b.daily_return AS best_return,
       w.date AS worst_date, w.daily_return AS worst_return
FROM (SELECT DISTINCT index_code FROM d) i
LEFT JOIN b ON b.index_code = i.index_code LEFT JOIN w ON w.index_code = i.index_code
"""

MEAN_VOLUME_SQL = f"""
SELECT index_code, avg(volume) AS mean_volume, count(*) AS n_rows, count(volume) AS n_volume
FROM ({_TYPED}) q GROUP BY 1
"""

LATEST_MONTHS_SQL = f"""
SELECT index_code, period_end, close, period_return, rank_from_end FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY index_code ORDER BY period_end DESC) AS INTEGER)
         AS rank_from_end
  FROM ({MONTHLY_RETURNS_SQL}) m) s
WHERE rank_from_end <= 5
"""

MONTHLY_VOLATILITY_SQL = f"""
SELECT index_code, last_day(date) AS period_end, count(*) AS returns, stddev_samp(daily_return) AS volatility
FROM ({DAILY_RETURNS_SQL}) d WHERE daily_return IS NOT NULL GROUP BY 1, 2
"""
MAX_DRAWDOWN_SQL = f"""
WITH q AS (SELECT *, max(close) OVER (PARTITION BY index_code ORDER BY ts, quote_id) AS high,
                  row_number() OVER (PARTITION BY index_code ORDER BY ts, quote_id) AS place
           FROM ({DAILY_RETURNS_SQL}) d WHERE close > 0),
     t AS (SELECT *, (close / high - 1) * 100 AS fall FROM q
           QUALIFY row_number() OVER (PARTITION BY index_code ORDER BY (close / high - 1) * 100, place) = 1)
SELECT t.index_code, t.fall AS max_drawdown,
       CASE WHEN t.fall < 0 THEN (SELECT arg_max(q.date, q.place) FROM q WHERE q.index_code = t.index_code
                                  AND q.place < t.place AND q.close = t.high) END AS peak_date,
       CASE WHEN t.fall < 0 THEN t.high END AS peak_close, CASE WHEN t.fall < 0 THEN t.date END AS trough_date,
       CASE WHEN t.fall < 0 THEN t.close END AS trough_close,
       CASE WHEN t.fall < 0 THEN (SELECT arg_min(q.date, q.place) FROM q WHERE q.index_code = t.index_code
                                  AND q.place > t.place AND q.close >= t.high) END AS recovery_date
FROM t
"""
