"""Coin market layers: raw quotes and search interest to silver, then a weekly gold table.

raw ``coin_quotes`` (header names lost: ``col0`` day, ``col1`` price) and ``search_interest``
  -> silver prices ``(quote_id, asset, date, price)`` and trends ``(trend_id, asset, week_date,
     google_trend)``, each written as Parquet partitioned by asset
  -> gold ``(asset, date, price_ma10, google_trend)``: the weekly mean of the ten-row moving
     average price, joined to the trend dated on that week's Monday.

Each series is keyed by ``asset``, so one job serves every coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ledgerline.functions.columns import date_fixed_format, integer_from_text, number_from_text, week_start
from ledgerline.operators.relational import drop_nulls, drop_sentinel, rename_if_present
from ledgerline.operators.series import daily_return, moving_average
from ledgerline.session import read_table, run_dir
from ledgerline.sources.files import read_catalog_table, read_parquet, register_files, write_parquet

# Spellings of the raw price columns, from lost headers and from the source files.
PRICE_ALIASES = {"col0": "date_text", "Date": "date_text", "date": "date_text",
                 "col1": "price_text", "Price": "price_text", "price": "price_text",
                 "col2": "volume_text", "Vol.": "volume_text"}
# Spellings of the raw trend columns.
TREND_ALIASES = {"settimana": "week_text", "week": "week_text",
                 "interest": "interest_text", "interesse_bitcoin": "interest_text",
                 "interesse bitcoin": "interest_text", "monero_interesse": "interest_text",
                 "google_trend": "interest_text", "GoogleTrend": "interest_text"}

SILVER_PRICE_SCHEMA = StructType([
    StructField("quote_id", LongType()), StructField("date", DateType()),
    StructField("price", DoubleType()), StructField("asset", StringType())])
SILVER_TREND_SCHEMA = StructType([
    StructField("trend_id", LongType()), StructField("week_date", DateType()),
    StructField("google_trend", IntegerType()), StructField("asset", StringType())])
GOLD_SCHEMA = StructType([
    StructField("date", DateType()), StructField("price_ma10", DoubleType()),
    StructField("google_trend", IntegerType()), StructField("asset", StringType())])

PRICE_ORDER = ["date", "quote_id"]


def market_silver_prices(raw: DataFrame) -> DataFrame:
    """Type raw daily quotes: ``dd/MM/yyyy`` days, decimal prices; drop NULL and ``-1`` rows."""
    df = rename_if_present(raw, PRICE_ALIASES)
    typed = df.select("quote_id", "asset",
                      date_fixed_format("date_text", "dd/MM/yyyy").alias("date"),
                      number_from_text("price_text").alias("price"))
    return drop_sentinel(drop_nulls(typed, ["date", "price"]), "price", -1)


def market_silver_trends(raw: DataFrame) -> DataFrame:
    """Type raw weekly interest: ``yyyy-MM-dd`` weeks kept on their stored weekday, whole-number interest."""
    df = rename_if_present(raw, TREND_ALIASES)
    typed = df.select("trend_id", "asset",
                      date_fixed_format("week_text", "yyyy-MM-dd").alias("week_date"),
                      integer_from_text("interest_text").alias("google_trend"))
    return drop_nulls(typed, ["week_date", "google_trend"])


def price_moving_average(prices: DataFrame, n: int = 10) -> DataFrame:
    """Add ``price_ma10``: mean of each price and the up to nine before it, per asset."""
    return moving_average(prices, "price", n, by=["asset"], order=PRICE_ORDER,
                          bucket=F.col("date"), name=f"price_ma{n}")


def price_daily_return(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` against the previous silver row of the same asset."""
    return daily_return(prices, "price", by=["asset"], order=PRICE_ORDER, bucket=F.col("date"))


def weekly_mean(df: DataFrame, date: str, value: str, by=("asset",)) -> DataFrame:
    """Mean of ``value`` per series and week, the week labelled by its Monday (``week_start``)."""
    return (df.withColumn("week_start", week_start(date))
            .groupBy(*by, "week_start").agg(F.avg(value).alias(value)))


def join_price_trend(weekly: DataFrame, trend: DataFrame, by=("asset",), day_offset: int = 0) -> DataFrame:
    """Inner join of weekly prices to trend rows dated exactly on the week start.

    ``day_offset`` shifts trend dates before matching (``1`` matches Sunday-dated weeks).
    A repeated trend week gives one row per trend row.
    """
    t = trend.select(*by, F.date_add("week_date", day_offset).alias("week_start"), "google_trend")
    return weekly.join(t, [*by, "week_start"], "inner")


def market_gold(prices: DataFrame, trends: DataFrame, day_offset: int = 0) -> DataFrame:
    """Weekly ``price_ma10`` per asset joined to the trend row dated on the week's Monday."""
    weekly = weekly_mean(price_moving_average(prices), "date", "price_ma10")
    return (join_price_trend(weekly, trends, day_offset=day_offset)
            .select("asset", F.col("week_start").alias("date"), "price_ma10", "google_trend"))


def align_trend_weeks(trends: DataFrame) -> DataFrame:
    """Move each trend date to the Monday of the week it reports.

    A Sunday-dated week (Sunday to Saturday) mostly covers the Monday-based week starting the
    next day, so it moves forward one day; any other date moves back to its own Monday.
    """
    d = F.col("week_date")
    monday = F.when(F.dayofweek(d) == 1, F.date_add(d, 1)).otherwise(week_start(d))
    return trends.withColumn("week_date", monday)


def coin_weekly_gold_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Weekly gold table in which Sunday-dated trend weeks join the following Monday's week."""
    prices = market_silver_prices(read_table(spark, root, "coin_quotes"))
    trends = align_trend_weeks(market_silver_trends(read_table(spark, root, "search_interest")))
    return market_gold(prices, trends)


def _silver_prices_layer(spark: SparkSession, root: str, out: str) -> DataFrame:
    write_parquet(market_silver_prices(read_table(spark, root, "coin_quotes")), out, ["asset"])
    return read_parquet(spark, out, SILVER_PRICE_SCHEMA).select("quote_id", "asset", "date", "price")


def _silver_trends_layer(spark: SparkSession, root: str, out: str) -> DataFrame:
    write_parquet(market_silver_trends(read_table(spark, root, "search_interest")), out, ["asset"])
    return read_parquet(spark, out, SILVER_TREND_SCHEMA).select("trend_id", "asset", "week_date", "google_trend")


def coin_silver_prices(spark: SparkSession, root: str) -> DataFrame:
    """Silver price layer, written partitioned by asset and read back."""
    return _silver_prices_layer(spark, root, run_dir(spark, "coin_silver_prices") + "/prices")


def trend_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver trend layer, written partitioned by asset and read back."""
    return _silver_trends_layer(spark, root, run_dir(spark, "trend_silver") + "/trends")


def coin_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Silver prices with their ten-row trailing mean."""
    prices = market_silver_prices(read_table(spark, root, "coin_quotes"))
    return price_moving_average(prices).select("quote_id", "asset", "date", "price", "price_ma10")


def coin_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Silver prices with their change against the previous silver row."""
    prices = market_silver_prices(read_table(spark, root, "coin_quotes"))
    return price_daily_return(prices).select("quote_id", "asset", "date", "price", "daily_return")


def coin_weekly_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold layer from the two silver layers; written per asset, sorted by date, read back."""
    out = run_dir(spark, "coin_weekly_gold")
    prices = _silver_prices_layer(spark, root, out + "/silver_prices")
    trends = _silver_trends_layer(spark, root, out + "/silver_trends")
    gold = market_gold(prices, trends)
    write_parquet(gold, out + "/gold", ["asset"], order=["date"])
    return (read_parquet(spark, out + "/gold", GOLD_SCHEMA)
            .select("asset", "date", "price_ma10", "google_trend").orderBy("asset", "date"))


def refine_market(quotes: DataFrame, interest: DataFrame, out: str) -> DataFrame:
    """Write both silver layers and the gold layer below ``out`` and count each asset's rows per layer.

    A rerun into the same folder replaces the layers. ``weeks_without_trend`` counts the weeks
    that have a silver price but no gold row.
    """
    spark = quotes.sparkSession

    def layer(name: str, df: DataFrame) -> DataFrame:
        write_parquet(df, f"{out}/{name}")
        return read_parquet(spark, f"{out}/{name}", df.schema)

    prices = layer("silver_prices", market_silver_prices(quotes))
    trends = layer("silver_trends", market_silver_trends(interest))
    gold = layer("gold", market_gold(prices, trends))
    weeks = prices.select("asset", week_start("date").alias("date")).distinct()
    counted = {"raw_prices": quotes, "silver_prices": prices, "raw_trends": interest, "silver_trends": trends,
               "gold_rows": gold, "weeks_without_trend": weeks.join(gold, ["asset", "date"], "left_anti")}
    rows = None
    for name, df in counted.items():
        dates = [f("date") if name == "gold_rows" else F.lit(None).cast("date") for f in (F.min, F.max)]
        one = df.groupBy("asset").agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("n"),
                                      dates[0].alias("first_week"), dates[1].alias("last_week"))
        rows = one if rows is None else rows.unionByName(one)
    return rows.groupBy("asset").agg(
        *[F.coalesce(F.sum(F.when(F.col("layer") == name, F.col("n"))), F.lit(0)).alias(name) for name in counted],
        F.min("first_week").alias("first_week"), F.max("last_week").alias("last_week"))


def market_layers(spark: SparkSession, root: str) -> DataFrame:
    """Whole market job over the raw feeds as the catalog names them; rows of each asset per layer."""
    feeds = []
    for name in ("coin_quotes", "search_interest"):
        register_files(spark, f"market_raw_{name}", f"{root.rstrip('/')}/{name}.parquet")
        feeds.append(read_catalog_table(spark, f"market_raw_{name}"))
    return refine_market(*feeds, run_dir(spark, "market_layers"))


# Expected results stated in DuckDB SQL over the raw tables.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_TRIM = "regexp_replace(COL, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_PRICE_TEXT = _TRIM.replace("COL", "col1")
SILVER_PRICES_SQL = f"""
SELECT quote_id, asset, date, price FROM (
  SELECT quote_id, asset,
    CASE WHEN regexp_full_match(col0, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
         THEN CAST(try_strptime(col0, '%d/%m/%Y') AS DATE) END AS date,
    CASE WHEN regexp_full_match({_PRICE_TEXT}, '[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?')
         THEN TRY_CAST({_PRICE_TEXT} AS DOUBLE) END AS price
  FROM coin_quotes) s
WHERE date IS NOT NULL AND price IS NOT NULL AND price <> -1
"""

_INTEREST_TEXT = _TRIM.replace("COL", "interest")
SILVER_TRENDS_SQL = f"""
SELECT trend_id, asset, week_date, google_trend FROM (
  SELECT trend_id, asset,
    CASE WHEN regexp_full_match(settimana, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN CAST(try_strptime(settimana, '%Y-%m-%d') AS DATE) END AS week_date,
    CASE WHEN regexp_full_match({_INTEREST_TEXT}, '\\d+')
         THEN TRY_CAST({_INTEREST_TEXT} AS INTEGER) END AS google_trend
  FROM search_interest) s
WHERE week_date IS NOT NULL AND google_trend IS NOT NULL
"""

MOVING_AVERAGE_SQL = f"""
SELECT quote_id, asset, date, price,
  avg(price) OVER (PARTITION BY asset ORDER BY date, quote_id
                   ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS price_ma10
FROM ({SILVER_PRICES_SQL}) p
"""

DAILY_RETURNS_SQL = f"""
SELECT quote_id, asset, date, price,
  (price / nullif(lag(price) OVER (PARTITION BY asset ORDER BY date, quote_id), 0) - 1) * 100
    AS daily_return
FROM ({SILVER_PRICES_SQL}) p
"""

WEEKLY_GOLD_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL}),
weekly AS (
  SELECT asset, CAST(date - CAST((isodow(date) - 1) AS INTEGER) AS DATE) AS week_start,
         avg(price_ma10) AS price_ma10
  FROM ma GROUP BY 1, 2)
SELECT w.asset, w.week_start AS date, w.price_ma10, t.google_trend
FROM weekly w JOIN ({SILVER_TRENDS_SQL}) t ON t.asset = w.asset AND t.week_date = w.week_start
"""

WEEKLY_GOLD_ALIGNED_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL}),
weekly AS (
  SELECT asset, CAST(date - CAST((isodow(date) - 1) AS INTEGER) AS DATE) AS week_start,
         avg(price_ma10) AS price_ma10
  FROM ma GROUP BY 1, 2),
t AS (
  SELECT asset, google_trend,
         CASE WHEN isodow(week_date) = 7 THEN CAST(week_date + 1 AS DATE)
              ELSE CAST(week_date - CAST((isodow(week_date) - 1) AS INTEGER) AS DATE) END AS week_date
  FROM ({SILVER_TRENDS_SQL}) s)
SELECT w.asset, w.week_start AS date, w.price_ma10, t.google_trend
FROM weekly w JOIN t ON t.asset = w.asset AND t.week_date = w.week_start
"""

MARKET_LAYERS_SQL = f"""
WITH p AS ({SILVER_PRICES_SQL}), t AS ({SILVER_TRENDS_SQL}), g AS ({WEEKLY_GOLD_SQL}),
w AS (SELECT DISTINCT asset, CAST(date - CAST((isodow(date) - 1) AS INTEGER) AS DATE) AS date FROM p),
a AS (SELECT asset FROM coin_quotes UNION SELECT asset FROM search_interest)
SELECT asset,
  (SELECT count(*) FROM coin_quotes q WHERE q.asset = a.asset) AS raw_prices,
  (SELECT count(*) FROM p WHERE p.asset = a.asset) AS silver_prices,
  (SELECT count(*) FROM search_interest i WHERE i.asset = a.asset) AS raw_trends,
  (SELECT count(*) FROM t WHERE t.asset = a.asset) AS silver_trends,
  (SELECT count(*) FROM g WHERE g.asset = a.asset) AS gold_rows,
  (SELECT count(*) FROM w ANTI JOIN g USING (asset, date) WHERE w.asset = a.asset) AS weeks_without_trend,
  (SELECT min(date) FROM g WHERE g.asset = a.asset) AS first_week,
  (SELECT max(date) FROM g WHERE g.asset = a.asset) AS last_week
FROM a
"""
