"""Coin layers against DuckDB SQL, plus the edge cases of the silver typing rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.series import moving_average
from ledgerline.plans import market
from tests.oracle import assert_same_rows, duckdb_frame


def test_silver_prices_match_sql(spark, small):
    assert_same_rows(market.coin_silver_prices(spark, small), duckdb_frame(small, market.SILVER_PRICES_SQL))


def test_silver_trends_match_sql(spark, small):
    assert_same_rows(market.trend_silver(spark, small), duckdb_frame(small, market.SILVER_TRENDS_SQL))


def test_moving_average_and_returns_match_sql(spark, small):
    assert_same_rows(market.coin_moving_average(spark, small), duckdb_frame(small, market.MOVING_AVERAGE_SQL))
    assert_same_rows(market.coin_daily_returns(spark, small), duckdb_frame(small, market.DAILY_RETURNS_SQL))


def test_weekly_gold_matches_sql(spark, small):
    assert_same_rows(market.coin_weekly_gold(spark, small), duckdb_frame(small, market.WEEKLY_GOLD_SQL))


def test_aligned_gold_matches_sql_and_keeps_sunday_weeks(spark, small):
    aligned = market.coin_weekly_gold_aligned(spark, small)
    assert_same_rows(aligned, duckdb_frame(small, market.WEEKLY_GOLD_ALIGNED_SQL))
    assert aligned.count() >= market.coin_weekly_gold(spark, small).count()


def test_silver_price_rules(spark):
    raw = spark.createDataFrame([
        (1, "a", "Date", "Price", "Vol."),
        (2, "a", "01/02/2023", "-1", "1K"),
        (3, "a", "31/02/2023", "5", "1K"),
        (4, "a", "01-02-2023", "5", "1K"),
        (5, "a", "02/02/2023", "1,234.5", "1K"),
        (6, "a", "03/02/2023", " 2.5e1 ", "-"),
        (7, "a", "04/02/2023", "n/a", "1K"),
        (8, "a", "05/02/2023", None, "1K"),
    ], "quote_id long, asset string, col0 string, col1 string, col2 string")
    rows = market.market_silver_prices(raw).collect()
    assert [(r.quote_id, r.date, r.price) for r in rows] == [(6, dt.date(2023, 2, 3), 25.0)]


def test_chunked_window_equals_plain_window(spark):
    rows = [("s", i // 3, i, float(i % 7)) for i in range(200)] + [("t", 0, 1000 + i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "asset string, day int, id long, price double")
    chunked = moving_average(df, "price", 10, by=["asset"], order=["day", "id"], bucket=F.col("day"),
                             name="ma", chunk_rows=16)
    plain = moving_average(df, "price", 10, by=["asset"], order=["day", "id"], bucket=F.col("day"), name="ma")
    got = {r.id: r.ma for r in chunked.collect()}
    want = {r.id: r.ma for r in plain.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in got)
