"""Stock index report against DuckDB SQL, plus zone and gap rules."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import indices
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (indices.index_daily_returns, indices.DAILY_RETURNS_SQL),
    (indices.index_monthly_returns, indices.MONTHLY_RETURNS_SQL),
    (indices.index_yearly_returns, indices.YEARLY_RETURNS_SQL),
    (indices.index_weekday_mean_return, indices.WEEKDAY_MEAN_RETURN_SQL),
    (indices.index_extreme_days, indices.EXTREME_DAYS_SQL),
    (indices.index_mean_volume, indices.MEAN_VOLUME_SQL),
    (indices.index_latest_months, indices.LATEST_MONTHS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duckdb_frame(small, sql), rel=1e-9)


def _raw(spark, rows):
    return spark.createDataFrame(rows, "quote_id long, index_code string, quoted_at string, close double, volume double")


def test_offsets_move_days_and_bad_instants_drop(spark):
    raw = _raw(spark, [
        (1, "X", "2023-03-06 00:00:00+01:00", 10.0, 1.0),   # Sunday 23:00 UTC
        (2, "X", "2023-03-07T00:00:00Z", 11.0, float("nan")),
        (3, "X", "2023-03-08", 0.0, None),
        (4, "X", "not a date", 12.0, 5.0),
        (5, "X", "2023-03-09 00:00:00-05:00", 3.0, 3.0),
    ])
    daily = {r.quote_id: r for r in indices.daily_returns(indices.typed_quotes(raw)).collect()}
    assert set(daily) == {1, 2, 3, 5}
    assert daily[1].date == dt.date(2023, 3, 5) and daily[1].daily_return is None
    assert abs(daily[2].daily_return - 10.0) < 1e-12
    assert daily[3].daily_return == -100.0 and daily[5].daily_return is None
    vol = indices.mean_volume(indices.typed_quotes(raw)).collect()[0]
    assert (vol.n_rows, vol.n_volume, vol.mean_volume) == (5, 3, 3.0)


def test_empty_months_are_kept_and_break_returns(spark):
    raw = _raw(spark, [
        (1, "X", "2023-01-31", 100.0, 1.0),
        (2, "X", "2023-03-01", 110.0, 1.0),
        (3, "X", "2023-04-03", 121.0, 1.0),
    ])
    rows = indices.monthly_returns(indices.typed_quotes(raw)).orderBy("period_end").collect()
    assert [r.period_end for r in rows] == [dt.date(2023, 1, 31), dt.date(2023, 2, 28),
                                           dt.date(2023, 3, 31), dt.date(2023, 4, 30)]
    assert [r.close for r in rows] == [100.0, None, 110.0, 121.0]
    assert rows[2].period_return is None and abs(rows[3].period_return - 10.0) < 1e-9
