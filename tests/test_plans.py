"""Physical plans keep the work distributed: no Python outside HTML parsing, no window over a
whole series or key, aggregation combined map-side, and scans reading only needed columns."""

from __future__ import annotations

import pytest

from ledgerline.operators.extract import extract_records
from ledgerline.plans import hospital, indices, market, vitals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [market.coin_moving_average, market.coin_daily_returns,
                                   indices.index_daily_returns, indices.index_monthly_returns,
                                   vitals.vitals_daily_summary,
                                   hospital.encounter_length_of_stay, hospital.key_violations])
def test_no_python_evaluation(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_html_is_parsed_in_batches(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/product_pages.parquet")
    assert "MapInPandas" in _plan(extract_records(pages))


def test_series_window_is_chunked(spark, tiny):
    plan = _plan(market.coin_moving_average(spark, tiny))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and any("_chunk" in w for w in windows)


def test_vitals_summary_combines_map_side_and_prunes(spark, tiny):
    df = vitals.vitals_daily_summary(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("systolic_bp" not in s and "received_ts" not in s for s in scan)


def test_kpi_dimension_is_broadcast(spark, tiny):
    from ledgerline.operators.clinical import admissions_by_dept
    enc = spark.read.parquet(f"{tiny}/encounters.parquet")
    dept = spark.read.parquet(f"{tiny}/departments.parquet")
    df = admissions_by_dept(enc, dept)
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, tiny):
    df = indices.index_daily_returns(spark, tiny).filter("index_code = 'IX00000'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(index_code), EqualTo(index_code,IX00000)]" in plan
