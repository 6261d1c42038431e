"""Stays over time, links of list items, market layers and monthly volatility."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerline.operators.links import list_links
from ledgerline.plans import indices, market, stays
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (stays.readmissions_by_dept, stays.READMISSIONS_SQL),
    (stays.encounter_vitals, stays.ENCOUNTER_VITALS_SQL),
    (market.market_layers, market.MARKET_LAYERS_SQL),
    (indices.index_monthly_volatility, indices.MONTHLY_VOLATILITY_SQL),
    (indices.index_max_drawdown, indices.MAX_DRAWDOWN_SQL),
    (stays.dept_daily_census, stays.DAILY_CENSUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(query(spark, root), duckdb_frame(root, sql))


@pytest.mark.parametrize("html,links", [
    (None, []),
    ("<a href=x>outside</a><ul><li><a>no address</a></ul><a href=y>after</a>", []),
    ("<UL><LI><A HREF=' a?b&amp;c '>one <b>bold</b>&nbsp;</A><li><a href=\"\"></a>", [("a?b&c", "one bold"), ("", "")]),
    ("<li><p><b>open<a href='1'>x</a></p></b><a href='2'>y</a></span><a href=3>z", [("1", "x"), ("2", "y"), ("3", "z")]),
    ("<li><!-- <a href=1>c</a> --><script>'<a href=2>s</a>'</script><a href=3>t<style>p{}</style>u</a></li><a href=4>v</a>",
     [("3", "tu")]),
    ("<li><div><ul><li><a href=1>in</a></li></ul><a href=2>still in</a></div></li>", [("1", "in"), ("2", "still in")]),
    ("<table><tr><td><li><a href=1>cell</a><td><a href=2>next cell</a></table>", [("1", "cell")]),
])
def test_links_of_list_items(html, links):
    assert list_links(html) == links


def test_stays_of_years(spark, tmp_path):
    """Stays from hours to many years, made up for the test, need blocks of several widths."""
    rng = random.Random(7)
    start = datetime(2001, 3, 5)
    moment = lambda: start + timedelta(hours=rng.randrange(24 * 5000))
    readings = [(i, f"P{rng.randrange(3)}", moment(), rng.choice([None, Decimal(rng.randrange(50, 150))]),
                 Decimal(rng.randrange(80, 100)), rng.choice([None, float("nan"), rng.uniform(35, 41)])) for i in range(3000)]
    spark.createDataFrame(
        readings + readings[:200], "vital_id long, patient_id string, measure_ts timestamp_ntz, heart_rate decimal(38,0), "
        "spo2 decimal(38,0), temperature_c double").write.parquet(f"{tmp_path}/vitals_iot.parquet")
    begins = [moment() for _ in range(200)]
    spark.createDataFrame(
        [(f"E{i}", f"P{i % 4}", b, rng.choice([None, b + timedelta(hours=int(2 ** rng.uniform(0, 17)))]))
         for i, b in enumerate(begins)],
        "encounter_id string, patient_id string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz",
    ).write.parquet(f"{tmp_path}/encounters.parquet")
    assert_same_rows(stays.encounter_vitals(spark, str(tmp_path)), duckdb_frame(str(tmp_path), stays.ENCOUNTER_VITALS_SQL))


def test_readings_are_moved_once(spark, small):
    """Days, wider blocks and single readings share one exchange, and no reading is repeated for each width."""
    found = stays.encounter_vitals(spark, small)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(dealt) == 3 and sum("ReusedExchange" in line for line in dealt) == 2, plan
    assert "explode(sequence(0" not in plan
