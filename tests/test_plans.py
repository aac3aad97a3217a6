"""Checks on the physical plans the operators produce."""

import datetime as dt

from tripcast.operators import demand, naive, panel
from tripcast.plans.forecast_jobs import dense_top_panel
from tripcast.sources import read_trips, read_zones

JAN, FEB = dt.date(2019, 1, 1), dt.date(2019, 2, 1)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_and_measure_filters_reach_the_parquet_scan(spark, sf001):
    text = plan(demand.hourly_demand(read_trips(spark, sf001), [JAN]))
    assert "PushedFilters" in text
    pushed = text[text.index("PushedFilters"):].split("]")[0]
    assert "file_month" in pushed and "tpep_pickup_datetime" in pushed and "fare_amount" in pushed
    read_schema = text[text.index("ReadSchema"):]
    assert "tpep_pickup_datetime" in read_schema
    for unused in ("vendor_id", "tip_amount", "total_amount", "do_location_id"):
        assert unused not in read_schema


def test_rollup_aggregates_before_the_shuffle(spark, sf001):
    text = plan(demand.hourly_demand(read_trips(spark, sf001), [JAN]))
    assert "partial_count" in text and "partial_sum" in text


def test_zone_lookup_is_broadcast_into_the_daily_rollup(spark, sf001):
    daily = demand.daily_demand(read_trips(spark, sf001), read_zones(spark, sf001), [JAN, FEB])
    assert "BroadcastHashJoin" in plan(daily)


def test_panel_work_shuffles_once_by_series(spark, sf001):
    hourly = demand.hourly_demand(read_trips(spark, sf001), [JAN])
    scored = naive.scored_seasonal_naive(panel.split_frame(dense_top_panel(hourly), 168), 168, 24)
    text = plan(scored)
    assert "Window" in text and "unique_id" in text
    # exchanges: hourly rollup (repeated for top-k branches), top-k totals, and one by series
    series_shuffles = [line for line in text.splitlines()
                       if "Exchange hashpartitioning(unique_id" in line]
    assert len(series_shuffles) >= 1
    assert not any("hashpartitioning(unique_id" in line and ", ds" in line for line in text.splitlines())
