"""Backtests, forecasts of the week to come, and levels that add up; all input is made up."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.helpers import panel_df
from tripcast.operators import backtest, hierarchy, pretrained
from tripcast.plans import backtest_jobs, hierarchy_jobs, model_jobs
from tripcast.sources import schemas

H0 = dt.datetime(2019, 1, 1)
hour = lambda k: H0 + dt.timedelta(hours=int(k))


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(model_jobs, "GBT_TREES", 2)


def demand(n_hours, series=("1", "2"), seed=0):
    rng = np.random.default_rng(seed)
    return {s: rng.poisson(5 + 3 * np.sin(np.arange(n_hours) * np.pi / 12)) for s in series}


def dense(spark, values):
    return panel_df(spark, [(s, hour(k), int(v)) for s, ys in values.items() for k, v in enumerate(ys)])


def test_backtest_scores_every_week_and_later_hours_change_no_earlier_one(spark):
    values = demand(576 + 2 * 168 + 5)
    run = lambda: backtest_jobs.backtest_weeks(spark, dense(spark, values)).toPandas().set_index("window").sort_index()
    before = run()
    starts = [5 + 576, 5 + 576 + 168]
    assert list(before["test_start"]) == [hour(s) for s in starts] and list(before["n_rows"]) == [336, 336]
    for start, row in zip(starts, before.itertuples()):
        actual = np.stack([y[start : start + 168] for y in values.values()])
        naive = np.stack([np.tile(y[start - 24 : start], 7) for y in values.values()])
        assert row.sum_actual == actual.sum()
        assert row.seasonal_naive_wape == pytest.approx(100 * np.abs(actual - naive).sum() / actual.sum())
    assert before.notna().all().all()
    values["1"][-168:] += 90
    after = run()
    pd.testing.assert_series_equal(after.loc[1], before.loc[1])
    assert (after.loc[2] != before.loc[2])["sum_actual"]


def test_a_panel_without_enough_history_has_no_test_week(spark):
    assert backtest_jobs.backtest_weeks(spark, dense(spark, demand(576 + 167))).count() == 0


def test_best_model_breaks_ties_by_name_and_skips_missing_forecasts():
    score = lambda model, wape, missing=0: dict(model=model, wape=wape, n_missing_pred=missing)
    assert backtest.best_model([score("b", 2.0), score("a", 2.0), score("c", 1.0, missing=1)]) == "a"
    assert backtest.best_model([score("c", 1.0, missing=1)]) == "seasonal_naive"


@pytest.mark.parametrize("winner", schemas.MODEL_COLUMNS)
def test_next_week_is_forecast_from_all_hours(spark, monkeypatch, winner):
    values = demand(400)
    monkeypatch.setattr(backtest_jobs, "compare_models", lambda *args: None)
    monkeypatch.setattr(backtest_jobs, "model_scores", lambda merged: spark.createDataFrame([(winner, 1.0, 0)], "model string, wape double, n_missing_pred long"))
    rows = backtest_jobs.forecast_next_hours(spark, dense(spark, values), 168, pretrained.default_forecaster).toPandas()
    assert set(rows["model"]) == {winner} and rows["forecast"].notna().all()
    got = rows.pivot(index="ds", columns="unique_id", values="forecast")
    assert list(got.index) == [hour(400 + k) for k in range(168)]
    if winner == "seasonal_naive":
        assert all((got[s].to_numpy() == np.tile(y[-24:], 7)).all() for s, y in values.items())


def test_next_week_compares_all_models(spark):
    rows = backtest_jobs.forecast_next_hours(spark, dense(spark, demand(400)), 168, pretrained.default_forecaster).toPandas()
    assert len(rows) == 336 and rows["model"].nunique() == 1


ZONES = [(1, "A"), (2, "A"), (3, "B"), (4, None), (9, "B")]


def zones_df(spark):
    return spark.createDataFrame([(i, b, None, None) for i, b in ZONES], schemas.ZONES)


def test_sums_need_all_parts_and_lose_no_zone(spark):
    rows = [("1", H0, 1.0), ("2", H0, 2.0), ("3", H0, 4.0), ("4", H0, 8.0), ("77", H0, 16.0), ("1", hour(1), None), ("2", hour(1), 1.0), ("4", hour(1), 3.0)]
    got = hierarchy.level_sums(spark.createDataFrame(rows, "unique_id string, ds timestamp_ntz, v double"), zones_df(spark), ["v"])
    above = {(r.level, r.node, r.ds): r.v for r in got.where("level != 'zone'").collect()}
    assert above == {
        ("borough", "A", H0): 3.0, ("borough", "B", H0): 4.0, ("borough", None, H0): 24.0, ("total", "all", H0): 31.0,
        ("borough", "A", hour(1)): None, ("borough", None, hour(1)): 3.0, ("total", "all", hour(1)): None}


def test_reconciled_forecasts_are_the_weighted_least_squares_solution(spark):
    rng = np.random.default_rng(4)
    names = [("zone", z) for z in ("1", "2", "3", "4", "77")] + [("borough", b) for b in ("A", "B", None)] + [("total", "all")]
    adds = np.vstack([np.eye(5), [[1, 1, 0, 0, 0], [0, 0, 1, 0, 0], [0, 0, 0, 1, 1]], np.ones((1, 5))])
    rows, want = [], {}
    for k in range(4):
        base, mse = rng.normal(10, 5, 9), rng.uniform(0, 20, 9)
        base = adds @ base[:5] if k == 1 else base
        weights = 1 / np.sqrt(1 + mse)
        best = adds @ np.linalg.lstsq(adds * weights[:, None], base * weights, rcond=None)[0]
        missing = (k == 2) * 1 + (k == 3) * 2
        for i, (level, node) in enumerate(names):
            gone = missing and i == 3 * missing
            rows.append((level, node, hour(k), None if gone and k == 2 else float(base[i]), None if gone and k == 3 else float(mse[i])))
            want[level, node, hour(k)] = None if missing else pytest.approx(best[i])
            if k == 1:
                assert best[i] == pytest.approx(base[i])
    nodes = spark.createDataFrame(rows, "level string, node string, ds timestamp_ntz, base double, past_mse double")
    assert {(r.level, r.node, r.ds): r.reconciled for r in hierarchy.reconcile(nodes, zones_df(spark)).collect()} == want


def test_levels_are_forecast_without_the_hours_to_forecast(spark):
    values = demand(600, ("1", "2", "3", "77"))
    run = lambda: hierarchy_jobs.reconcile_levels(spark, dense(spark, values), zones_df(spark)).toPandas().sort_values(["level", "ds", "node"], ignore_index=True)
    before = run()
    assert len(before) == 168 * 8 and before.drop(columns="node").notna().all().all()
    sums = before.groupby(["ds", "level"])["reconciled"].sum().unstack()
    assert np.ptp(sums.to_numpy(), axis=1).max() < 1e-9
    for y in values.values():
        y[-168:] += 7
    after = run()
    pd.testing.assert_frame_equal(after.drop(columns="y"), before.drop(columns="y"))
    assert (after["y"] > before["y"]).all()


def test_zone_forecasts_add_up(spark):
    nodes = hierarchy_jobs.forecast_levels(spark, dense(spark, demand(600, ("1", "3", "77"))), zones_df(spark)).toPandas()
    sums = nodes.groupby(["ds", "level"])[["seasonal_naive", "boosted_trees", "y"]].sum().unstack("level")
    for column in ("seasonal_naive", "boosted_trees", "y"):
        assert np.ptp(sums[column].to_numpy(), axis=1).max() < 1e-9
