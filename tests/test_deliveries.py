import datetime as dt
import itertools

import pytest

from tripcast.operators import deliveries
from tripcast.sources import schemas

D = dt.datetime(2019, 1, 25)
C1, C2 = dt.datetime(2019, 1, 24, 1), dt.datetime(2019, 1, 24, 2)


def zones(spark):
    return spark.createDataFrame([(161, "Manhattan", "a", "Yellow Zone"), (7, "Queens", "b", "Boro Zone")], schemas.ZONES)


def runs(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST_RUNS)


def test_only_canonical_ids_of_known_zones_are_valid(spark):
    ids = ["161", "161.0", " 161", "0161", "+161", "999", "7", "1e2", ""]
    df = runs(spark, [(1, "m", u, D, 1.0, C1) for u in ids])
    valid = sorted(r.unique_id for r in deliveries.typed_forecasts(df, zones(spark)).collect())
    reasons = {r.unique_id: r.reason for r in deliveries.quarantined_forecasts(df, zones(spark)).collect()}
    assert valid == ["161", "7"]
    assert reasons["999"] == "unknown_zone"
    assert all(reasons[u] == "not_canonical_id" for u in ["161.0", " 161", "0161", "+161", "1e2", ""])


def test_copies_collapse_and_nan_becomes_null(spark):
    df = runs(spark, [(1, "m", "161", D, float("nan"), C1)] * 3 + [(1, "m", "161", D + dt.timedelta(hours=1), -2.0, C1)] * 2)
    out = sorted(deliveries.typed_forecasts(df, zones(spark)).collect(), key=lambda r: r.ds)
    assert [(r.forecast, r.zone_id) for r in out] == [(None, 161), (-2.0, 161)]


def test_latest_run_wins_with_run_id_breaking_ties(spark):
    rows = [(1, "m", "161", D, 1.0, C1), (2, "m", "161", D, None, C2), (3, "m", "161", D, 3.0, C1),
            (5, "m", "7", D, 5.0, C1), (4, "m", "7", D, 4.0, C1)]
    typed = deliveries.typed_forecasts(runs(spark, rows), zones(spark))
    got = {r.unique_id: (r.run_id, r.forecast) for r in deliveries.latest_forecasts(typed).collect()}
    assert got == {"161": (2, None), "7": (5, 5.0)}


def test_merging_deliveries_in_any_order_or_twice_gives_the_same_store(spark):
    rows = [(1, "m", "161", D, 1.0, C1), (2, "m", "161", D, 2.0, C2), (3, "m", "7", D, 3.0, C1)]
    typed = deliveries.typed_forecasts(runs(spark, rows), zones(spark))
    parts = [typed.where(f"run_id = {i}") for i in (1, 2, 3)]
    empty = spark.createDataFrame([], schemas.FORECAST_LATEST)
    results = set()
    for order in itertools.permutations(parts):
        store = empty
        for part in list(order) + [order[0]]:
            store = deliveries.merge_latest(store, part)
        results.add(tuple(sorted(store.collect())))
    assert len(results) == 1


def test_path_median_interpolates_and_counts_copies_once(spark):
    rows = [(1, "161", s, D, v) for s, v in [(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)]]
    rows += [(1, "161", 4, D, 10.0), (1, "161", 5, D, None), (1, "161", 6, D, float("nan"))]
    rows += [(1, "161", 1, D + dt.timedelta(hours=1), None)]
    df = spark.createDataFrame(rows, schemas.FORECAST_SAMPLES)
    got = {r.ds: (r.median, r.n_samples) for r in deliveries.path_median(df).collect()}
    assert got == {D: (2.5, 4), D + dt.timedelta(hours=1): (None, 0)}


def test_scoring_uses_zero_inside_and_null_outside_the_span(spark):
    hourly = spark.createDataFrame([(D, 161, 4)], "pickup_hour timestamp_ntz, pickup_zone_id bigint, total_trips bigint")
    fc = spark.createDataFrame(
        [("m", "161", D, 1.0), ("m", "161", D + dt.timedelta(hours=1), 1.0), ("m", "161", dt.datetime(2019, 3, 1), 1.0)],
        "model string, unique_id string, ds timestamp_ntz, forecast double")
    got = sorted((r.ds, r.y) for r in deliveries.score_against(fc, hourly, dt.datetime(2019, 1, 1), dt.datetime(2019, 3, 1)).collect())
    assert [y for _, y in got] == [4.0, 0.0, None]


def test_leaderboard_ranks_complete_models_only(spark):
    df = spark.createDataFrame(
        [("seasonal_naive", 40.0, 0), ("boosted_trees", 30.0, 0), ("auto_arima", 30.0, 0), ("pretrained_median", 10.0, 2)],
        "model string, wape double, n_missing_pred bigint")
    got = {r.model: (r.rank, r.delta_pct) for r in deliveries.leaderboard(df).collect()}
    assert got["auto_arima"] == (1, pytest.approx(-25.0))
    assert got["boosted_trees"] == (2, pytest.approx(-25.0))
    assert got["seasonal_naive"] == (3, 0.0)
    assert got["pretrained_median"][0] is None
