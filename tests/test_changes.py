"""Price changes, shifts, rolling features, path scores, lead times and CSV text; all input is made up."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.helpers import panel_df, trip, trips_df
from tripcast.operators import deliveries, demand, features, shifts
from tripcast.operators.synthetic_control import estimate, mix_weights, synthetic_control
from tripcast.plans.demand_jobs import zone_lookup_from_csv
from tripcast.sources import schemas
from tripcast.sources.tables import write_csv

D0 = dt.date(2019, 1, 1)
H0 = dt.datetime(2019, 1, 1)
day = lambda k: D0 + dt.timedelta(days=k)
hour = lambda k: H0 + dt.timedelta(hours=k)
DAILY = "ride_date date, borough string, total_trips long"


def test_mix_weights_recover_planted_ones_and_beat_any_other_mix():
    rng = np.random.default_rng(1)
    donors = rng.uniform(0.5, 1.5, (30, 5))
    planted = np.array([0.6, 0.0, 0.3, 0.0, 0.1])
    assert mix_weights(donors, donors @ planted) == pytest.approx(planted, abs=1e-6)
    target = rng.uniform(0.5, 1.5, 30)
    weights = mix_weights(donors, target)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    error = lambda w: ((donors @ w - target) ** 2).sum()
    assert all(error(weights) <= error(w) + 1e-9 for w in rng.dirichlet(np.full(5, 0.3), 3000))
    # Equal donors share their weight.
    assert mix_weights(donors[:, [0, 0, 0]], donors[:, 0]) == pytest.approx([1 / 3] * 3, abs=1e-6)


def test_synthetic_control_finds_the_effect_and_marks_what_it_cannot_estimate(spark):
    rng = np.random.default_rng(2)
    a, b = rng.integers(50, 150, 20), rng.integers(50, 150, 20)
    treated = (a + b) * np.where(np.arange(20) < 12, 1.0, 1.5)
    rows = [(day(k), n, int(v)) for n, ys in (("A", a * 10), ("B", b * 10), ("T", treated * 10), (None, a)) for k, v in enumerate(ys)]
    rows += [(day(15), "late", 5)]
    changes = [(1, "T", day(12)), (2, "t ", day(12)), (3, "T", D0), (4, "T", day(20)), (5, "late", day(12))]
    listed = spark.createDataFrame(changes, "intervention_id long, treated_borough string, effective_date date")
    got = {r.intervention_id: r for r in synthetic_control(spark.createDataFrame(rows, DAILY), listed, D0, day(19)).collect()}
    assert {i: r.status for i, r in got.items()} == {1: "ok", 2: "invalid", 3: "invalid", 4: "invalid", 5: "invalid"}
    assert (got[1].n_donors, got[1].effect_pct) == (2, pytest.approx(50, abs=1e-4)) and got[1].pre_rmse < 1e-6
    assert {w.borough for w in got[1].weights} == {"A", "B"} and got[2].effect_pct is None
    alone = pd.DataFrame({"T": [1.0, 2.0]}, index=[day(0), day(1)])
    assert estimate(alone, "T", day(1))["status"] == "invalid"


def test_shift_is_found_on_its_day_as_by_trying_each_day(spark):
    rng = np.random.default_rng(3)
    a = np.r_[rng.integers(40, 50, 17), rng.integers(60, 70, 13)]
    trips = {"A": a, None: rng.integers(90, 110, 30), "C": np.where(np.arange(30) == 4, 3, 0)}
    rows = [(day(k), n, int(v)) for n, ys in trips.items() for k, v in enumerate(ys) if v]
    got = {r.borough: r for r in shifts.shift_search(spark.createDataFrame(rows, DAILY)).collect()}
    total = sum(trips.values())
    assert got["A"].shift_date == day(17)
    for name, ys in trips.items():
        share = 100 * ys / total
        rest = {k: ((share[:k] - share[:k].mean()) ** 2).sum() + ((share[k:] - share[k:].mean()) ** 2).sum() for k in range(7, 24)}
        best = min(rest, key=rest.get)
        assert got[name].shift_date == day(best)
        assert got[name].explained == pytest.approx(1 - rest[best] / ((share - share.mean()) ** 2).sum())
        assert (got[name].share_before, got[name].share_after) == (pytest.approx(share[:best].mean()), pytest.approx(share[best:].mean()))
    steady = spark.createDataFrame([(day(k), n, 5) for k in range(30) for n in "AB"], DAILY)
    short = spark.createDataFrame([(day(k), n, k + 1) for k in range(13) for n in "AB"], DAILY)
    for df in (steady, short):
        assert [tuple(r)[1:] for r in shifts.shift_search(df).collect()] == [(None,) * 4] * 2


def test_rolling_features_cover_hours_not_rows(spark):
    values = {k: 7 if k < 10 else k % 5 for k in range(40) if k != 20}
    got = features.rolling_features(panel_df(spark, [("a", hour(k), v) for k, v in values.items()]), (3, 10)).collect()
    for r in got:
        k = int((r.ds - H0).total_seconds() // 3600)
        for span in (3, 10):
            past = [values[i] for i in range(k - span, k) if i in values]
            want = (np.mean(past), np.std(past, ddof=1)) if len(past) == span else (None, None)
            assert (r[f"mean_{span}"], r[f"std_{span}"]) == (want if want[0] is None else pytest.approx(want))
    assert {r.std_10 for r in got if r.ds == hour(10)} == {0.0}


def test_newest_forecast_in_hand_equals_a_search_through_all_runs(spark):
    rng = np.random.default_rng(5)
    started = {run: 24 * int(rng.integers(0, 6)) for run in range(12)}
    made = {run: hour(int(rng.integers(0, 3))) for run in started}
    rows = [(run, "m", "1", 1, hour(s + k), None if run == 3 else float(run * 1000 + k), made[run]) for run, s in started.items() for k in range(168)]
    typed = spark.createDataFrame(rows, "run_id long, model string, unique_id string, zone_id long, ds timestamp_ntz, forecast double, created_at timestamp_ntz")
    starts = spark.createDataFrame([(run, hour(s)) for run, s in started.items()], "run_id long, started timestamp_ntz")
    want = {}
    for lead in range(7):
        for run, *_, ds, forecast, created in rows:
            if hour(started[run]) + dt.timedelta(days=lead) <= ds:
                key = (ds, lead)
                want[key] = max(want.get(key, ()), (started[run], created, run, forecast))
    got = deliveries.lead_time_forecasts(typed, starts, range(7)).collect()
    assert {(r.ds, r.lead_days): r.forecast for r in got} == {key: best[-1] for key, best in want.items()}


def test_path_scores_equal_their_definition(spark):
    rng = np.random.default_rng(6)
    groups = [(1, sorted(rng.integers(0, 9, m).astype(float).tolist()), float(y)) for m, y in [(5, 4), (20, 8), (11, 0), (2, 3), (11, 5)]]
    groups += [(1, [], 2.0), (1, [3.0], None), (2, [3.0], 7.0), (3, [0.0] * 9 + [10.0] * 2, 10.0), (4, [], None)]
    got = {r.run_id: r for r in deliveries.path_scores(spark.createDataFrame(groups, "run_id long, paths array<double>, y double")).collect()}
    crps = inside = 0
    for _, x, y in groups[:5]:
        x = np.array(x)
        crps += np.abs(x - y).mean() - np.abs(x[:, None] - x).mean() / 2
        inside += np.quantile(x, 0.1) - 1e-9 <= y <= np.quantile(x, 0.9) + 1e-9
    assert tuple(got[1])[1:] == (7, 1, pytest.approx(crps), 22.0, pytest.approx(100 * crps / 22), pytest.approx(20 * inside))
    assert tuple(got[2])[1:] == (1, 0, 4.0, 7.0, pytest.approx(400 / 7), 0.0)
    assert got[3].coverage_pct == 100.0 and tuple(got[4])[1:] == (1, 1, 0.0, 0.0, 0.0, None)


def test_csv_keeps_every_character_and_bad_ids_fail_a_count(spark, scratch):
    odd = ["", None, " both sides ", 'a "quoted", text', "back\\slash\\", "two\nlines", "\r\n", "N/A", "007", '"', "Ünïcödé", "#", "\t", ",", '\\"', "null"]
    rows = [(i, text, odd[-i], None) for i, text in enumerate(odd)]
    write_csv(spark.createDataFrame(rows, schemas.ZONES).coalesce(1), f"{scratch}/zones")
    assert sorted(tuple(r) for r in zone_lookup_from_csv(spark, f"{scratch}/zones").collect()) == rows
    for i, ids in enumerate(([1, 1], [1, None])):
        write_csv(spark.createDataFrame([(k, "x", "y", "z") for k in ids], schemas.ZONES), f"{scratch}/bad{i}")
        with pytest.raises(Exception, match="location_id must be non-null and unique"):
            zone_lookup_from_csv(spark, f"{scratch}/bad{i}").count()


def test_route_effect_compares_with_routes_that_do_not_pay(spark):
    zones = spark.createDataFrame([(1, "M", None, None), (2, "B", None, None), (3, None, None, None)], schemas.ZONES)
    pairs = {(1, 2): (4, 2), (2, 2): (2, 4), (3, 3): (2, 2), (2, 1): (0, 3), (9, 1): (5, 5)}
    rows = [trip(hour(24 * late), zone=a, do_location_id=b) for (a, b), n in pairs.items() for late in (0, 1) for _ in range(n[late])]
    got = shifts.route_effect(trips_df(spark, rows), zones, [D0], day(1), day(2), charged="M").collect()
    free = (6 / 2) / 4
    want = {("M", "B"): (True, 4.0, 1.0, -75.0, 100 * (0.25 / free - 1)), ("B", "B"): (False, 2.0, 2.0, 0.0, 100 * (1 / free - 1)),
            (None, None): (False, 2.0, 1.0, -50.0, 100 * (0.5 / free - 1)), ("B", "M"): (True, 0.0, 1.5, None, None)}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}


def test_an_infinite_fare_leaves_other_cells_alone(spark):
    rows = [trip(hour(0), fare=np.inf), trip(hour(0), fare=2), trip(hour(1), fare=3), trip(hour(1), zone=5, distance=np.inf)]
    got = {(r.pickup_hour, r.pickup_zone_id): (r.avg_fare, r.avg_distance) for r in demand.hourly_demand(trips_df(spark, rows), [D0]).collect()}
    assert got == {(hour(0), 161): (np.inf, 1.0), (hour(1), 161): (3.0, 1.0), (hour(1), 5): (10.0, np.inf)}
