import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tripcast.operators import causal

CUT = dt.date(2019, 2, 2)


def daily(spark, rows):
    return spark.createDataFrame(rows, "ride_date date, borough string, total_trips bigint, avg_fare double")


def design_rows(spark, cells):
    """cells: {(treated, post): [log values]} -> design DataFrame."""
    rows = []
    for (t, p), values in cells.items():
        for i, v in enumerate(values):
            rows.append((dt.date(2019, 1, 10 + i) if not p else dt.date(2019, 2, 10 + i),
                         "T" if t else "C", 1, 1.0, p, t, float(v)))
    return spark.createDataFrame(
        rows, "ride_date date, borough string, total_trips bigint, avg_fare double, "
              "is_post_hike int, is_manhattan int, log_trips double")


def fit(spark, design):
    return causal.fit_cells(causal.did_cells(design).toPandas()).set_index("term")


def test_hand_worked_case(spark):
    cells = {(0, 0): [0.9, 1.1], (0, 1): [1.4, 1.6], (1, 0): [2.9, 3.1], (1, 1): [3.15, 3.35]}
    table = fit(spark, design_rows(spark, cells))
    assert table.loc["Intercept", "estimate"] == pytest.approx(1.0)
    assert table.loc["is_manhattan", "estimate"] == pytest.approx(2.0)
    assert table.loc["is_post_hike", "estimate"] == pytest.approx(0.5)
    row = table.loc["is_manhattan:is_post_hike"]
    assert row.estimate == pytest.approx(-0.25)
    assert row.std_err == pytest.approx(0.2)
    assert row.t == pytest.approx(-1.25)
    assert row.p == pytest.approx(0.279440, abs=1e-6)
    assert causal.effect_pct(row.estimate) == pytest.approx(-22.119922, abs=1e-6)


def test_matches_least_squares_on_uneven_cells(spark):
    rng = np.random.default_rng(7)
    cells = {(t, p): rng.normal(3 + t + 0.3 * p - 0.2 * t * p, 0.1, size=n)
             for (t, p), n in {(0, 0): 9, (0, 1): 5, (1, 0): 7, (1, 1): 11}.items()}
    table = fit(spark, design_rows(spark, cells))
    x, y = [], []
    for (t, p), values in cells.items():
        for v in values:
            x.append([1, t, p, t * p])
            y.append(v)
    x, y = np.array(x, float), np.array(y)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s2 = resid @ resid / (len(y) - 4)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    assert np.allclose(table["estimate"].to_numpy(), beta)
    assert np.allclose(table["std_err"].to_numpy(), se)
    # interval uses the 97.5% t quantile with N - 4 degrees of freedom
    half = (table["ci_high"] - table["ci_low"]) / 2 / table["std_err"]
    assert np.allclose(half, 2.048407, atol=1e-5)


def test_planted_ten_percent_drop_is_recovered(spark):
    rows = []
    rng = np.random.default_rng(3)
    for d in range(59):
        day = dt.date(2019, 1, 1) + dt.timedelta(days=d)
        trend = 1 + 0.002 * d
        post = day >= CUT
        for borough, base in (("Manhattan", 200000), ("Brooklyn", 20000)):
            level = base * trend * (0.9 if (post and borough == "Manhattan") else 1.0)
            rows.append((day, borough, int(level * math.exp(rng.normal(0, 0.01))), 12.0))
    design = causal.did_design(daily(spark, rows), "Manhattan", CUT)
    row = fit(spark, design).loc["is_manhattan:is_post_hike"]
    assert causal.effect_pct(row.estimate) == pytest.approx(-10.0, abs=1.0)


def test_design_flags_and_cutover_day(spark):
    rows = [(dt.date(2019, 2, 1), "Manhattan", 10, 1.0), (dt.date(2019, 2, 2), "Brooklyn", 20, 1.0)]
    out = sorted(causal.did_design(daily(spark, rows), "Manhattan", CUT).collect())
    assert [(r.is_post_hike, r.is_manhattan) for r in out] == [(0, 1), (1, 0)]
    assert out[0].log_trips == pytest.approx(math.log(10))


def test_non_positive_outcome_fails(spark):
    rows = [(dt.date(2019, 2, 1), "Manhattan", 0, 1.0)]
    with pytest.raises(Exception, match="must be positive"):
        causal.did_design(daily(spark, rows), "Manhattan", CUT).collect()


def test_empty_cell_fails(spark):
    cells = {(0, 0): [1.0, 1.1], (0, 1): [1.2, 1.3], (1, 0): [2.0, 2.1]}
    with pytest.raises(causal.DesignError, match="empty"):
        fit(spark, design_rows(spark, cells))


def test_too_few_rows_fails():
    cells = pd.DataFrame({"is_manhattan": [0, 0, 1, 1], "is_post_hike": [0, 1, 0, 1],
                          "n": [1, 1, 1, 1], "mean": [1.0, 2.0, 3.0, 4.0], "var": [0.0] * 4})
    with pytest.raises(causal.DesignError, match="more than 4"):
        causal.fit_cells(cells)


def test_trend_table_leaves_missing_days_null(spark):
    rows = [(dt.date(2019, 2, 1), "Manhattan", 10, 1.0), (dt.date(2019, 2, 2), "Manhattan", 11, 1.0),
            (dt.date(2019, 2, 2), "Brooklyn", 3, 1.0)]
    design = causal.did_design(daily(spark, rows), "Manhattan", CUT)
    out = sorted(causal.trend_table(design, {"m": "Manhattan", "b": "Brooklyn"}).collect())
    assert [(r.m, r.b, r.is_post_hike) for r in out] == [(10, None, 0), (11, 3, 1)]
