"""Synthetic control: a weighted mix of other groups that moved like the treated one before a change."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Decides between mixes that fit equally well: the most even one wins.
EVENNESS = 1e-9

RESULT = (
    "intervention_id long, status string, n_donors int, pre_rmse double, effect_pct double, "
    "weights array<struct<borough: string, weight: double>>"
)


def mix_weights(donors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``donors``, none negative and adding up to 1, that come closest to ``target``.

    Starting from the best single donor, the donor that would lower the error
    most joins the mix, and donors whose weight would turn negative leave it,
    until no change helps.
    """
    n = donors.shape[1]
    products = donors.T @ donors
    products += np.eye(n) * EVENNESS * max(np.trace(products), 1e-300) / n
    aims = donors.T @ target
    weights = np.zeros(n)
    weights[np.argmin(np.diag(products) - 2 * aims)] = 1.0
    mixed = weights > 0
    for _ in range(100 * n):
        slope = products @ weights - aims
        # All donors in the mix share one slope once it is the best for them.
        level = slope[mixed].mean()
        best = np.argmin(np.where(mixed, np.inf, slope))
        if mixed.all() or slope[best] >= level - 1e-12 * np.abs(aims).max():
            return weights
        mixed[best] = True
        while True:
            own = np.flatnonzero(mixed)
            system = np.ones((len(own) + 1, len(own) + 1))
            system[:-1, :-1], system[-1, -1] = products[np.ix_(own, own)], 0.0
            step = np.linalg.solve(system, [*aims[own], 1.0])[:-1]
            if (step > 0).all():
                weights[:] = 0.0
                weights[own] = step
                break
            out = step <= 0
            part = (weights[own][out] / (weights[own][out] - step[out])).min()
            moved = weights[own] + part * (step - weights[own])
            moved[out & (moved <= 1e-15)] = 0.0
            moved[np.argmin(np.where(out, moved, np.inf))] = 0.0
            weights[own], mixed[own] = moved, moved > 0
    return weights


def estimate(series: pd.DataFrame, treated: str, change: dt.date) -> dict:
    """Effect of a change from daily ``series``, one column per borough and one row per day."""
    invalid = dict(status="invalid", n_donors=None, pre_rmse=None, effect_pct=None, weights=None)
    earlier = series.index < change
    if treated not in series or not earlier.any() or earlier.all():
        return invalid
    level = series[earlier].mean()
    used = level.index[level > 0]
    donors = used.drop(treated, errors="ignore")
    if treated not in used or donors.empty:
        return invalid
    scaled = series[used] / level[used]
    weights = mix_weights(scaled.loc[earlier, donors].to_numpy(), scaled.loc[earlier, treated].to_numpy())
    mix = scaled[donors].to_numpy() @ weights
    gap = scaled[treated].to_numpy() - mix
    after = mix[~earlier].sum()
    if not after > 0:
        return invalid
    return dict(
        status="ok", n_donors=len(donors), pre_rmse=float(np.sqrt(np.mean(gap[earlier] ** 2))),
        effect_pct=float(100 * gap[~earlier].sum() / after),
        weights=[dict(borough=b, weight=float(w)) for b, w in zip(donors, weights)],
    )


def synthetic_control(daily: DataFrame, interventions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Effect of every listed price change against its own mix of boroughs, and the mix.

    ``daily`` has ``ride_date``, ``borough`` and ``total_trips``; a day
    without a row counts as 0.  Each change is estimated in a task of its own
    from one row per day and borough.  A change that can't be estimated gets
    the status ``invalid`` and null numbers.
    """
    days = pd.Index(pd.date_range(first, last).date)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counted = rows.dropna(subset=["borough"])
        series = counted.pivot_table(index="ride_date", columns="borough", values="total_trips", aggfunc="sum")
        series = series.reindex(days).fillna(0.0).astype(float)
        one = rows.iloc[0]
        return pd.DataFrame([dict(intervention_id=key[0], **estimate(series, one["treated_borough"], one["effective_date"]))])

    trips = daily.where(F.col("borough").isNotNull()).agg(F.collect_list(F.struct("ride_date", "borough", "total_trips"))).scalar()
    listed = interventions.select("intervention_id", "treated_borough", "effective_date", F.inline_outer(trips))
    return listed.groupBy("intervention_id").applyInPandas(fit, RESULT)
