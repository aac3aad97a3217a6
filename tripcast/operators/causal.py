"""Difference-in-differences (DiD) on daily group demand.

The regression ``log_trips ~ treated + post + treated:post`` is saturated: its
four coefficients are functions of the four cell means of ``log_trips`` and
its classical standard errors are functions of the cell sizes and the pooled
within-cell variance.  Spark computes those sufficient statistics with one
aggregate (``count``, ``avg`` and ``var_pop`` per cell); only four rows per
regression ever leave the executors, and the small closed-form solve runs in
plain Python (on the driver for one regression, inside ``applyInPandas`` for
one regression per intervention).
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.stats import t_quantile, t_two_sided_p

TREATED, POST, OUTCOME = "is_manhattan", "is_post_hike", "log_trips"
INTERACTION = f"{TREATED}:{POST}"
TERMS = ["Intercept", TREATED, POST, INTERACTION]


class DesignError(ValueError):
    """The data cannot identify the difference-in-differences effect."""


def did_design(
    daily: DataFrame,
    treated_group: str,
    cutover: dt.date,
    group: str = "borough",
    day: str = "ride_date",
    trips: str = "total_trips",
) -> DataFrame:
    """Add treated and post-cutover indicators and the log outcome.

    The cutover day itself is post.  A non-positive or null outcome fails the
    job with a clear error instead of producing a null log.
    """
    outcome = F.col(trips)
    bad = outcome.isNull() | (outcome <= 0)
    guarded = F.when(
        bad,
        F.raise_error(F.concat(
            F.lit(f"did_design: {trips} must be positive to take its log; got "),
            F.coalesce(outcome.cast("string"), F.lit("null")),
            F.lit(" on "), F.col(day).cast("string"),
        )).cast("double"),
    ).otherwise(F.ln(outcome.cast("double")))
    return daily.select(
        "*",
        (F.col(day) >= F.lit(cutover)).cast("int").alias(POST),
        F.coalesce(F.col(group) == F.lit(treated_group), F.lit(False)).cast("int").alias(TREATED),
        guarded.alias(OUTCOME),
    )


def did_cells(design: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Sufficient statistics of the four treated-by-post cells (per ``by`` group)."""
    return design.groupBy(*by, TREATED, POST).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(OUTCOME).alias("mean"),
        F.var_pop(OUTCOME).alias("var"),
    )


def fit_cells(cells: pd.DataFrame, level: float = 0.95) -> pd.DataFrame:
    """Coefficient table from the four cells: estimate, std_err, t, p, interval.

    Raises :class:`DesignError` when a cell is empty or there are at most four
    observations.
    """
    stats = {}
    for row in cells.itertuples(index=False):
        stats[(int(getattr(row, TREATED)), int(getattr(row, POST)))] = row
    missing = [c for c in [(0, 0), (0, 1), (1, 0), (1, 1)] if c not in stats or stats[c].n == 0]
    if missing:
        raise DesignError(f"difference-in-differences needs all four treated-by-post cells; empty: {missing}")
    n_obs = int(sum(stats[c].n for c in stats))
    if n_obs <= 4:
        raise DesignError(f"difference-in-differences needs more than 4 observations, got {n_obs}")
    m = {c: float(stats[c].mean) for c in stats}
    size = {c: float(stats[c].n) for c in stats}
    ss_within = sum(float(stats[c].var) * size[c] for c in stats)
    dof = n_obs - 4
    s2 = ss_within / dof
    estimates = [
        m[(0, 0)],
        m[(1, 0)] - m[(0, 0)],
        m[(0, 1)] - m[(0, 0)],
        m[(1, 1)] - m[(1, 0)] - m[(0, 1)] + m[(0, 0)],
    ]
    inv = {c: 1.0 / size[c] for c in size}
    variances = [
        s2 * inv[(0, 0)],
        s2 * (inv[(1, 0)] + inv[(0, 0)]),
        s2 * (inv[(0, 1)] + inv[(0, 0)]),
        s2 * sum(inv.values()),
    ]
    return pd.DataFrame([
        dict(term=term, **_inference(est, var, dof, level), n_obs=n_obs)
        for term, est, var in zip(TERMS, estimates, variances)
    ])


def _inference(estimate: float, variance: float, dof: int, level: float) -> dict:
    """Standard error, t, p and interval of one coefficient."""
    se, q = math.sqrt(variance), t_quantile(0.5 + level / 2.0, dof)
    t = estimate / se if se > 0 else (math.copysign(math.inf, estimate) if estimate else math.nan)
    return dict(estimate=estimate, std_err=se, t=t, p=t_two_sided_p(t, dof),
                ci_low=estimate - q * se, ci_high=estimate + q * se)


def event_weeks(design: DataFrame, cutover: dt.date, day: str = "ride_date") -> DataFrame:
    """Size, mean and variance of the outcome per week from the cutover and group."""
    week = F.floor(F.datediff(F.col(day), F.lit(cutover)) / 7).cast("int")
    return design.groupBy(week.alias("week"), TREATED).agg(
        F.count(F.lit(1)).alias("n"), F.avg(OUTCOME).alias("mean"), F.var_pop(OUTCOME).alias("var")
    )


def fit_event_study(cells: pd.DataFrame, level: float = 0.95) -> pd.DataFrame:
    """Treated less control in every week, relative to the week before the cutover.

    ``cells`` come from :func:`event_weeks`.  With an indicator per week and
    group the regression is saturated, so cell means give its coefficients.
    Weeks that lack a group are left out.
    """
    both = cells[cells.groupby("week")["n"].transform("size") == 2]
    n_obs, n_weeks = int(both["n"].sum()), both["week"].nunique()
    dof = n_obs - 2 * n_weeks
    if -1 not in set(both["week"]):
        raise DesignError("event study needs treated and control days in the week before the cutover")
    if dof <= 0:
        raise DesignError(f"event study needs more than {2 * n_weeks} observations for {n_weeks} weeks, got {n_obs}")
    s2 = float((both["var"] * both["n"]).sum()) / dof
    mean = both.pivot(index="week", columns=TREATED, values="mean")
    gap = mean[1] - mean[0]
    spread = (1.0 / both["n"]).groupby(both["week"]).sum()
    return pd.DataFrame([
        dict(week=int(week), **_inference(float(gap[week] - gap[-1]), s2 * float(spread[week] + spread[-1]), dof, level))
        for week in gap.index if week != -1
    ], columns=["week", "estimate", "std_err", "t", "p", "ci_low", "ci_high"])


def effect_pct(estimate: float) -> float:
    """Percent change implied by a log-scale coefficient: ``100 * (e^b - 1)``."""
    return 100.0 * math.expm1(estimate)


def trend_table(design: DataFrame, groups: dict[str, str], day: str = "ride_date",
                group: str = "borough", trips: str = "total_trips") -> DataFrame:
    """Daily outcome of each named group side by side, with the post flag.

    ``groups`` maps an output column to the group value it shows; a group
    without a row on a day gives null, never 0.
    """
    return design.groupBy(day).agg(
        *[F.max(F.when(F.col(group) == F.lit(value), F.col(trips))).alias(name)
          for name, value in groups.items()],
        F.max(POST).alias(POST),
    )
