"""Automatic seasonal ARIMA per series, fitted inside ``applyInPandas``.

Each series is one group: its training history (bounded by the span of the
panel, not by data volume) is fitted and forecast in NumPy on an executor,
so thousands of series fit in parallel.  The model follows the automatic
procedure of Hyndman and Khandakar (2008) with a faster estimator:

* seasonal differencing ``D`` (0 or 1) when the seasonal strength of a
  classical decomposition is at least 0.64;
* non-seasonal differencing ``d`` (up to 2) while the KPSS level-stationarity
  statistic exceeds its 5% critical value 0.463;
* a stepwise search over ``p, q <= 3`` and ``P, Q <= 1`` (with or without a
  drift after one difference) by AICc over the same rows of the standardised
  series, so the unit of the data has no say; every candidate is estimated by
  the two-stage Hannan-Rissanen regression: a long autoregression supplies
  the innovations, then one least-squares fit gives the AR and MA
  coefficients (seasonal terms additive); non-stationary or non-invertible
  fits are rejected;
* fallbacks for short or constant series, and for fits whose forecast is not
  finite: seasonal naive, else the last value.

The chosen order or fallback is reported in ``arima_spec``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

KPSS_CRITICAL_5PCT = 0.463
SEASONAL_STRENGTH_MIN = 0.64


def seasonal_strength(y: np.ndarray, m: int) -> float:
    """Strength of seasonality, ``max(0, 1 - var(remainder) / var(seasonal + remainder))``."""
    n = len(y)
    if m < 2 or n < 2 * m:
        return 0.0
    if m % 2 == 0:
        kernel = np.r_[0.5, np.ones(m - 1), 0.5] / m
    else:
        kernel = np.ones(m) / m
    trend = np.convolve(y, kernel, mode="same")
    half = len(kernel) // 2
    trend[:half] = np.nan
    trend[n - half:] = np.nan
    detrended = y - trend
    pos = np.arange(n) % m
    means = np.array([np.nanmean(detrended[pos == i]) if np.any(~np.isnan(detrended[pos == i])) else 0.0
                      for i in range(m)])
    seasonal = (means - means.mean())[pos]
    remainder = detrended - seasonal
    ok = ~np.isnan(remainder)
    denom = np.var(detrended[ok])
    if denom <= 0:
        return 0.0
    return max(0.0, 1.0 - np.var(remainder[ok]) / denom)


def kpss_statistic(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Newey-West long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(np.floor(3 * np.sqrt(n) / 13))
    lrv = np.dot(e, e) / n
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1)) * np.dot(e[k:], e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float(np.dot(s, s) / (n * n * lrv))


def _lagged(v: np.ndarray, lag: int) -> np.ndarray:
    out = np.full(len(v), np.nan)
    if lag < len(v):
        out[lag:] = v[: len(v) - lag]
    return out


class _Fit:
    def __init__(self, order, coef, cols, sigma2, aicc, resid, x, const):
        self.order, self.coef, self.cols = order, coef, cols
        self.sigma2, self.aicc, self.resid, self.x, self.const = sigma2, aicc, resid, x, const


def _hannan_rissanen(x: np.ndarray, order, m: int, innov: np.ndarray, const: bool, first: int = 0):
    """Fit one candidate on the rows from ``first`` on; None when it can't be used."""
    p, q, P, Q = order
    cols, names = [], []
    for i in range(1, p + 1):
        cols.append(_lagged(x, i)); names.append(("ar", i))
    for i in range(1, P + 1):
        cols.append(_lagged(x, i * m)); names.append(("ar", i * m))
    for i in range(1, q + 1):
        cols.append(_lagged(innov, i)); names.append(("ma", i))
    for i in range(1, Q + 1):
        cols.append(_lagged(innov, i * m)); names.append(("ma", i * m))
    if const:
        cols.append(np.ones(len(x))); names.append(("c", 0))
    if not cols:
        resid = x - (x.mean() if const else 0.0)
        k = 1 + const
        sigma2 = float(np.mean(resid[first:] ** 2))
        n = len(x) - first
        aicc = n * np.log(max(sigma2, 1e-12)) + 2 * k + 2 * k * (k + 1) / max(n - k - 1, 1)
        return _Fit(order, np.array([]), [], sigma2, aicc, resid, x, const)
    design = np.column_stack(cols)
    ok = ~np.isnan(design).any(axis=1) & ~np.isnan(x)
    ok[:first] = False
    n = int(ok.sum())
    k = design.shape[1] + 1
    if n <= k + 1:
        return None
    coef, *_ = np.linalg.lstsq(design[ok], x[ok], rcond=None)
    if not (_stable(coef, names, "ar") and _stable(coef, names, "ma")):
        return None
    resid = np.full(len(x), np.nan)
    resid[ok] = x[ok] - design[ok] @ coef
    sigma2 = float(np.mean(resid[ok] ** 2))
    aicc = n * np.log(max(sigma2, 1e-12)) + 2 * k + 2 * k * (k + 1) / max(n - k - 1, 1)
    return _Fit(order, coef, names, sigma2, aicc, resid, x, const)


def _stable(coef: np.ndarray, names, kind: str) -> bool:
    """True when the AR (stationary) or MA (invertible) lag polynomial has all
    roots outside the unit circle."""
    lags = {lag: c for c, (k, lag) in zip(coef, names) if k == kind}
    if not lags:
        return True
    order = max(lags)
    poly = np.zeros(order + 1)
    poly[0] = 1.0
    for lag, c in lags.items():
        poly[lag] = -c if kind == "ar" else c
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _forecast_fit(fit: _Fit, innov: np.ndarray, h: int) -> np.ndarray:
    x = list(fit.x)
    e = list(np.nan_to_num(innov))
    n = len(fit.x)
    for step in range(h):
        t = n + step
        value = 0.0
        for c, (kind, lag) in zip(fit.coef, fit.cols):
            if kind == "ar":
                value += c * x[t - lag]
            elif kind == "ma":
                value += c * (e[t - lag] if t - lag < n else 0.0)
            else:
                value += c
        if not fit.cols and fit.const:
            value = float(np.mean(fit.x))
        x.append(value)
        e.append(0.0)
    return np.asarray(x[n:])


def _neighbours(order, seasonal: bool):
    p, q, P, Q = order
    steps = [(1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0), (1, 1, 0, 0), (-1, -1, 0, 0)]
    if seasonal:
        steps += [(0, 0, 1, 0), (0, 0, -1, 0), (0, 0, 0, 1), (0, 0, 0, -1)]
    for dp, dq, dP, dQ in steps:
        cand = (p + dp, q + dq, P + dP, Q + dQ)
        if 0 <= cand[0] <= 3 and 0 <= cand[1] <= 3 and 0 <= cand[2] <= 1 and 0 <= cand[3] <= 1:
            yield cand


def auto_arima(y: np.ndarray, h: int, m: int) -> tuple[np.ndarray, str]:
    """Forecast ``h`` steps of ``y`` with an automatically chosen seasonal ARIMA."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n == 0:
        return np.full(h, np.nan), "empty"
    if n < 8 or np.all(y == y[0]):
        return np.full(h, y[-1]), "last_value"
    D = 1 if seasonal_strength(y, m) >= SEASONAL_STRENGTH_MIN and n >= 3 * m else 0
    x = y[m:] - y[:-m] if D else y.copy()
    d = 0
    levels = [x]
    while d < 2 and len(x) > 8 and np.std(x) > 0 and kpss_statistic(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
        levels.append(x)
    seasonal = m > 1 and len(x) >= 3 * m
    # A mean is always fitted on an undifferenced series; after one
    # difference the constant is a drift and competes in the search.
    const_options = [True] if d + D == 0 else ([True, False] if d + D == 1 else [False])
    if np.std(x) == 0:
        fc = np.full(h, x[-1] if len(x) else 0.0) if d + D == 0 else np.zeros(h)
        spec = f"ARIMA(0,{d},0)(0,{D},0)[{m}] constant"
    else:
        unit = np.std(x)
        x = x / unit
        long_order = min(len(x) // 3, (m + 3) if seasonal else 10)
        ar_long = _hannan_rissanen(x, (max(long_order, 1), 0, 0, 0), m, np.zeros(len(x)), True)
        innov = ar_long.resid if ar_long is not None else np.zeros(len(x))
        innov = np.nan_to_num(innov)
        start = [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)] if seasonal else [(2, 2, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0)]
        first = max(3, m) if seasonal else min(3, len(x) // 2)
        tried: dict = {}

        def attempt(order, const):
            if (order, const) not in tried:
                tried[(order, const)] = _hannan_rissanen(x, order, m, innov, const, first)
            return tried[(order, const)]

        fits = [f for f in (attempt(o, c) for o in start for c in const_options) if f is not None]
        if not fits:
            return _fallback(y, h, m)
        best = min(fits, key=lambda f: f.aicc)
        improved = True
        while improved:
            improved = False
            for cand in _neighbours(best.order, seasonal):
                for c in const_options:
                    f = attempt(cand, c)
                    if f is not None and f.aicc < best.aicc:
                        best, improved = f, True
        fc = _forecast_fit(best, innov, h) * unit
        p, q, P, Q = best.order
        spec = f"ARIMA({p},{d},{q})({P},{D},{Q})[{m}]" + (" with constant" if best.const else "")
    for level in reversed(levels[:-1]):
        fc = level[-1] + np.cumsum(fc)
    if D:
        out = np.empty(h)
        for k in range(h):
            out[k] = fc[k] + (y[n - m + k] if k < m else out[k - m])
        fc = out
    if not np.all(np.isfinite(fc)):
        return _fallback(y, h, m)
    return fc, spec


def _fallback(y: np.ndarray, h: int, m: int) -> tuple[np.ndarray, str]:
    n = len(y)
    if n >= m:
        return np.array([y[n - m + (k % m)] for k in range(h)], dtype=float), "fallback_seasonal_naive"
    return np.full(h, y[-1], dtype=float), "fallback_last_value"


def forecast_group(h: int, m: int, name: str = "auto_arima"):
    """``applyInPandas`` function: one series' training rows in, ``h`` forecast rows out."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(dtype=float)
        fc, spec = auto_arima(y, h, m)
        last = pd.Timestamp(pdf["ds"].iloc[-1])
        return pd.DataFrame({
            "unique_id": pdf["unique_id"].iloc[0],
            "ds": [last + pd.Timedelta(hours=k) for k in range(1, h + 1)],
            name: fc.astype(float),
            "arima_spec": spec,
        })

    return run
