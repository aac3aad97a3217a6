"""Batch inference with a pretrained probabilistic forecaster; no training.

The caller supplies ``load_forecaster``, a zero-argument function that returns
a callable ``forecaster(contexts, h, n_samples, seeds) -> array`` of shape
``(series, n_samples, h)``.  It is loaded once per task inside
``mapInPandas``, so model weights are read by executors, never shipped from
the driver, and each Arrow batch of series is forecast in one call.  A
forecaster may declare ``context_length``; only that many of the newest
values are passed, as the model cannot look further back.

Sampling is seeded per series from its id, so results do not depend on how
series are spread over partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators.panel import DS, UID, Y


class SeasonalCycleSampler:
    """A deterministic sampler that needs no weights: path ``j`` repeats the
    ``j``-th most recent full season of the context (cycling when the context
    holds fewer seasons); a context shorter than one season repeats its last
    value.  Its per-hour median is a robust seasonal median forecast."""

    def __init__(self, season: int = 24, context_length: int | None = None):
        self.season = season
        self.context_length = context_length

    def __call__(self, contexts: list[np.ndarray], h: int, n_samples: int, seeds: np.ndarray) -> np.ndarray:
        m = self.season
        out = np.empty((len(contexts), n_samples, h))
        for i, ctx in enumerate(contexts):
            ctx = np.asarray(ctx, dtype=float)
            cycles = len(ctx) // m
            if cycles == 0:
                out[i] = ctx[-1] if len(ctx) else np.nan
                continue
            for j in range(n_samples):
                c = j % cycles
                season = ctx[len(ctx) - (c + 1) * m: len(ctx) - c * m]
                out[i, j] = np.resize(season, h)
        return out


def default_forecaster() -> SeasonalCycleSampler:
    return SeasonalCycleSampler()


def series_seed(uid: str, seed: int) -> int:
    return (zlib.crc32(uid.encode()) ^ seed) & 0x7FFFFFFF


def sample_paths(
    histories: DataFrame,
    load_forecaster: Callable[[], Callable] = default_forecaster,
    h: int = 168,
    n_samples: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Long sample paths ``(unique_id, sample_id, ds, value)`` for every series.

    ``histories`` has one row per series: ``unique_id``, ``last_ds`` and
    ``history`` (training values, oldest first).
    """

    def infer(batches):
        model = load_forecaster()
        limit = getattr(model, "context_length", None)
        for pdf in batches:
            if pdf.empty:
                continue
            contexts = [np.asarray(v, dtype=float)[-limit:] if limit else np.asarray(v, dtype=float)
                        for v in pdf["history"]]
            seeds = np.array([series_seed(u, seed) for u in pdf[UID]])
            paths = np.asarray(model(contexts, h, n_samples, seeds), dtype=float)
            b = len(pdf)
            last = pd.to_datetime(pdf["last_ds"]).to_numpy()
            steps = np.arange(1, h + 1).astype("timedelta64[h]")
            ds = (last[:, None] + steps[None, :])
            yield pd.DataFrame({
                UID: np.repeat(pdf[UID].to_numpy(), n_samples * h),
                "sample_id": np.tile(np.repeat(np.arange(1, n_samples + 1, dtype=np.int32), h), b),
                DS: np.repeat(ds[:, None, :], n_samples, axis=1).reshape(-1),
                "value": paths.reshape(-1),
            })

    schema = f"{UID} string, sample_id int, {DS} timestamp_ntz, value double"
    # Spread series over one partition per core: inference is CPU-heavy and
    # small inputs would otherwise be coalesced into a single task.
    parts = max(histories.sparkSession.sparkContext.defaultParallelism, 1)
    spread = histories.select(UID, "last_ds", "history").repartition(parts, UID)
    return spread.mapInPandas(infer, schema)


def histories_from_split(split_rows: DataFrame, h: int) -> DataFrame:
    """Training history per series as one ordered array (model context)."""
    train = split_rows.where(F.col("rn") > F.lit(h))
    return train.groupBy(UID).agg(
        F.max(DS).alias("last_ds"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(DS, F.col(Y).cast("double").alias("v")))),
            lambda s: s["v"],
        ).alias("history"),
    )


def path_quantile(paths: DataFrame, q: float = 0.5, name: str = "pretrained_median") -> DataFrame:
    """Interpolated quantile over sample paths per series and hour."""
    return paths.groupBy(UID, DS).agg(F.percentile(F.col("value"), q).alias(name))
