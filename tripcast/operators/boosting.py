"""Global boosted-tree forecaster: MLlib fit, recursive multi-step forecast.

One ``GBTRegressor`` is fit on the lag and calendar features of all series.
Forecasting ``h`` steps ahead is recursive: the forecast of step ``k`` feeds
the lags of later steps, never a test actual.  Chaining ``h`` Spark
``transform`` calls would run ``h`` jobs and grow the plan; instead the fitted
ensemble is read once from its saved form (node arrays, bounded in size by
``maxIter * 2^(maxDepth + 1)``), broadcast, and every task steps its series
through the horizon with vectorised NumPy, keeping only the last
``max(lags)`` values of each series.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.features import feature_names
from tripcast.operators.panel import DS, UID, Y
from tripcast.sources.tables import remove_own_path


def fit_global(
    features: DataFrame,
    lags: tuple[int, ...] = (1, 24, 168),
    n_trees: int = 100,
    seed: int = 42,
    max_depth: int = 5,
    step_size: float = 0.05,
    min_rows_per_leaf: int = 20,
    max_bins: int = 32,
    checkpoint_every: int = 20,
) -> GBTRegressionModel:
    """Fit one boosted-tree regressor on the features of every series.

    MLlib fits each tree to twice the residual, so a step size of 0.05 acts
    like a learning rate of 0.1 on the residual.  The learner checkpoints its
    running predictions every ``checkpoint_every`` trees (into the session's
    checkpoint folder), so a lost executor never replays the whole ensemble.
    """
    assembler = VectorAssembler(inputCols=feature_names(lags), outputCol="features")
    train = assembler.transform(features).select(
        "features", F.col(Y).cast("double").alias("label")
    )
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", maxIter=n_trees, seed=seed,
        maxDepth=max_depth, stepSize=step_size, minInstancesPerNode=min_rows_per_leaf,
        maxBins=max_bins, checkpointInterval=checkpoint_every,
    )
    return gbt.fit(train)


class TreeEnsemble:
    """Node arrays of a fitted tree ensemble, evaluated on NumPy matrices."""

    def __init__(self, trees: list[dict[str, np.ndarray]], weights: np.ndarray):
        self.trees = trees
        self.weights = weights

    @classmethod
    def from_model(cls, spark: SparkSession, model: GBTRegressionModel, scratch: str) -> "TreeEnsemble":
        """Read the node table of a fitted model from its saved form."""
        path = os.path.join(scratch, f"gbt-{uuid.uuid4().hex}")
        model.write().save(path)
        try:
            return cls._read_saved(spark, path, model)
        finally:
            remove_own_path(spark, path)

    @classmethod
    def _read_saved(cls, spark: SparkSession, path: str, model: GBTRegressionModel) -> "TreeEnsemble":
        nodes = spark.read.parquet(os.path.join(path, "data")).select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("prediction"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        ).toPandas()
        trees = []
        for _, t in nodes.sort_values(["treeID", "id"]).groupby("treeID", sort=True):
            size = int(t["id"].max()) + 1
            arr = {k: np.zeros(size, dtype=np.int64) for k in ("left", "right", "feature")}
            arr["threshold"] = np.zeros(size)
            arr["prediction"] = np.zeros(size)
            idx = t["id"].to_numpy()
            arr["left"][idx] = t["left"].to_numpy()
            arr["right"][idx] = t["right"].to_numpy()
            arr["feature"][idx] = np.where(t["left"].to_numpy() >= 0, t["feature"].fillna(0).to_numpy(), 0)
            arr["threshold"][idx] = t["threshold"].fillna(0.0).to_numpy()
            arr["prediction"][idx] = t["prediction"].to_numpy()
            trees.append(arr)
        return cls(trees, np.asarray(model.treeWeights, dtype=float))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Weighted sum of leaf values; a row goes left when ``x[f] <= threshold``.

        Without trees there is no forecast.
        """
        out = np.zeros(x.shape[0]) if self.trees else np.full(x.shape[0], np.nan)
        rows = np.arange(x.shape[0])
        for w, t in zip(self.weights, self.trees):
            node = np.zeros(x.shape[0], dtype=np.int64)
            while True:
                internal = t["left"][node] >= 0
                if not internal.any():
                    break
                go_left = x[rows, t["feature"][node]] <= t["threshold"][node]
                nxt = np.where(go_left, t["left"][node], t["right"][node])
                node = np.where(internal, nxt, node)
            out += w * t["prediction"][node]
        return out


def series_tails(split_rows: DataFrame, h: int, depth: int) -> DataFrame:
    """Per series with training rows: newest training ds, training size and the
    last ``depth`` training values, oldest first (bounded by the largest lag)."""
    train_rank = F.col("rn") - F.lit(h)
    tail = split_rows.where((train_rank >= 1) & (train_rank <= depth))
    return tail.groupBy(UID).agg(
        F.max(DS).alias("last_ds"),
        F.max("n_train").alias("n_train"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(DS, F.col(Y).cast("double").alias("v")))),
            lambda s: s["v"],
        ).alias("tail"),
    )


def recursive_forecast(
    spark: SparkSession, ensemble: TreeEnsemble, tails: DataFrame, h: int,
    lags: tuple[int, ...] = (1, 24, 168), name: str = "boosted_trees",
) -> DataFrame:
    """Step every series ``h`` hours ahead, feeding forecasts back into the lags."""
    shared = spark.sparkContext.broadcast(ensemble)
    depth = max(lags)
    lag_list = list(lags)

    def forecast_batches(batches):
        model = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            b = len(pdf)
            hist = np.full((b, depth + h), np.nan)
            for i, tail in enumerate(pdf["tail"]):
                values = np.asarray(tail, dtype=float)[-depth:]
                hist[i, depth - len(values):depth] = values
            last = pd.to_datetime(pdf["last_ds"]).to_numpy()
            out_ds, out_v = [], []
            for k in range(1, h + 1):
                pos = depth + k - 1
                ds = last + np.timedelta64(k, "h")
                stamp = pd.DatetimeIndex(ds)
                x = np.column_stack(
                    [hist[:, pos - lag] for lag in lag_list]
                    + [stamp.hour.to_numpy(float), stamp.dayofweek.to_numpy(float)]
                )
                ok = ~np.isnan(x).any(axis=1)
                pred = np.full(b, np.nan)
                if ok.any():
                    pred[ok] = model.predict(x[ok])
                hist[:, pos] = pred
                out_ds.append(ds)
                out_v.append(pred)
            yield pd.DataFrame({
                UID: np.repeat(pdf[UID].to_numpy(), h),
                DS: np.stack(out_ds, axis=1).reshape(-1),
                name: np.stack(out_v, axis=1).reshape(-1),
            })

    schema = f"{UID} string, {DS} timestamp_ntz, {name} double"
    out = tails.select(UID, "last_ds", "tail").mapInPandas(forecast_batches, schema)
    return out.select(UID, DS, F.when(~F.isnan(name), F.col(name)).alias(name))
