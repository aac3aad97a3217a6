"""Forecasts of zones, boroughs and all demand that agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import hierarchy, metrics, naive, panel
from tripcast.plans.common import HORIZON, SEASON, output_dir, report
from tripcast.plans.forecast_jobs import hourly_rollup
from tripcast.plans.model_jobs import boosted_forecast, boosted_forecasts
from tripcast.sources import read_zones
from tripcast.sources.tables import write_table

KEYS = ["unique_id", "ds"]


def level_scores(nodes: DataFrame, models: list[str]) -> dict[str, float]:
    """WAPE per level and model, by ``<level>_<model>``."""
    rows = nodes.groupBy("level").agg(*[metrics.wape_columns(forecast=m)[-1].alias(m) for m in models]).collect()
    return {f"{r['level']}_{m}": r[m] for r in rows for m in models}


def hierarchical_forecast_run(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Forecast the test week per zone and add it up to boroughs and the total; report WAPE per level."""
    dense = panel.fill_gaps(panel.to_panel(hourly_rollup(spark, catalog_dir)))
    nodes = forecast_levels(spark, dense, read_zones(spark, catalog_dir)).checkpoint()
    report("hierarchical_forecast_run", **level_scores(nodes, ["seasonal_naive", "boosted_trees"]))
    return nodes


def forecast_levels(spark: SparkSession, dense: DataFrame, zones: DataFrame, h: int = HORIZON) -> DataFrame:
    """Zone forecasts of the last ``h`` hours of a gap-filled panel, and their sums with the actuals."""
    split = panel.split_frame(dense, h).checkpoint()
    boosted, _ = boosted_forecast(spark, split)
    both = naive.seasonal_naive(split, h, SEASON).select(*KEYS, "seasonal_naive").join(boosted, KEYS, "left")
    scored = metrics.attach_actuals(both, split.where("is_test"))
    return hierarchy.level_sums(scored, zones, ["seasonal_naive", "boosted_trees", "y"])


def reconciled_forecast_run(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Forecast each level on its own, then move all forecasts as little as makes them add up.

    The result is stored; WAPE per level is reported before and after.
    """
    dense = panel.fill_gaps(panel.to_panel(hourly_rollup(spark, catalog_dir)))
    nodes = reconcile_levels(spark, dense, read_zones(spark, catalog_dir)).checkpoint()
    write_table(nodes, output_dir(spark, catalog_dir, "reconciled_forecasts"))
    report("reconciled_forecast_run", **level_scores(nodes, ["base", "reconciled"]))
    return nodes


def reconcile_levels(spark: SparkSession, dense: DataFrame, zones: DataFrame, h: int = HORIZON) -> DataFrame:
    """One boosted-tree model per level for the last ``h`` hours, reconciled by their errors in the ``h`` before.

    The errors come from models that saw only earlier hours, so the hours
    forecast never decide how far a forecast is trusted.
    """
    nodes = hierarchy.level_sums(dense, zones, ["y"])
    # A series id is the node's text behind a letter, since a null can't be one.
    uid = F.when(F.col("node").isNull(), "null").otherwise(F.concat(F.lit("="), "node")).alias("unique_id")
    series = nodes.select("level", uid, "ds", "y").checkpoint()
    at_level = [panel.split_frame(series.where(F.col("level") == level), h).checkpoint() for level in hierarchy.LEVELS]
    known = [panel.split_frame(split.where("NOT is_test").select(*KEYS, "y"), h).checkpoint() for split in at_level]
    forecasts = boosted_forecasts(spark, at_level + known)
    results = None
    for i, level in enumerate(hierarchy.LEVELS):
        past = metrics.attach_actuals(forecasts[len(at_level) + i], known[i].where("is_test"))
        error = F.pow(F.col("y") - F.col("boosted_trees"), 2)
        trust = past.select("unique_id", error.alias("e")).groupBy("unique_id").agg(hierarchy.whole_sum("e").alias("s"), F.count("*").alias("n"))
        base = forecasts[i].select(*KEYS, F.col("boosted_trees").alias("base"))
        rows = metrics.attach_actuals(base, at_level[i].where("is_test")).join(
            trust.select("unique_id", (F.col("s") / F.col("n")).alias("past_mse")), "unique_id", "left")
        node = F.when(F.col("unique_id") != "null", F.substring("unique_id", 2, 1 << 30))
        part = rows.select(F.lit(level).alias("level"), node.alias("node"), "ds", "base", "past_mse", "y")
        results = part if results is None else results.unionByName(part)
    return hierarchy.reconcile(results.checkpoint(), zones).select("level", "node", "ds", "base", "past_mse", "reconciled", "y")
