"""Many training windows of one panel, and hours that are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.time import add_hours
from tripcast.operators.panel import DS, UID, Y


def weeks_to_test(dense: DataFrame, h: int, min_history: int) -> DataFrame:
    """The adjoining test windows of ``h`` hours that leave enough history: ``window``, ``test_start``, ``test_end``.

    They are counted back from the last hour of the gap-filled panel; window 1
    is the earliest.
    """
    bounds = dense.agg(F.min(DS).alias("lo"), F.max(DS).alias("hi"))
    hours = F.timestamp_diff("HOUR", F.col("lo"), F.col("hi")) + 1
    n = F.floor((hours - min_history) / h).cast("int")
    listed = bounds.where(n >= 1).select("hi", n.alias("n"), F.explode(F.sequence(F.lit(1), n)).alias("window"))
    behind = (F.col("n") - F.col("window")) * h
    return listed.select("window", add_hours("hi", 1 - h - behind).alias("test_start"), add_hours("hi", -behind).alias("test_end"))


def expanding_windows(dense: DataFrame, weeks: DataFrame) -> DataFrame:
    """The panel once per test window, cut off at its end, with ``window`` and series ids of its own.

    ``weeks`` has one row per window, so the panel is read once and copied to
    the windows that know it.  An id is ``<window>:<unique_id>``.
    """
    known = dense.join(F.broadcast(weeks), dense[DS] <= weeks["test_end"])
    return known.select("window", F.concat_ws(":", "window", UID).alias(UID), DS, Y)


def with_hours_to_come(dense: DataFrame, h: int) -> DataFrame:
    """The panel with the ``h`` hours after each series' last one, ``y`` null.

    Held out like a test week, they make every forecaster train on all known
    hours and forecast the next ones.
    """
    last = dense.groupBy(UID).agg(F.max(DS).alias("last"))
    coming = last.select(UID, F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"), "last").select(
        UID, add_hours("last", F.col("step")).alias(DS), F.lit(None).cast("bigint").alias(Y))
    return dense.select(UID, DS, Y).unionByName(coming)


def best_model(scores: list, fallback: str = "seasonal_naive") -> str:
    """The model with the lowest ``wape``, ties by name; one with a missing forecast can't win."""
    complete = [(s["wape"], s["model"].encode(), s["model"]) for s in scores if s["n_missing_pred"] == 0]
    return min(complete)[-1] if complete else fallback
