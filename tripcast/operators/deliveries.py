"""Delivered forecasts: typed load, quarantine, latest-run store and scoring.

Outside model runs deliver point forecasts keyed by (run, series, hour) and
probabilistic runs deliver sample paths.  A series id is valid only as the
canonical decimal text of a known zone ('161', not '161.0', ' 161' or
'0161'); other rows are quarantined with a reason.  The latest-run store
keeps, per (model, series, hour), the forecast of the newest run, where newer
means a later ``created_at`` and then a larger ``run_id``.  Choosing the
newest row is a ``max`` over a struct, which Spark aggregates map-side, so
merging deliveries is associative, commutative and idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.time import ntz
from tripcast.functions.values import nan_to_null
from tripcast.sources.dimensions import bounded_broadcast

CANONICAL_ID = r"^(0|[1-9][0-9]*)\z"
NOT_CANONICAL = "not_canonical_id"
UNKNOWN_ZONE = "unknown_zone"
KEY = ["model", "unique_id", "ds"]


def canonical_zone(uid: str = "unique_id") -> Column:
    """Zone number of a canonical id, null when the text is not canonical or too large."""
    c = F.col(uid)
    return F.when(c.rlike(CANONICAL_ID), c.try_cast("bigint"))


def with_validation(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_id`` (valid rows) and ``reason`` (rejected rows, else null).

    The zone lookup is a small dimension; it is broadcast once its row count
    is checked, so a series id that holds a large share of the rows never
    concentrates in one shuffle partition.
    """
    ids = bounded_broadcast(zones.select(F.col("location_id").alias("_zone")).distinct())
    tagged = rows.withColumn("_num", canonical_zone())
    joined = tagged.join(ids, tagged["_num"] == ids["_zone"], "left")
    reason = (
        F.when(~F.coalesce(F.col("unique_id").rlike(CANONICAL_ID), F.lit(False)), F.lit(NOT_CANONICAL))
        .when(F.col("_zone").isNull(), F.lit(UNKNOWN_ZONE))
    )
    return joined.withColumn("reason", reason).withColumn(
        "zone_id", F.when(F.col("reason").isNull(), F.col("_zone"))
    ).drop("_num", "_zone")


def typed_forecasts(runs: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid forecast rows, exact copies collapsed, NaN forecasts as null."""
    valid = with_validation(runs, zones).where(F.col("reason").isNull())
    return valid.select(
        "run_id", "model", "unique_id", "zone_id", "ds",
        nan_to_null("forecast").alias("forecast"), "created_at",
    ).dropDuplicates()


def quarantined_forecasts(runs: DataFrame, zones: DataFrame) -> DataFrame:
    """Rejected rows as stored, copies kept, with the reason."""
    return with_validation(runs, zones).where(F.col("reason").isNotNull()).select(
        "run_id", "model", "unique_id", "ds", "forecast", "created_at", "reason"
    )


def latest_forecasts(typed: DataFrame) -> DataFrame:
    """Per model, series and hour, the row of the newest run (later created_at, then larger run_id).

    A null forecast of the newest run stays null.
    """
    newest = F.max(F.struct("created_at", "run_id", "forecast")).alias("w")
    return typed.groupBy(*KEY).agg(newest).select(
        *KEY, F.col("w.forecast").alias("forecast"), F.col("w.run_id").alias("run_id"),
        F.col("w.created_at").alias("created_at"),
    )


def merge_latest(store: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into a latest-run store: new keys inserted, older runs replaced."""
    cols = KEY + ["forecast", "run_id", "created_at"]
    return latest_forecasts(store.select(*cols).unionByName(delivery.select(*cols)))


def delivery_report(runs: DataFrame, zones: DataFrame) -> DataFrame:
    """Per run: rows, copies, rejected rows, missing forecasts, series and hours covered.

    One aggregate collapses identical rows with their multiplicity, a second
    folds them per run; NaN groups with NaN as Spark normalises it in keys.
    """
    checked = with_validation(runs, zones)
    distinct_rows = checked.groupBy(*runs.columns, "reason").agg(F.count(F.lit(1)).alias("copies"))
    valid = F.col("reason").isNull()
    missing = F.col("forecast").isNull() | F.isnan(F.col("forecast"))
    return distinct_rows.groupBy("run_id").agg(
        F.max("model").alias("model"),
        F.max("created_at").alias("created_at"),
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_copies"),
        F.coalesce(F.sum(F.when(~valid, F.col("copies"))), F.lit(0)).cast("bigint").alias("n_invalid"),
        F.count(F.when(valid & missing, 1)).cast("bigint").alias("n_missing"),
        F.count_distinct(F.when(valid, F.col("unique_id"))).cast("bigint").alias("n_series"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def score_against(forecasts: DataFrame, hourly: DataFrame, start, end) -> DataFrame:
    """Attach the actual trips of the zone a series names, at the forecast hour.

    ``y`` is the zone's hourly trips as double, 0 for an hour without trips
    inside ``[start, end)``, and null outside that span.
    """
    actual = hourly.select(
        F.col("pickup_zone_id").alias("_zone"), F.col("pickup_hour").alias("_hour"),
        F.col("total_trips").cast("double").alias("_trips"),
    )
    keyed = forecasts.withColumn("_num", canonical_zone())
    joined = keyed.join(
        actual, (keyed["_num"] == actual["_zone"]) & (keyed["ds"] == actual["_hour"]), "left"
    )
    inside = (F.col("ds") >= ntz(start)) & (F.col("ds") < ntz(end))
    y = F.when(inside, F.coalesce(F.col("_trips"), F.lit(0.0)))
    return joined.withColumn("y", y).drop("_num", "_zone", "_hour", "_trips")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (run, series, sample path, hour).

    The de-duplication aggregates map-side, so even a group of copies that
    holds a large share of all rows collapses before any shuffle.
    """
    return samples.dropDuplicates(["run_id", "unique_id", "ds", "sample_id"])


def path_median(samples: DataFrame) -> DataFrame:
    """Interpolated median of the sample paths per run, series and hour.

    Copies (same run, series, sample and hour) count once; a group then holds
    at most one value per sample path.
    """
    value = nan_to_null("value")
    return distinct_samples(samples).groupBy("run_id", "unique_id", "ds").agg(
        F.median(value).alias("median"),
        F.count(value).cast("bigint").alias("n_samples"),
    )


def path_intervals(samples: DataFrame, levels: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Interpolated quantiles of the sample paths per run, series and hour.

    Same de-duplication as :func:`path_median`; one ``percentile`` call
    returns every level.
    """
    group = ["run_id", "unique_id", "ds"]
    value = nan_to_null("value")
    q = distinct_samples(samples).groupBy(*group).agg(
        F.percentile(value, list(levels)).alias("_q"), F.count(value).cast("bigint").alias("n_samples")
    )
    names = [f"q{round(level * 100):02d}" for level in levels]
    return q.select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "n_samples")


def leaderboard(by_model: DataFrame, baseline: str = "seasonal_naive") -> DataFrame:
    """Rank models by WAPE with the change relative to the baseline model.

    ``delta_pct = 100 * (wape / baseline wape - 1)``; models with missing
    forecasts are not ranked.  The input has one row per model, so the
    baseline's WAPE is read with a window over that small table instead of a
    second evaluation of the scoring plan.
    """
    every_model = Window.partitionBy()
    base = F.max(F.when(F.col("model") == F.lit(baseline), F.col("wape"))).over(every_model)
    complete = F.col("n_missing_pred") == 0
    order = Window.partitionBy(complete).orderBy("wape", "model")
    usable = base.isNotNull() & (base != 0)
    delta = F.when(usable, F.when(F.col("model") == F.lit(baseline), F.lit(0.0))
                   .otherwise(F.lit(100.0) * (F.col("wape") / base - 1)))
    return by_model.select(
        "model", "wape", delta.alias("delta_pct"), "n_missing_pred",
        F.when(complete, F.row_number().over(order)).alias("rank"),
    )


def lead_time_forecasts(typed: DataFrame, starts: DataFrame, lead_days: range) -> DataFrame:
    """The newest forecast of each model, series and hour that was in hand a number of days before.

    ``starts`` has each run's first hour (``run_id``, ``started``), which
    stands for the time it was made.  A run counts for ``lead_days`` if it
    started at least that many days before the hour.  One conditional maximum
    per lead time picks the latest start, then the later ``created_at``, then
    the larger ``run_id``, so runs and hours are never paired up.  A null
    forecast that wins stays null; keys without a run drop.
    """
    rows = typed.join(bounded_broadcast(starts), "run_id")
    age = F.timestamp_diff("HOUR", F.col("started"), F.col("ds"))
    run = F.struct("started", "created_at", "run_id", "forecast")
    winners = rows.groupBy(*KEY).agg(*[F.max(F.when(age >= 24 * d, run)).alias(f"_{d}") for d in lead_days])
    by_lead = F.array(*[F.struct(F.lit(d).alias("lead_days"), F.col(f"_{d}").alias("run")) for d in lead_days])
    return winners.select(*KEY, F.inline(by_lead)).where(F.col("run").isNotNull()).select(
        *KEY, "lead_days", F.col("run.forecast").alias("forecast"))


def sorted_paths(samples: DataFrame) -> DataFrame:
    """The path values per run, series and hour in ascending order, null and NaN left out.

    A group holds one value per sample path of a run, so its array stays small.
    """
    return distinct_samples(samples).groupBy("run_id", "unique_id", "ds").agg(
        F.array_sort(F.collect_list(nan_to_null("value"))).alias("paths"))


def ranked_probability_score(paths: Column, y: Column) -> Column:
    """Mean distance of the sorted ``paths`` to ``y`` less half their mean distance to each other.

    In sorted order, the distances of all pairs add up to a weighted sum of
    the values, so no pair is formed.
    """
    m = F.size(paths)
    add = lambda total, x: total + x
    to_actual = F.aggregate(F.transform(paths, lambda x: F.abs(x - y)), F.lit(0.0), add)
    weighted = F.transform(paths, lambda x, i: x * (2 * i + 1 - m))
    return to_actual / m - F.aggregate(weighted, F.lit(0.0), add) / (m * m)


def inside_band(paths: Column, y: Column, low: int = 1, high: int = 9) -> Column:
    """Whether ``y`` lies from the ``low`` to the ``high`` tenth of the sorted ``paths``, both ends included.

    A tenth between two values is interpolated; comparing ten times the
    distances keeps whole values on the border inside.
    """
    def side(tenths: int) -> Column:
        """Ten times the distance from that tenth of the paths to ``y``."""
        place = (F.size(paths) - 1) * tenths
        at = F.floor(place / 10).cast("int")
        below, above = F.get(paths, at), F.coalesce(F.get(paths, at + 1), F.get(paths, at))
        return 10 * (y - below) - (place % 10) * (above - below)

    return (side(low) >= 0) & (side(high) <= 0)


def path_scores(scored: DataFrame) -> DataFrame:
    """Per run, how well the spread of its paths fits the actual trips.

    ``scored`` has ``run_id``, ``paths`` and ``y``.  ``crps_pct`` is the
    ranked probability score as a percentage of all actual trips, the measure
    that equals WAPE for a single path; ``coverage_pct`` is the share of
    actuals in the band between the first and the last tenth.
    """
    usable = (F.size("paths") > 0) & F.col("y").isNotNull()
    score = F.when(usable, ranked_probability_score(F.col("paths"), F.col("y")))
    covered = F.when(usable, inside_band(F.col("paths"), F.col("y")).cast("int"))
    total, actual = F.coalesce(F.sum(score), F.lit(0.0)), F.coalesce(F.sum("y"), F.lit(0.0))
    return scored.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.size("paths") == 0).alias("n_missing"),
        total.alias("sum_crps"),
        actual.alias("sum_actual"),
        F.when(actual == 0, F.lit(0.0)).otherwise(100 * total / actual).alias("crps_pct"),
        (100 * F.avg(covered)).alias("coverage_pct"),
    )
