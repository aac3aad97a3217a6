"""Forecasts of zones, boroughs and the total that add up.

Rows have ``level`` ('zone', 'borough' or 'total'), ``node`` (the zone id as
text, the borough, or 'all') and ``ds``.  Zones without a borough, and zones
missing from the lookup, together form the borough null, so boroughs always
add up to the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators.panel import DS, UID
from tripcast.sources.dimensions import bounded_broadcast

LEVELS = ("zone", "borough", "total")
TOTAL = "all"


def whole_sum(c) -> Column:
    """Sum that is null if one of the values is (an aggregate expression)."""
    return F.when(F.count(c) == F.count("*"), F.sum(c))


def attach_boroughs(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows of zones (``unique_id``) with their ``borough``."""
    lookup = zones.select(F.col("location_id").cast("string").alias(UID), "borough")
    return rows.join(bounded_broadcast(lookup), UID, "left")


def level_sums(rows: DataFrame, zones: DataFrame, values: list[str]) -> DataFrame:
    """Zone rows (``unique_id``, ``ds``) and their sums per borough and over all.

    Boroughs are summed from zones and the total from boroughs.  A sum is null
    if a value below it is.
    """
    at_zones = attach_boroughs(rows, zones)
    boroughs = at_zones.groupBy("borough", DS).agg(*[whole_sum(v).alias(v) for v in values])
    total = boroughs.groupBy(DS).agg(*[whole_sum(v).alias(v) for v in values])
    node = lambda df, level, name: df.select(F.lit(level).alias("level"), name.alias("node"), DS, *values)
    return (
        node(at_zones, "zone", F.col(UID))
        .unionByName(node(boroughs, "borough", F.col("borough")))
        .unionByName(node(total, "total", F.lit(TOTAL)))
    )


def reconcile(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reconciled``: the forecasts closest to ``base`` that add up at every hour.

    Squared changes are divided by ``1 + past_mse``, so a node that was often
    wrong moves more.  On a tree this least-squares problem needs no matrix.
    Going up, a borough's own forecast and the sum of its zones are averaged,
    each weighted by how sure it is, and the total likewise.  Going down, what
    a level still lacks is spread over its nodes in proportion to how unsure
    each one is.  If a node's ``base`` or ``past_mse`` is null, so is
    every result of that hour.
    """
    known = F.col("base").isNotNull() & F.col("past_mse").isNotNull()
    sized = nodes.withColumn("v", 1 + F.col("past_mse")).withColumn(
        "whole", F.min(F.when(known, 1).otherwise(0)).over(Window.partitionBy(DS)) == 1)
    at = lambda level: sized.where(F.col("level") == level)
    at_zones = attach_boroughs(at("zone").withColumnRenamed("node", UID), zones)

    # Sums below and own forecasts: (s, u) and (base, v) are values with their variances.
    below = at_zones.groupBy(DS, "borough").agg(F.sum("base").alias("s"), F.sum("v").alias("u"))
    own = at("borough").select(DS, F.col("node").alias("borough"), "base", "v")
    joined = below.join(own, (below[DS] == own[DS]) & below["borough"].eqNullSafe(own["borough"])).drop(own[DS]).drop(own["borough"])
    mean, variance = _combined("s", "u", "base", "v")
    boroughs = joined.select(DS, "borough", "s", "u", mean.alias("m"), variance.alias("w"))
    top = boroughs.groupBy(DS).agg(F.sum("m").alias("s"), F.sum("w").alias("u")).join(at("total").select(DS, "base", "v"), DS)
    total = top.select(DS, F.col("s").alias("total_s"), F.col("u").alias("total_u"), _combined("s", "u", "base", "v")[0].alias("total"))
    share = lambda value, part, whole, lacking: F.col(value) + F.col(part) / F.col(whole) * lacking
    boroughs = boroughs.join(total, DS).withColumn("borough_value", share("m", "w", "total_u", F.col("total") - F.col("total_s")))

    values = boroughs.select(F.col(DS).alias("hour"), F.col("borough").alias("name"), "s", "u", "borough_value")
    spread = at_zones.join(values, (F.col(DS) == F.col("hour")) & F.col("borough").eqNullSafe(F.col("name")))
    results = (
        spread.select(F.lit("zone").alias("level"), F.col(UID).alias("node"), DS, share("base", "v", "u", F.col("borough_value") - F.col("s")).alias("r"))
        .unionByName(boroughs.select(F.lit("borough").alias("level"), F.col("borough").alias("node"), DS, F.col("borough_value").alias("r")))
        .unionByName(total.select(F.lit("total").alias("level"), F.lit(TOTAL).alias("node"), DS, F.col("total").alias("r")))
    )
    results = results.select(F.col("level").alias("_level"), F.col("node").alias("_node"), F.col(DS).alias("_ds"), "r")
    same = (F.col("level") == F.col("_level")) & F.col("node").eqNullSafe(F.col("_node")) & (F.col(DS) == F.col("_ds"))
    return sized.join(results, same).select(*nodes.columns, F.when(F.col("whole"), F.col("r")).alias("reconciled"))


def _combined(a: str, a_variance: str, b: str, b_variance: str) -> tuple[Column, Column]:
    """Two estimates of one number, averaged by their certainty, and the variance of the result."""
    u, v = F.col(a_variance), F.col(b_variance)
    return (F.col(a) * v + F.col(b) * u) / (u + v), u * v / (u + v)
