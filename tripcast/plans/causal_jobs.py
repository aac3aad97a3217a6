"""Surcharge-impact jobs: DiD design, coefficients, effect, trend and per-change runs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.config import python_workers_can_import, work_dir
from tripcast.functions.values import add_sums, amount, nan_to_null
from tripcast.operators import causal, demand, shifts
from tripcast.operators.synthetic_control import synthetic_control
from tripcast.plans.common import CONTROL, CUTOVER, FEBRUARY, JANUARY, STUDY_END, TREATED, output_dir, report
from tripcast.plans.demand_jobs import build_daily_table
from tripcast.sources import read_interventions, read_trips, read_zones
from tripcast.sources.tables import write_table

COEFFICIENTS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
    ]
)


def design(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """DiD design over the stored daily treated/control demand table."""
    return causal.did_design(build_daily_table(spark, catalog_dir), TREATED, CUTOVER)


def did_design(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Daily borough demand with is_post_hike, is_manhattan and log_trips."""
    return design(spark, catalog_dir)


def coefficient_table(spark: SparkSession, design_df: DataFrame) -> pd.DataFrame:
    """Fit the DiD regression; only the four cell statistics reach the driver."""
    cells = causal.did_cells(design_df).toPandas()
    return causal.fit_cells(cells)


def did_coefficients(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Estimate, standard error, t, p and 95% interval of the four DiD terms."""
    table = coefficient_table(spark, design(spark, catalog_dir))
    return spark.createDataFrame(table[COEFFICIENTS.fieldNames()], COEFFICIENTS)


def did_effect(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Interaction estimate as the percent change in treated demand."""
    table = coefficient_table(spark, design(spark, catalog_dir))
    row = table[table["term"] == causal.INTERACTION].iloc[0]
    out = pd.DataFrame([dict(estimate=row.estimate, std_err=row.std_err, p=row.p,
                             effect_pct=causal.effect_pct(row.estimate))])
    return spark.createDataFrame(out, "estimate double, std_err double, p double, effect_pct double")


def trend(design_df: DataFrame) -> DataFrame:
    return causal.trend_table(
        design_df, {"manhattan_trips": TREATED, "brooklyn_trips": CONTROL}
    ).select("ride_date", "manhattan_trips", "brooklyn_trips", causal.POST)


def did_trend(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Daily treated and control trips side by side, marked before/after the cutover."""
    return trend(design(spark, catalog_dir))


def causal_did_analysis(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """From raw trips: daily table, design, coefficients, trend and percent effect.

    Stores the daily table, the coefficient table and the trend table, and
    returns the interaction row with its percent effect and observation count.
    """
    design_df = design(spark, catalog_dir)
    table = coefficient_table(spark, design_df)
    coefficients = spark.createDataFrame(table[COEFFICIENTS.fieldNames()], COEFFICIENTS)
    write_table(coefficients.coalesce(1), output_dir(spark, catalog_dir, "did_coefficients"))
    write_table(trend(design_df).coalesce(1), output_dir(spark, catalog_dir, "did_trend"))
    row = table[table["term"] == causal.INTERACTION].iloc[0]
    report("causal_did_analysis", estimate=row.estimate, p=row.p, n_obs=int(row.n_obs))
    out = pd.DataFrame([dict(
        estimate=row.estimate, std_err=row.std_err, t=row.t, p=row.p,
        ci_low=row.ci_low, ci_high=row.ci_high,
        effect_pct=causal.effect_pct(row.estimate), n_obs=int(row.n_obs),
    )])
    return spark.createDataFrame(
        out,
        "estimate double, std_err double, t double, p double, ci_low double, "
        "ci_high double, effect_pct double, n_obs bigint",
    )


PER_INTERVENTION = T.StructType(
    [
        T.StructField("intervention_id", T.LongType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("effect_pct", T.DoubleType()),
    ]
)


def _fit_one(cells: pd.DataFrame) -> pd.DataFrame:
    iid = int(cells["intervention_id"].iloc[0])
    n_obs = int(cells["n"].sum())
    try:
        table = causal.fit_cells(cells)
    except causal.DesignError:
        return pd.DataFrame([dict(intervention_id=iid, n_obs=n_obs, status="invalid",
                                  estimate=None, std_err=None, p=None, effect_pct=None)])
    row = table[table["term"] == causal.INTERACTION].iloc[0]
    return pd.DataFrame([dict(
        intervention_id=iid, n_obs=n_obs, status="ok", estimate=float(row.estimate),
        std_err=float(row.std_err), p=float(row.p), effect_pct=causal.effect_pct(row.estimate),
    )])


def intervention_roles(zones: DataFrame, interventions: DataFrame) -> DataFrame:
    """(intervention, borough, treated flag, cutover) rows for every group in a study.

    A null control means every other non-null borough; those boroughs come
    from the zone lookup, a fixed dimension, so every role is resolved by an
    equi-join against the daily table.
    """
    boroughs = zones.where(F.col("borough").isNotNull()).agg(F.collect_set("borough")).scalar()
    base = interventions.select("intervention_id", "treated_borough", "control_borough", "effective_date")
    treated = base.select("intervention_id", F.col("treated_borough").alias("borough"),
                          F.lit(1).alias(causal.TREATED), "effective_date")
    named = base.where(F.col("control_borough").isNotNull()).select(
        "intervention_id", F.col("control_borough").alias("borough"),
        F.lit(0).alias(causal.TREATED), "effective_date")
    others = base.where(F.col("control_borough").isNull()).select(
        "intervention_id",
        F.explode(F.array_except(boroughs, F.array("treated_borough"))).alias("borough"),
        F.lit(0).alias(causal.TREATED), "effective_date")
    return treated.unionByName(named).unionByName(others)


def did_per_intervention(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """DiD estimate of every listed price change, each with its own groups and cutover."""
    zones = read_zones(spark, catalog_dir)
    daily = demand.daily_demand(read_trips(spark, catalog_dir), zones, [JANUARY, FEBRUARY])
    return intervention_effects(spark, daily, zones, read_interventions(spark, catalog_dir))


def intervention_effects(spark: SparkSession, daily: DataFrame, zones: DataFrame, interventions: DataFrame) -> DataFrame:
    """One row per intervention, estimated on the daily trips of its boroughs."""
    python_workers_can_import(spark)
    roles = intervention_roles(zones, interventions)
    rows = daily.join(roles, "borough", "inner")
    design_rows = rows.select(
        "intervention_id", causal.TREATED,
        (F.col("ride_date") >= F.col("effective_date")).cast("int").alias(causal.POST),
        F.when(F.col("total_trips") > 0, F.ln(F.col("total_trips").cast("double"))).alias(causal.OUTCOME),
    )
    cells = causal.did_cells(design_rows, by=["intervention_id"])
    fits = cells.groupBy("intervention_id").applyInPandas(_fit_one, PER_INTERVENTION)
    everyone = interventions.select("intervention_id")
    return everyone.join(fits, "intervention_id", "left").select(
        "intervention_id",
        F.coalesce(F.col("n_obs"), F.lit(0).cast("bigint")).alias("n_obs"),
        F.coalesce(F.col("status"), F.lit("invalid")).alias("status"),
        "estimate", "std_err", "p", "effect_pct",
    )


def did_event_study(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Effect of the surcharge week by week, to check that demand moved alike before it.

    Two rows per calendar week reach the driver.
    """
    table = causal.fit_event_study(causal.event_weeks(design(spark, catalog_dir), CUTOVER).toPandas())
    return spark.createDataFrame(
        table.drop(columns="t"),
        "week int, estimate double, std_err double, p double, ci_low double, ci_high double",
    )


def surcharge_elasticity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Percent change in trips per percent change in price, for every listed price change.

    The price before a change is the mean fare of the treated borough's trips
    up to the day before it.
    """
    work_dir(spark)
    zones, interventions = read_zones(spark, catalog_dir), read_interventions(spark, catalog_dir)
    daily = demand.borough_day_sums(read_trips(spark, catalog_dir), zones, [JANUARY, FEBRUARY]).checkpoint()
    effects = intervention_effects(spark, daily, zones, interventions).select("intervention_id", "status", "effect_pct")
    treated = interventions.select(
        "intervention_id", F.col("treated_borough").alias("borough"), "effective_date")
    fares = (
        daily.join(treated, "borough").where(F.col("ride_date") < F.col("effective_date"))
        .groupBy("intervention_id")
        .agg((amount(add_sums("fare_sum")) / F.sum("total_trips")).alias("mean_fare_before"))
    )
    surcharges = interventions.select("intervention_id", nan_to_null("surcharge_amount").alias("surcharge"))
    priced = surcharges.join(effects, "intervention_id").join(fares, "intervention_id", "left").withColumn(
        "price_change_pct", 100 * F.col("surcharge") / F.col("mean_fare_before"))
    elasticity = F.when(F.col("price_change_pct") != 0, F.col("effect_pct") / F.col("price_change_pct"))
    return priced.select(
        "intervention_id", "status", "effect_pct", "mean_fare_before", "price_change_pct", elasticity.alias("elasticity"))


LAST_DAY = STUDY_END.date() - dt.timedelta(days=1)


def synthetic_control_per_intervention(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Effect of every listed price change against a mix of boroughs that followed the treated one before.

    The weight of each borough in each mix is stored beside the result.
    """
    work_dir(spark)
    python_workers_can_import(spark)
    daily = demand.daily_demand(read_trips(spark, catalog_dir), read_zones(spark, catalog_dir), [JANUARY, FEBRUARY])
    effects = synthetic_control(daily, read_interventions(spark, catalog_dir), JANUARY, LAST_DAY).checkpoint()
    write_table(effects.select("intervention_id", F.inline("weights")), output_dir(spark, catalog_dir, "synthetic_control_weights"))
    return effects.drop("weights")


def demand_shift_search(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The day on which each borough's share of daily trips shifted most."""
    work_dir(spark)
    daily = demand.daily_demand(read_trips(spark, catalog_dir), read_zones(spark, catalog_dir), [JANUARY, FEBRUARY])
    return shifts.shift_search(daily.checkpoint())


def surcharge_route_effect(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Change in trips between every two boroughs after the surcharge, against routes that don't pay it."""
    trips, zones = read_trips(spark, catalog_dir), read_zones(spark, catalog_dir)
    return shifts.route_effect(trips, zones, [JANUARY, FEBRUARY], CUTOVER, LAST_DAY, charged=TREATED)
