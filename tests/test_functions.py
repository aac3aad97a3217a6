import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripcast.functions import stats
from tripcast.functions.stats import t_quantile, t_two_sided_p
from tripcast.functions.time import hour_start, weekday
from tripcast.functions.values import add_sums, amount, exact_sum, is_positive, rounded_mean


def test_hour_start_keeps_wall_clock_across_daylight_saving(spark):
    df = spark.createDataFrame([("2019-03-10 02:30:00",), ("2019-11-03 01:59:59",)], "s string")
    out = df.select(hour_start(F.to_timestamp_ntz("s")).alias("h")).collect()
    assert [r.h for r in out] == [dt.datetime(2019, 3, 10, 2), dt.datetime(2019, 11, 3, 1)]


def test_weekday_monday_is_zero(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("2024-01-07 10:00:00",)], "s string")
    assert [r.w for r in df.select(weekday(F.to_timestamp_ntz("s")).alias("w")).collect()] == [0, 6]


def test_rounded_mean_is_exact_half_up(spark):
    df = spark.createDataFrame([(1.00,), (1.01,)], "x double")
    assert df.agg(rounded_mean("x").alias("m")).first().m == 1.01
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (0.005,)], "x double")
    # exact mean 0.15125 rounds to 0.15
    assert df.agg(rounded_mean("x").alias("m")).first().m == 0.15


def test_is_positive_excludes_null_nan_zero_and_negative(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-5.0,), (None,), (float("nan"),)], "x double")
    assert [r.p for r in df.select(is_positive("x").alias("p")).collect()] == [True, False, False, False, False]


def test_student_t_p_value_and_quantile():
    assert abs(stats.t_two_sided_p(-1.25, 4) - 0.279440) < 1e-6
    assert abs(stats.t_quantile(0.975, 4) - 2.776445) < 1e-6
    assert abs(stats.t_quantile(0.975, 1000) - 1.962339) < 1e-5
    assert stats.t_two_sided_p(0.0, 10) == 1.0
    assert math.isclose(stats.t_two_sided_p(2.0, 1), 0.295167, abs_tol=1e-6)


def test_student_t_matches_known_values():
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, rel=1e-14)
    assert [t_quantile(0.975, df) for df in (1, 2, 5, 114, 1000)] == pytest.approx(
        [12.7062047361747, 4.30265272974946, 2.57058183563631, 1.98099229798, 1.96233908082641], rel=1e-10)
    # For two and one degrees of freedom the tail has a closed form.
    for t in (1e-3, 0.7, 30.0, 1e6):
        root = math.sqrt(2 + t * t)
        assert t_two_sided_p(-t, 2) == pytest.approx(2 / (root * (root + t)), rel=1e-12)
        assert t_two_sided_p(t, 1) == pytest.approx(2 / math.pi * math.atan(1 / t), rel=1e-12)
    assert t_two_sided_p(math.inf, 9) == 0 and math.isnan(t_two_sided_p(math.nan, 9))


def test_infinite_values_make_only_their_own_mean_infinite(spark):
    df = spark.createDataFrame([("a", 1.5), ("a", math.inf), ("b", 2.0), ("a", math.inf)], "k string, x double")
    assert {r.k: r.m for r in df.groupBy("k").agg(rounded_mean("x").alias("m")).collect()} == {"a": math.inf, "b": 2.0}
    parts = df.groupBy("k", "x").agg(exact_sum("x").alias("s"))
    assert {r.k: r.s for r in parts.groupBy("k").agg(amount(add_sums("s")).alias("s")).collect()} == {"a": math.inf, "b": 2.0}
