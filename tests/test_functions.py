import datetime as dt
import math

from pyspark.sql import functions as F

from vendra.functions import distance_km, elapsed_hours, month_index, pct, r2, sunday_week, whole_hours


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_r2_rounds_halves_away_from_zero(spark):
    assert one(spark, r2(F.lit(1.005))) == 1.01
    assert one(spark, r2(F.lit(-2.675))) == -2.68
    assert one(spark, r2(F.lit(26.665))) == 26.67


def test_pct_is_null_on_zero_or_null_denominator(spark):
    assert one(spark, pct(F.lit(1.0), F.lit(0.0))) is None
    assert one(spark, pct(F.lit(1.0), F.lit(None).cast("double"))) is None
    assert one(spark, pct(F.lit(40.0), F.lit(150.0))) == 26.67


def test_sunday_weeks(spark):
    days = ["2022-01-01", "2022-01-02", "2023-01-01", "2024-12-31"]
    got = [one(spark, sunday_week(F.to_date(F.lit(d)))) for d in days]
    assert got == [0, 1, 1, 52]


def test_distances(spark):
    lat1, lon1, lat2, lon2 = 35.1174, -89.9711, 41.8369, -87.6847
    p1, p2 = math.radians(lat1), math.radians(lat2)
    x = math.cos(p1) * math.cos(p2) * math.cos(math.radians(lon2) - math.radians(lon1)) + math.sin(p1) * math.sin(p2)
    d = one(spark, distance_km(F.lit(lon1), F.lit(lat1), F.lit(lon2), F.lit(lat2)))
    assert abs(d - 6371 * math.acos(x)) < 1e-9
    assert abs(d - 773.142) < 0.01
    eq = one(spark, distance_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)))
    assert abs(eq - 111.195) < 0.001
    assert one(spark, distance_km(F.lit(10.0), F.lit(0.08), F.lit(10.0), F.lit(0.08))) == 0.0


def test_durations(spark):
    a = F.lit(dt.datetime(2024, 1, 1, 0, 0, 0))
    b = F.lit(dt.datetime(2024, 1, 1, 1, 30, 0))
    c = F.lit(dt.datetime(2024, 1, 2, 0, 0, 0))
    assert one(spark, elapsed_hours(b, a)) == 1.5
    assert one(spark, whole_hours(b, a)) == 1.0
    assert one(spark, elapsed_hours(c, b)) == 22.5
    assert one(spark, whole_hours(c, b)) == 22.0
    assert one(spark, whole_hours(a, b)) == -1.0


def test_month_index(spark):
    assert one(spark, month_index(F.to_date(F.lit("2024-03-01")), F.to_date(F.lit("2023-11-01")))) == 4
