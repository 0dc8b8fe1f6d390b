"""Column rules checked on small rows built here."""

from decimal import Decimal

from pyspark.sql import functions as F

from smogline.functions import aqi as rules


def _one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_pm25_to_aqi_examples(spark):
    values = [0.0, 5.0, 12.05, 35.5, 38.5, 150.5, 999.0, None, -1.0, -999.0]
    got = _one_col(spark, values, "double", rules.pm25_to_aqi)
    assert got == [0, 21, 51, 101, 108, 201, 500, None, None, None]


def test_pm25_to_aqi_is_monotone_and_bounded(spark):
    values = [i / 20 for i in range(0, 12000)]
    got = _one_col(spark, values, "double", rules.pm25_to_aqi)
    assert all(0 <= a <= 500 for a in got)
    assert all(a <= b for a, b in zip(got, got[1:]))


def test_pm25_to_aqi_matches_python_rounding(spark):
    # Python's round() is the definition: nearest integer, exact halves to even.
    values = [i / 7 for i in range(0, 3600)]
    got = _one_col(spark, values, "double", rules.pm25_to_aqi)

    def expected(x):
        for bound, inclusive, c_lo, c_hi, a_lo, a_hi in rules.PM25_SEGMENTS:
            if (x <= bound) if inclusive else (x < bound):
                return round((a_hi - a_lo) / (c_hi - c_lo) * (x - c_lo) + a_lo)
        return 500

    assert got == [expected(x) for x in values]


def test_aqi_category_edges(spark):
    values = [Decimal("50.0"), Decimal("50.1"), Decimal("300.0"), Decimal("300.1"), None]
    got = _one_col(spark, values, "decimal(10,1)", rules.aqi_category)
    assert got == ["Good", "Moderate", "Very Unhealthy", "Hazardous", "Hazardous"]


def test_pm25_category_groups(spark):
    values = ["5.0", "12.0", "12.1", "35.4", "35.5", "55.4", "55.5", "150.4", "150.5", "250.5", "999.0"]
    got = _one_col(spark, [Decimal(v) for v in values] + [None], "decimal(10,2)", rules.pm25_category)
    assert got == [
        "Good", "Good", "Moderate", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy for Sensitive Groups",
        "Unhealthy", "Unhealthy", "Very Unhealthy", "Hazardous", "Hazardous", None,
    ]


def test_risk_score_examples(spark):
    values = [Decimal(v) for v in ["40.0", "50.0", "60.0", "90.0", "450.0"]]
    got = _one_col(spark, values, "decimal(10,1)", rules.risk_score)
    assert got == [Decimal(v) for v in ["13.3", "16.7", "20.0", "30.0", "100.0"]]


def test_infer_dominant_pollutant_priority(spark):
    df = spark.createDataFrame(
        [(36.0, None, None, 900.0, None, None), (10.0, 55.0, None, None, None, None), (None,) * 6,
         (1.0, 1.0, 1.0, 1.0, 80.0, 9.0), (1.0, 1.0, 1.0, 1.0, 1.0, 9.0)],
        "pm25 double, pm10 double, no2 double, o3 double, so2 double, co double",
    )
    expr = rules.infer_dominant_pollutant({c: F.col(c) for c in df.columns})
    assert [r[0] for r in df.select(expr).collect()] == ["pm25", "pm10", "pm25", "so2", "co"]
