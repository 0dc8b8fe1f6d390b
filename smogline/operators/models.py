"""Daily city table, health-risk mart and anomaly mart.

Readings are first reduced by a plain hash aggregation (map-side combining)
to one row per (city, UTC day, station, dominant pollutant) holding counts,
sums and extremes; a city holding a third of all readings then costs a few
partial rows per task, not a hot reducer.  Two small aggregations finish
the city-day rows in the same pass, and the windows run per city over them.
Frames count rows, not days: a missing day stretches a frame further back.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import aqi as aqi_rules
from smogline.functions import numeric

DAY_KEY = ["city", "reading_date"]
ROLLING_ROWS = 7
BASELINE_ROWS = 29
ANOMALY_Z = 2.5
ABOVE_BASELINE_FACTOR = Decimal("1.20")

STATS_COLUMNS = [
    "city", "reading_date", "avg_aqi", "max_aqi", "min_aqi", "avg_pm25", "max_pm25",
    "avg_pm10", "avg_no2", "avg_o3", "city_lat", "city_lon", "reading_count",
]
CITY_DAILY_COLUMNS = STATS_COLUMNS + [
    "station_count", "dominant_pollutant", "rolling_7d_avg_aqi", "rolling_7d_avg_pm25",
]
HEALTH_RISK_COLUMNS = [
    "city", "reading_date", "avg_aqi", "max_aqi", "min_aqi", "avg_pm25", "avg_pm10", "avg_no2",
    "avg_o3", "rolling_7d_avg_aqi", "rolling_7d_avg_pm25", "city_lat", "city_lon", "reading_count",
    "station_count", "dominant_pollutant", "aqi_category", "risk_score", "day_over_day_change",
    "is_above_7d_baseline",
]
ANOMALY_COLUMNS = [
    "city", "reading_date", "anomaly_aqi", "baseline_mean_aqi", "baseline_stddev", "z_score",
    "pct_above_baseline", "dominant_pollutant", "station_count", "city_lat", "city_lon", "severity",
]


def city_window() -> Window:
    return Window.partitionBy("city").orderBy("reading_date")


MEANS = [
    # (column, places, output type, output name)
    ("aqi", 1, "decimal(10,1)", "avg_aqi"),
    ("pm25", 2, "decimal(12,2)", "avg_pm25"),
    ("pm10", 2, "decimal(12,2)", "avg_pm10"),
    ("no2", 2, "decimal(12,2)", "avg_no2"),
    ("o3", 2, "decimal(12,2)", "avg_o3"),
    ("latitude", 6, "decimal(12,6)", "city_lat"),
    ("longitude", 6, "decimal(12,6)", "city_lon"),
]
# Totals are narrowed before dividing so the quotient keeps 14 or more
# places; one rounding then gives the exact half-away-from-zero result.
TOTAL_TYPES = {"aqi": "decimal(24,0)", "latitude": "decimal(26,6)", "longitude": "decimal(26,6)"}


def station_day_partials(unified: DataFrame) -> DataFrame:
    """Readings reduced to one row per (city, day, station, dominant
    pollutant): counts, sums and extremes only, so the aggregation is a
    plain hash aggregation with map-side combining, and the set and mode
    logic downstream sees a few rows per station-day instead of every
    reading."""
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.max("aqi").alias("_max_aqi"),
        F.min("aqi").alias("_min_aqi"),
        F.max("pm25").alias("_max_pm25"),
    ]
    for col, _, _, _ in MEANS:
        x = F.col(col).cast("decimal(18,0)") if col == "aqi" else F.col(col)
        aggs += [F.sum(x).alias(f"_s_{col}"), F.count(x).alias(f"_c_{col}")]
    return unified.groupBy(*DAY_KEY, "station_id", "dominant_pollutant").agg(*aggs)


def daily_rows(unified: DataFrame) -> DataFrame:
    """One row per (city, day), in one pass over the readings: exact means,
    extremes, reading count, distinct stations and the most frequent dominant
    pollutant (ties to the smallest text; null when all are null).

    The partials are grouped by station and by pollutant at once, so that a city's
    stations and pollutants are counted as rows, spread over tasks, and never
    listed."""
    partials = station_day_partials(unified)
    sums = [F.sum(f"_{kind}_{col}").alias(f"_{kind}_{col}") for col, *_ in MEANS for kind in "sc"]
    extremes = [F.max("_max_aqi").alias("_max_aqi"), F.min("_min_aqi").alias("_min_aqi"), F.max("_max_pm25").alias("_max_pm25")]
    groups = partials.groupingSets(
        [[F.col(c) for c in (*DAY_KEY, "station_id")], [F.col(c) for c in (*DAY_KEY, "dominant_pollutant")]],
        *DAY_KEY, "station_id", "dominant_pollutant",
    ).agg(F.sum("_n").alias("_n"), F.grouping("dominant_pollutant").alias("_by_station"), *sums, *extremes)
    by_station = F.col("_by_station") == 1

    def of_stations(name: str) -> Column:
        return F.when(by_station, F.col(name))

    means = []
    for col, places, dtype, name in MEANS:
        total = F.sum(of_stations(f"_s_{col}")).cast(TOTAL_TYPES.get(col, "decimal(24,2)"))
        means.append(F.round(numeric.exact_quotient(total, F.sum(of_stations(f"_c_{col}"))), places).cast(dtype).alias(name))
    named = ~by_station & F.col("dominant_pollutant").isNotNull()
    return groups.groupBy(*DAY_KEY).agg(
        *means,
        F.max("_max_aqi").alias("max_aqi"),
        F.min("_min_aqi").alias("min_aqi"),
        F.max("_max_pm25").alias("max_pm25"),
        F.sum(of_stations("_n")).alias("reading_count"),
        F.count(of_stations("station_id")).alias("station_count"),
        F.min(F.when(named, F.struct(-F.col("_n"), "dominant_pollutant")))["dominant_pollutant"].alias("dominant_pollutant"),
    )


def city_daily_stats(unified: DataFrame) -> DataFrame:
    """Per (city, day): AQI mean and extremes, pollutant means, mean
    coordinates and reading count, means exact and rounded once."""
    return daily_rows(unified).select(*STATS_COLUMNS)


def city_station_count(unified: DataFrame) -> DataFrame:
    """Exact distinct stations per (city, day); equal ids across providers count once."""
    return daily_rows(unified).select(*DAY_KEY, "station_count")


def approx_city_station_count(unified: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per (city, day): fixed
    memory per group, for dashboards over very many groups."""
    return unified.groupBy(*DAY_KEY).agg(
        F.greatest(F.lit(1), F.approx_count_distinct("station_id", rsd)).cast("bigint").alias("approx_station_count")
    )


def city_dominant_pollutant(unified: DataFrame) -> DataFrame:
    """Most frequent dominant pollutant per (city, day); null when all are null."""
    return daily_rows(unified).select(*DAY_KEY, "dominant_pollutant")


def _rolling_mean(col: str, scale: int, dtype: str) -> Column:
    frame = city_window().rowsBetween(-(ROLLING_ROWS - 1), 0)
    total = F.sum(F.col(col)).over(frame)
    count = F.count(F.col(col)).over(frame)
    return F.round(numeric.exact_quotient(total, count), scale).cast(dtype)


def with_rolling_averages(stats: DataFrame) -> DataFrame:
    """Seven-row trailing means of the rounded daily AQI and PM2.5."""
    return stats.withColumns({
        "rolling_7d_avg_aqi": _rolling_mean("avg_aqi", 1, "decimal(10,1)"),
        "rolling_7d_avg_pm25": _rolling_mean("avg_pm25", 2, "decimal(12,2)"),
    })


def rolling_averages(unified: DataFrame) -> DataFrame:
    return with_rolling_averages(city_daily_stats(unified)).select(
        *DAY_KEY, "rolling_7d_avg_aqi", "rolling_7d_avg_pm25"
    )


def city_daily(unified: DataFrame) -> DataFrame:
    """The 17-column daily city table."""
    return with_rolling_averages(daily_rows(unified)).select(*CITY_DAILY_COLUMNS)


def reached_by(changed: Column) -> Column:
    """Whether a row changed or any window of its marts holds a row that did."""
    return F.max(changed).over(city_window().rowsBetween(-BASELINE_ROWS, 0))


def with_trailing_baseline(daily: DataFrame) -> DataFrame:
    """Adds exact window sums over the 29 rows before each row:
    ``_n``, ``_s`` (sum of avg_aqi) and ``_q`` (sum of squares), then the
    baseline mean (``_mean``, decimal) and the sample deviation
    (``rolling_stddev``, double, from an exactly computed variance)."""
    frame = city_window().rowsBetween(-BASELINE_ROWS, -1)
    x = F.col("avg_aqi")
    n = F.count(x).over(frame).cast("decimal(10,0)")
    s = F.sum(x).over(frame).cast("decimal(18,1)")
    q = F.sum(x * x).over(frame).cast("decimal(22,2)")
    out = daily.withColumns({"_n": n, "_s": s, "_q": q})
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    spread = (n * q - s * s).cast("decimal(24,2)")
    variance = F.try_divide(spread, (n * (n - 1)).cast("decimal(12,0)"))
    return out.withColumns({
        "_mean": F.when(n > 0, numeric.exact_quotient(s, n)),
        "rolling_stddev": F.when(n >= 2, F.sqrt(variance.cast("double"))),
    }).withColumn("rolling_mean", F.col("_mean").cast("double"))


def trailing_baseline(daily: DataFrame) -> DataFrame:
    return with_trailing_baseline(daily).select(*DAY_KEY, "rolling_mean", "rolling_stddev")


def with_z_scores(baselined: DataFrame) -> DataFrame:
    """z = (avg_aqi - mean) / deviation and percent above the mean, from the
    unrounded baseline.  The numerator n*x - s is exact; one double division
    follows, settled to 10 places before rounding to 2."""
    n, s, x = F.col("_n"), F.col("_s"), F.col("avg_aqi")
    excess = (n * x - s).cast("decimal(24,1)")
    sd = F.col("rolling_stddev")
    z = F.when(sd > 0, excess.cast("double") / (n.cast("double") * sd))
    pct = F.try_divide(excess * F.lit(100), s)
    return baselined.withColumns({
        "z_score": numeric.double_to_rounded_decimal(z, 2, "decimal(10,2)"),
        "pct_above_baseline": F.when(F.col("_mean") != 0, F.round(pct, 1)).cast("decimal(10,1)"),
    })


def z_scores(daily: DataFrame) -> DataFrame:
    return with_z_scores(with_trailing_baseline(daily)).select(*DAY_KEY, "z_score", "pct_above_baseline")


def _flag_anomalies(scored: DataFrame) -> DataFrame:
    keep = (F.col("z_score") >= F.lit(ANOMALY_Z)) & F.col("_mean").isNotNull() & (F.col("avg_aqi") > 0)
    return scored.filter(keep).withColumn("severity", aqi_rules.severity(F.col("z_score")))


def anomaly_severity(daily: DataFrame) -> DataFrame:
    return _flag_anomalies(with_z_scores(with_trailing_baseline(daily))).select(*DAY_KEY, "z_score", "severity")


def anomaly_events(daily: DataFrame) -> DataFrame:
    """The anomaly mart: upward spikes of at least 2.5 deviations."""
    flagged = _flag_anomalies(with_z_scores(with_trailing_baseline(daily)))
    return flagged.select(
        "city",
        "reading_date",
        F.col("avg_aqi").alias("anomaly_aqi"),
        F.round(F.col("_mean"), 1).cast("decimal(10,1)").alias("baseline_mean_aqi"),
        numeric.double_to_rounded_decimal(F.col("rolling_stddev"), 2, "decimal(12,2)").alias("baseline_stddev"),
        "z_score",
        "pct_above_baseline",
        "dominant_pollutant",
        "station_count",
        "city_lat",
        "city_lon",
        "severity",
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    return daily.select(*DAY_KEY, _day_over_day().alias("day_over_day_change"))


def _day_over_day() -> Column:
    return (F.col("avg_aqi") - F.lag("avg_aqi").over(city_window())).cast("decimal(10,1)")


def _above_baseline() -> Column:
    factor = F.lit(ABOVE_BASELINE_FACTOR)
    return F.coalesce(F.col("avg_aqi") > factor * F.col("rolling_7d_avg_aqi"), F.lit(False))


def above_baseline(daily: DataFrame) -> DataFrame:
    return daily.select(*DAY_KEY, _above_baseline().alias("is_above_7d_baseline"))


def aqi_categories(daily: DataFrame) -> DataFrame:
    return daily.select(*DAY_KEY, "avg_aqi", aqi_rules.aqi_category(F.col("avg_aqi")).alias("aqi_category"))


def risk_scores(daily: DataFrame) -> DataFrame:
    return daily.select(*DAY_KEY, aqi_rules.risk_score(F.col("avg_aqi")).alias("risk_score"))


def health_risk(daily: DataFrame) -> DataFrame:
    """The health-risk mart: category, risk score, day-over-day change and
    above-baseline flag on top of the daily table."""
    return daily.withColumns({
        "aqi_category": aqi_rules.aqi_category(F.col("avg_aqi")),
        "risk_score": aqi_rules.risk_score(F.col("avg_aqi")),
        "day_over_day_change": _day_over_day(),
        "is_above_7d_baseline": _above_baseline(),
    }).select(*HEALTH_RISK_COLUMNS)


def hazardous_without_anomaly(risk: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Hazardous city-days with no anomaly row: a report, rows are expected."""
    return (
        risk.filter(F.col("aqi_category") == F.lit("Hazardous"))
        .join(anomalies.select(*DAY_KEY), DAY_KEY, "left_anti")
        .select("city", "reading_date", "aqi_category", "avg_aqi")
    )
