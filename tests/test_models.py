"""Daily table, marts and serving queries on small series built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from smogline.operators import models, serving
from tests.helpers import col_values, daily_series, readings


def test_exact_mean_rounds_once(spark):
    rows = [{"aqi": 1}] * 50 + [{"aqi": 0}] * 951
    daily = models.city_daily_stats(readings(spark, rows))
    assert daily.first()["avg_aqi"] == Decimal("0.0")


def test_mean_rounds_half_away_from_zero(spark):
    rows = [{"aqi": 1}, {"aqi": 2}, {"aqi": 2}, {"aqi": 2}]  # mean 1.75 -> 1.8
    assert models.city_daily_stats(readings(spark, rows)).first()["avg_aqi"] == Decimal("1.8")


def test_dominant_pollutant_tie_takes_smallest_text(spark):
    rows = [{"aqi": 1, "pollutant": p} for p in ["pm25", "o3", "pm25", "o3", None]]
    assert models.city_dominant_pollutant(readings(spark, rows)).first()["dominant_pollutant"] == "o3"
    only_null = readings(spark, [{"aqi": 1, "pollutant": None}])
    assert models.city_dominant_pollutant(only_null).first()["dominant_pollutant"] is None
    empty_text = readings(spark, [{"aqi": 1, "pollutant": ""}, {"aqi": 1, "pollutant": ""}, {"aqi": 1, "pollutant": "pm25"}])
    assert models.city_dominant_pollutant(empty_text).first()["dominant_pollutant"] == ""


def test_station_count_merges_providers(spark):
    rows = [{"aqi": 1, "station_id": 7, "source": "waqi"}, {"aqi": 1, "station_id": 7, "source": "openaq"},
            {"aqi": 1, "station_id": 8}]
    assert models.city_station_count(readings(spark, rows)).first()["station_count"] == 2


def test_rolling_day_over_day_and_above_baseline(spark):
    daily = models.city_daily(daily_series(spark, [40, 50, 60, 90]))
    assert col_values(daily, "rolling_7d_avg_aqi") == [Decimal(v) for v in ["40.0", "45.0", "50.0", "60.0"]]
    risk = models.health_risk(daily)
    assert col_values(risk, "day_over_day_change") == [None, Decimal("10.0"), Decimal("10.0"), Decimal("30.0")]
    assert col_values(risk, "is_above_7d_baseline") == [False, False, False, True]


def test_rolling_frames_count_rows_not_days(spark):
    rows = [{"aqi": 10, "day": dt.date(2026, 10, 1)}, {"aqi": 30, "day": dt.date(2026, 12, 1)}]
    daily = models.city_daily(readings(spark, rows))
    assert col_values(daily, "rolling_7d_avg_aqi") == [Decimal("10.0"), Decimal("20.0")]


def _anomaly(spark, values):
    return models.anomaly_events(models.city_daily(daily_series(spark, values)))


def test_anomaly_grades(spark):
    assert _anomaly(spark, [40, 50, 60, 74]).count() == 0
    medium = _anomaly(spark, [40, 50, 60, 75]).collect()
    assert [(r["z_score"], r["severity"]) for r in medium] == [(Decimal("2.50"), "Medium")]
    assert _anomaly(spark, [40, 50, 60, 80]).first()["severity"] == "High"
    assert _anomaly(spark, [40, 50, 60, 90]).first()["severity"] == "Critical"


def test_anomaly_half_way_z_rounds_up(spark):
    rows = [{"aqi": v, "day": dt.date(2026, 10, 1) + dt.timedelta(days=i)} for i, v in enumerate([30, 50, 70])]
    # Ten readings averaging 99.9 on the fourth day.
    rows += [{"aqi": 100, "day": dt.date(2026, 10, 4)}] * 9 + [{"aqi": 99, "day": dt.date(2026, 10, 4)}]
    events = models.anomaly_events(models.city_daily(readings(spark, rows))).collect()
    assert [r["z_score"] for r in events] == [Decimal("2.50")]
    assert events[0]["baseline_mean_aqi"] == Decimal("50.0")
    assert events[0]["baseline_stddev"] == Decimal("20.00")


def test_zero_deviation_is_no_anomaly_and_is_reported(spark):
    daily = models.city_daily(daily_series(spark, [50, 50, 50, 400]))
    anomalies = models.anomaly_events(daily)
    assert anomalies.count() == 0
    report = models.hazardous_without_anomaly(models.health_risk(daily), anomalies).collect()
    assert len(report) == 1 and report[0]["avg_aqi"] == Decimal("400.0")


def test_trailing_baseline_excludes_the_day(spark):
    base = models.trailing_baseline(models.city_daily(daily_series(spark, [40, 50, 60, 75])))
    rows = base.orderBy("reading_date").collect()
    assert rows[0]["rolling_mean"] is None and rows[1]["rolling_stddev"] is None
    assert rows[3]["rolling_mean"] == 50.0 and rows[3]["rolling_stddev"] == 10.0


def test_leaderboard_ties(spark):
    rows = [{"city": "A", "aqi": 80}, {"city": "B", "aqi": 80}, {"city": "C", "aqi": 20}]
    risk = models.health_risk(models.city_daily(readings(spark, rows)))
    board = serving.leaderboard(risk).collect()
    worst = [r["city"] for r in sorted(board, key=lambda r: r["rank"]) if r["board"] == "worst"]
    best = [r["city"] for r in sorted(board, key=lambda r: r["rank"]) if r["board"] == "best"]
    assert worst == ["A", "B", "C"] and best == ["C", "B", "A"]


def test_city_stations_age_labels(spark):
    as_of = "2027-01-01T00:00:00Z"
    base = dt.datetime(2027, 1, 1)
    ages = [dt.timedelta(seconds=119), dt.timedelta(seconds=120), dt.timedelta(minutes=59),
            dt.timedelta(minutes=60), dt.timedelta(hours=48), dt.timedelta(seconds=-300)]
    raw = spark.createDataFrame(
        [(i, "X", None if i == 0 else f"s{i}", i + 1, None if i == 1 else 10, Decimal("1.0"), Decimal("2.0"), base - age)
         for i, age in enumerate(ages)],
        "id bigint, city string, station_name string, station_id int, aqi int, latitude decimal(9,6), "
        "longitude decimal(9,6), reading_time timestamp",
    )
    got = {r["uid"]: (r["time"], r["aqi"], r["name"]) for r in serving.city_stations(raw, as_of).collect()}
    assert got == {
        1: ("Just now", "10", "Station 1"),
        2: ("2 min ago", "-", "s1"),
        3: ("59 min ago", "10", "s2"),
        4: ("1h ago", "10", "s3"),
        6: ("Just now", "10", "s5"),
    }


def test_recent_anomalies_rank_and_horizon(spark):
    rows = [("B", dt.date(2026, 12, 31)), ("A", dt.date(2026, 12, 31)), ("C", dt.date(2026, 12, 2)),
            ("D", dt.date(2026, 12, 1))]
    df = spark.createDataFrame(rows, "city string, reading_date date").select(
        "city", "reading_date", *[F.lit(None).cast("decimal(10,1)").alias(c) for c in ["anomaly_aqi", "baseline_mean_aqi", "pct_above_baseline"]],
        F.lit("Medium").alias("severity"), F.lit("pm25").alias("dominant_pollutant"),
        F.lit(None).cast("decimal(12,6)").alias("city_lat"), F.lit(None).cast("decimal(12,6)").alias("city_lon"),
    )
    got = [(r["rank"], r["city"]) for r in serving.recent_anomalies(df, "2027-01-01T00:00:00Z").orderBy("rank").collect()]
    assert got == [(1, "A"), (2, "B"), (3, "C")]


def test_daily_table_does_not_depend_on_partitioning(spark, sf_dir):
    from smogline.plans import jobs

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(tuple(r) for r in jobs.anomaly_events(spark, sf_dir).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
