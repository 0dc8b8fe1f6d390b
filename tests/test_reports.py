"""Reports on small rows with results worked out by hand."""

import datetime as dt
import json
import math
import random
from decimal import Decimal

from smogline.operators import models, reports
from smogline.schemas import CITY_BOUNDS, FORECAST_BATCH, PAYLOADS, WAQI_BATCH
from tests.helpers import daily_series, readings

AS_OF = "2026-12-31T12:00:00Z"


def rows(spark, schema, dicts):
    return spark.createDataFrame([tuple(d.get(f.name) for f in schema.fields) for d in dicts], schema)


def test_episodes_end_at_better_days_and_gaps(spark):
    series = daily_series(spark, [160, 210, 90, 155], start=dt.date(2026, 12, 30))
    gap = daily_series(spark, [301, 301], city="Gap").where("reading_date <> '2026-10-02'").union(daily_series(spark, [200], city="Gap", start=dt.date(2026, 10, 3)))
    found = reports.pollution_episodes(models.health_risk(models.city_daily(series.union(gap)))).orderBy("city", "start_date").collect()
    assert [(r.city, str(r.start_date), str(r.end_date), r.days, float(r.peak_aqi), str(r.peak_date), float(r.mean_aqi)) for r in found] == [
        ("Gap", "2026-10-01", "2026-10-01", 1, 301, "2026-10-01", 301), ("Gap", "2026-10-03", "2026-10-03", 1, 200, "2026-10-03", 200),
        ("Testville", "2026-12-30", "2026-12-31", 2, 210, "2026-12-31", 185), ("Testville", "2027-01-02", "2027-01-02", 1, 155, "2027-01-02", 155),
    ]


def test_months_add_up(spark):
    daily = models.city_daily(daily_series(spark, [20] * 30 + [22, 500, 500, 120], start=dt.date(2026, 1, 29)))
    found = reports.monthly_city_report(models.health_risk(daily), models.anomaly_events(daily)).orderBy("month").collect()
    assert [sum(r[c] for c in (*reports.CATEGORY_DAYS, "missing_days")) for r in found] == [31, 28, 31]
    assert [(r.missing_days, r.anomaly_days, float(r.worst_aqi), str(r.worst_date)) for r in found] == [
        (28, 0, 20, "2026-01-29"), (0, 0, 22, "2026-02-28"), (28, 2, 500, "2026-03-01")]


def test_overwritten_forecasts_count_and_past_days_do_not(spark):
    base = {"poll_id": 1, "city": " Testville", "pollutant": "pm25", "forecast_day": "2026-10-02"}
    def fetched(day):
        return dt.datetime(2026, 10, day, 23)
    batch = rows(spark, FORECAST_BATCH, [base | x for x in (
        {"arrival_seq": 1, "avg": 60.0, "fetched_at": fetched(1)}, {"arrival_seq": 1, "avg": 60.0, "fetched_at": fetched(1)},
        {"arrival_seq": 2, "avg": 41.005, "fetched_at": fetched(1)}, {"arrival_seq": 3, "avg": 50.0, "fetched_at": fetched(2)},
        {"arrival_seq": 4, "avg": 9.0, "fetched_at": fetched(3)}, {"arrival_seq": 5, "avg": None, "fetched_at": fetched(1)},
        {"arrival_seq": 6, "avg": 1.0, "pollutant": "PM25", "fetched_at": fetched(1)}, {"arrival_seq": 7, "avg": 1.0, "forecast_day": "2026-12-31", "fetched_at": fetched(1)},
    )])
    seen = readings(spark, [{"aqi": 1, "pm25": Decimal("12.00"), "day": d} for d in (dt.date(2026, 10, 2), dt.date(2026, 12, 31))])
    found = reports.forecast_skill_by_lead(batch, models.city_daily(seen), AS_OF).orderBy("lead_days").collect()
    assert [tuple(map(str, r)) for r in found] == [("Testville", "0", "1", "50.00", "50.00", "0.00"), ("Testville", "1", "2", "50.51", "50.00", "9.50")]


def test_one_state_for_each_poll_of_a_station(spark):
    at = dt.datetime(2026, 10, 1)

    def feed(k, poll, station, aqi=None, body=None):
        return {"arrival_seq": k, "poll_id": poll, "kind": "station_feed", "city": "Echo", "request_id": station, "fetched_at": at,
                "body": body or json.dumps({"status": "ok", "data": {"aqi": aqi}})}

    listed = {"arrival_seq": 9, "poll_id": 4, "kind": "bounds", "city": "Echo", "fetched_at": at,
              "body": json.dumps({"status": "ok", "data": [{"uid": 1, "aqi": " - "}, {"uid": 2, "aqi": "40"}, {"uid": 0, "aqi": "-"}]})}
    payloads = rows(spark, PAYLOADS, [feed(1, 1, 1, body="<html>"), feed(2, 1, 1, 50), feed(3, 2, 1, body="<html>"), feed(4, 2, 1, "-"), feed(5, 3, 1, "-"), feed(6, 3, 1, "-"), listed])
    batch = rows(spark, WAQI_BATCH, [{"arrival_seq": k, "poll_id": 70, "city": "Echo", "station_id": 1, "aqi": a, "fetched_at": at} for k, a in ((1, None), (1, None), (2, "12"))])
    boxes = rows(spark, CITY_BOUNDS, [{"city": "Echo", "lat_min": 0.0, "lon_min": 0.0, "lat_max": 1.0, "lon_max": 1.0}])
    assert [tuple(r) for r in reports.station_health(payloads, boxes, batch).collect()] == [(1, 5, 1, 2, 0.6)]


def test_nearest_places_equal_a_search_of_all_pairs(spark):
    rng = random.Random(2)
    def somewhere():
        return round(math.degrees(math.asin(rng.uniform(-1, 1))), 4), round(rng.uniform(-180, 180), 4)
    town = [(round(48 + rng.gauss(0, 0.02), 4), round(2 + rng.gauss(0, 0.02), 4)) for _ in range(150)]
    targets = [somewhere() for _ in range(60)] + town + town[:20] + [(0.0, 179.99), (10.0, 20.0), (10.0, 22.0), (90.0, 0.0)]
    places = [somewhere() for _ in range(80)] + [(x + 0.001, y) for x, y in town[:50]] + [(0.0, -179.99), (10.0, 21.0), (89.99, 180.0), (-90.0, 0.0)]

    def km(a, b):
        (p, q), (r, s) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    want = {}
    for place in places:
        k = min(range(len(targets)), key=lambda k: (round(km(place, targets[k]), 7), k))
        want[place] = k, round(km(place, targets[k]), 6)
    found = reports.nearest_places(spark.createDataFrame(places, "lat double, lon double"),
                                   spark.createDataFrame([(k, *t) for k, t in enumerate(targets)], "id int, lat double, lon double")).collect()
    assert {(r.lat, r.lon): (r.id, round(r.distance_km, 6)) for r in found} == want
    none = spark.createDataFrame([], "id int, lat double, lon double")
    assert reports.nearest_places(spark.createDataFrame(places, "lat double, lon double"), none).count() == 0


def test_calibration_weighs_hours_alike(spark):
    day = dt.date(2026, 10, 1)
    place = {"lat": Decimal("1.000000"), "lon": Decimal("2.000000"), "day": day}
    near = [{"station_id": 7, "aqi": a, "hour": h, **place} for a, h in ((10, 0), (20, 0), (20, 0), (50, 1), (99, 3))]
    own = [{"station_id": 7, "aqi": a, "hour": h, "source": "openaq", **place} for a, h in ((30, 0), (40, 1), (1, 2))]
    alone = [{"station_id": 8, "aqi": 5, "hour": 9, "source": "openaq", **place}, {"station_id": 9, "aqi": 5, "source": "openaq", "lat": Decimal(0), "lon": Decimal(0), "day": day}]
    found = {r.location_id: tuple(r)[1:] for r in reports.provider_calibration(readings(spark, near + own + alone)).collect()}
    assert found == {7: (7, 0.0, 2, 35.0, (50 / 3 + 50) / 2), 8: (7, 0.0, 0, None, None)}
