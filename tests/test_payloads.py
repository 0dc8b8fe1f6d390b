"""Payload parsing on bodies made up for the test (not real provider responses)."""

import datetime as dt
import json
from smogline.plans.warehouse import Warehouse, ingest_forecast_payloads, ingest_openaq_payloads, ingest_waqi_payloads
from smogline.schemas import PAYLOADS
from smogline.sources import payloads

FETCHED = dt.datetime(2026, 10, 4, 6, 0)


def envelope(spark, rows):
    return spark.createDataFrame(
        [(seq, poll, kind, city, country, req, FETCHED, body) for seq, poll, kind, city, country, req, body in rows],
        PAYLOADS,
    )


def listed(uid, aqi, **more):
    return {"uid": uid, "aqi": aqi, "lat": None, "lon": None, **more}


# Stations of an invented town: one that reports, one without a value, one below zero and without a place.
BOUNDS_OK = json.dumps({"status": "ok", "data": [
    listed(811, "137", lat=28.25, lon=77.75, station={"name": "Harbour"}),
    listed(812, "-", lat=28.5, lon=77.5),
    listed(813, "-8"),
]})
FEED_OK = json.dumps({"status": "ok", "data": {
    "idx": 811, "aqi": 141, "dominentpol": "pm10", "city": {"name": "Harbour", "geo": [28.25, 77.75]},
    "time": {"iso": "2026-10-04T03:00:00-02:00"},
    "iaqi": {"pm10": {"v": 141}, "o3": {"v": 12.25}, "t": {"v": -4}, "dew": {"v": 9}},
}})
CITY_FEED = json.dumps({"status": "ok", "data": {
    "aqi": "-", "city": {"name": "Delta", "geo": []}, "time": {"iso": ""},
    "forecast": {"daily": {"pm25": [{"day": "2026-10-05", "avg": 10, "min": 5, "max": 20}], "uvi": [{"day": "2026-10-05", "avg": 1}]}},
}})


def sample(spark):
    return envelope(spark, [
        (1, 7, "bounds", "Delta", None, None, BOUNDS_OK),
        (2, 7, "station_feed", "Delta", None, 811, FEED_OK),
        (3, 7, "station_feed", "Delta", None, 812, '{"status": "error", "data": "Unknown station"}'),
        (4, 7, "city_feed", "Delta", None, None, CITY_FEED),
        (5, 8, "city_feed", "Echo", None, None, CITY_FEED),
        (6, 8, "bounds", "Echo", None, None, "<html><body>502 Bad Gateway</body></html>"),
        (7, 8, "station_feed", "Echo", None, 9, '{"status": "ok", "data": {"idx": 9, "aqi": 1'),
        (8, 8, "station_feed", "Echo", None, 9, None),
        (9, 8, "station_feed", "Echo", None, 9, ""),
        (10, 8, "bounds", "Echo", None, None, '{"status": "OK", "data": []}'),
        (11, 8, "latest", "Echo", "EC", 44, '{"meta": {}, "results": {"a": 1}}'),
        (12, 8, "locations", "Echo", "EC", None, "[1, 2]"),
    ])


def test_ok_filter_and_failure_reasons(spark):
    df = sample(spark)
    assert sorted(r["arrival_seq"] for r in payloads.filter_ok_payloads(df).collect()) == [1, 2, 4, 5]
    reasons = {r["arrival_seq"]: r["reason"] for r in payloads.payload_failures(df).collect()}
    assert reasons == {3: "status", 6: "unparsable", 7: "unparsable", 8: "missing", 9: "missing", 10: "status",
                       11: "no_results", 12: "unparsable"}


def test_forecast_keeps_every_pollutant(spark):
    rows = payloads.flatten_forecast(sample(spark)).collect()
    assert sorted((r["arrival_seq"], r["pollutant"], r["pos"]) for r in rows) == [
        (4, "pm25", 0), (4, "uvi", 0), (5, "pm25", 0), (5, "uvi", 0)]


def test_payload_ingest_writes_and_reruns_cleanly(spark, tmp_path):
    df, wh = sample(spark), Warehouse(spark, str(tmp_path / "wh"))
    boxes = spark.createDataFrame([("Delta", 28.0, 77.0, 29.0, 78.0)], "city string, lat_min double, lon_min double, lat_max double, lon_max double")
    for hour in ("00", "06"):
        as_of = f"2027-01-01T{hour}:00:00Z"
        assert {tuple(r) for r in ingest_waqi_payloads(wh, df, boxes, as_of).collect()} == {("Delta", 1), ("Echo", 0)}
        assert ingest_openaq_payloads(wh, df, as_of).count() == 0
        ingest_forecast_payloads(wh, df, as_of)
        assert [(r["station_id"], r["aqi"]) for r in wh.raw("waqi_readings").collect()] == [(811, 141)]
        ids = [r["id"] for r in wh.raw("waqi_forecasts").collect()]
        assert len(set(ids)) == 4 and max(ids) < 0
    failed = spark.read.parquet(wh.path("quarantine", "payload_failures"))
    assert failed.count() == failed.select("arrival_seq").distinct().count() == 8


def test_text_around_an_object_makes_a_body_unparsable(spark):
    bodies = ['{"status":"ok"}\n', '{"status":"ok"} and more', '{"status":"ok"} {"a":1}', '{"status":"ok"},{"a":1}', '{"status":"ok"}]', '[{"status":"ok"}]']
    df = envelope(spark, [(k, 1, "city_feed", "Echo", None, None, b) for k, b in enumerate(bodies)])
    assert [r["arrival_seq"] for r in payloads.filter_ok_payloads(df).collect()] == [0]
    assert payloads.flatten_feed(df).count() == 1
    assert {(r["arrival_seq"], r["reason"]) for r in payloads.payload_failures(df).collect()} == {(k, "unparsable") for k in range(1, 6)}


def test_only_text_is_a_measurement_time(spark):
    times = [5, "5", ["a"], {"utc": "2026"}, {"utc": ""}, {"local": "x"}, None, "{x"]
    body = json.dumps({"results": [{"datetime": t} for t in times] + [{}]})
    found = payloads.flatten_measurements(envelope(spark, [(1, 1, "latest", "Echo", "EC", 4, body)])).orderBy("pos")
    assert [r["time_text"] for r in found.collect()] == [None, "5", None, "2026", None, None, None, "{x", None]
