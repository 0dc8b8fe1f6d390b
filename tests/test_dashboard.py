"""Published documents: every route, from stored tables and only the days that count."""

import datetime as dt
import json

from smogline.plans import dashboard, warehouse
from smogline.schemas import FORECAST_BATCH, WAQI_BATCH

AS_OF = "2026-12-31T12:00:00Z"
AT = dt.datetime(2026, 12, 31, 12)


def rows(spark, schema, dicts):
    return spark.createDataFrame([tuple(d.get(f.name) for f in schema.fields) for d in dicts], schema)


def test_documents(spark, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    base = {"poll_id": 1, "station_id": 3, "dominant_pollutant": "O3", "latitude": 1.5, "longitude": 2.5, "fetched_at": AT}
    readings = [
        base | {"arrival_seq": 1, "city": "New Town", "aqi": "80", "pm25": 20.5, "temperature": 4.0, "reading_time": "2026-12-31T11:00:00Z"},
        base | {"arrival_seq": 2, "city": "New Town", "aqi": "70", "temperature": 6.0, "reading_time": "2026-12-30T11:00:00Z"},
        base | {"arrival_seq": 3, "city": "NEW TOWN", "aqi": "10", "station_id": 4, "reading_time": "2026-11-30T11:00:00Z"},
        base | {"arrival_seq": 4, "city": "Old", "aqi": "5", "station_id": 5, "reading_time": "2026-08-01T00:00:00Z"},
    ]
    forecasts = [{"arrival_seq": k, "poll_id": 1, "city": "New Town", "forecast_day": d, "pollutant": p, "avg": a, "fetched_at": AT}
                 for k, (d, p, a) in enumerate([("2027-01-01", "pm25", 33.34), ("2026-12-31", "pm25", 41.0), ("2026-12-31", "o3", 7.0), ("2026-12-30", "pm25", 1.0)])]
    warehouse.load_waqi_batch(wh, rows(spark, WAQI_BATCH, readings), AS_OF)
    warehouse.load_forecast_batch(wh, rows(spark, FORECAST_BATCH, forecasts), AS_OF)
    warehouse.materialize_layers(wh)
    for _ in range(2):
        dashboard.publish(wh, AS_OF)
    found = {(r.route, r.city_key): (r["items"], json.loads(r.body)) for r in dashboard.documents(wh).collect()}
    assert {k: n for k, (n, _) in found.items()} == {
        ("cities", None): 3, ("anomalies", None): 0, ("leaderboard", None): 6, ("city", "new town"): 2, ("forecast", "new town"): 3,
        ("stations", "new town"): 1, ("feed", "new town"): 1, ("feed", "old"): 1,
    }
    assert found["anomalies", None] == (0, [])
    assert [(x["board"], x["rank"], x["city"]) for x in found["leaderboard", None][1]] == [
        ("worst", 1, "New Town"), ("worst", 2, "NEW TOWN"), ("worst", 3, "Old"), ("best", 1, "Old"), ("best", 2, "NEW TOWN"), ("best", 3, "New Town")]
    assert [x["reading_date"] for x in found["city", "new town"][1]] == ["2026-12-30", "2026-12-31"]
    assert [(x["forecast_day"], x["pollutant"]) for x in found["forecast", "new town"][1]] == [("2026-12-31", "o3"), ("2026-12-31", "pm25"), ("2027-01-01", "pm25")]
    assert found["stations", "new town"][1][0] == {"uid": 3, "aqi": "80", "lat": 1.5, "lon": 2.5, "name": "Station 3", "time": "1h ago"}
    assert dashboard.documents(wh, "feed", "OLD").count() == 1
    # The first spelling in sort order speaks for the city.
    assert found["feed", "new town"][1] == {
        "aqi": 10, "dominentpol": "o3", "city": {"name": "NEW TOWN", "geo": [1.5, 2.5], "url": "https://aqicn.org/city/new-town/"},
        "iaqi": {"t": {"v": 5.0}}, "attributions": [{"name": "World Air Quality Index (WAQI)"}], "time": {"s": "2026-11-30", "iso": "2026-11-30T00:00:00Z"},
        "forecast": {"daily": {"pm25": [{"day": "Thu", "avg": 41.0, "min": 0.0, "max": 0.0}, {"day": "Fri", "avg": 33.3, "min": 0.0, "max": 0.0}]}},
    }


def test_answers_read_stored_tables_and_recent_partitions(spark, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    reading = {"poll_id": 1, "station_id": 3, "city": "Echo", "aqi": "80", "fetched_at": AT}
    warehouse.load_waqi_batch(wh, rows(spark, WAQI_BATCH, [reading | {"arrival_seq": k, "reading_time": f"2026-{k:02}-28T00:00:00Z"} for k in range(1, 13)]), AS_OF)
    warehouse.materialize_layers(wh)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plans = {route: df._jdf.queryExecution().executedPlan().toString() for route, df in dashboard.answers(wh, AS_OF).items()}
    filters = {route: plan.split("PartitionFilters: ")[1].split("DataFilters")[0].split("PushedFilters")[0] for route, plan in plans.items() if "PartitionFilters" in plan}
    assert "month" in filters["city"] and ">= 2026-12-01" in filters["city"]
    assert "day" in filters["stations"] and ">= 2026-12-29" in filters["stations"]
