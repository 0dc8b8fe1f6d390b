"""Loading: key checks, conforming, rejects, insert-if-absent and upserts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from smogline.operators import loading
from smogline.schemas import FORECAST_BATCH, WAQI_BATCH
from smogline.sources.tables import read_landed

AS_OF = "2027-01-01T00:00:00Z"
FETCHED = dt.datetime(2026, 10, 1)


def waqi_rows(spark, rows):
    full = []
    for r in rows:
        full.append((r["seq"], 0, r.get("city", "X"), None, r.get("sid", 1), r.get("aqi", "10"), "pm25",
                     r.get("pm25", 1.0), None, None, None, None, None, None, None, None, None,
                     r.get("time", "2026-10-01T04:00:00+04:00"), FETCHED))
    return spark.createDataFrame(full, WAQI_BATCH)


def test_reject_reasons_first_match_wins(spark):
    batch = waqi_rows(spark, [
        {"seq": 1, "sid": 0, "aqi": "-"},
        {"seq": 2, "time": ""},
        {"seq": 3, "aqi": "-"},
        {"seq": 4, "aqi": "45.5", "time": "not-a-time"},
        {"seq": 5, "time": "not-a-time"},
        {"seq": 6, "aqi": " 87"},
        {"seq": 7, "aqi": None},
        {"seq": 8, "aqi": "-1"},
    ])
    rejects = {r["arrival_seq"]: r["reason"] for r in loading.waqi_rejects(loading.classify_waqi(batch)).collect()}
    assert rejects == {1: "missing_key", 2: "missing_key", 3: "bad_aqi", 4: "bad_aqi", 5: "bad_time"}
    conformed = loading.conform_waqi(loading.classify_waqi(loading.keep_required(batch, "waqi")), AS_OF)
    assert {r["id"]: r["aqi"] for r in conformed.collect()} == {6: 87, 7: None, 8: -1}


def test_offsets_collide_and_earliest_arrival_wins(spark):
    batch = waqi_rows(spark, [
        {"seq": 5, "time": "2026-10-01T04:00:00+04:00", "pm25": 5.0},
        {"seq": 3, "time": "2026-10-01T00:00:00Z", "pm25": 3.0},
        {"seq": 3, "time": "2026-10-01T00:00:00Z", "pm25": 3.0},
        {"seq": 9, "time": "2026-10-01T01:00:00Z", "pm25": 2.675},
    ])
    loaded = loading.load_waqi(None, batch, AS_OF).orderBy("reading_time").collect()
    assert [(r["id"], str(r["pm25"])) for r in loaded] == [(3, "3.00"), (9, "2.68")]


def test_stored_row_wins(spark):
    first = loading.load_waqi(None, waqi_rows(spark, [{"seq": 10, "pm25": 1.0}]), AS_OF)
    again = loading.load_waqi(first, waqi_rows(spark, [{"seq": 2, "pm25": 9.0}]), AS_OF).collect()
    assert [(r["id"], str(r["pm25"])) for r in again] == [(10, "1.00")]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_is_idempotent_and_split_invariant(spark, data_root):
    batch = read_landed(spark, os.path.join(data_root, "sf0.001"), "waqi_batches")
    once = loading.load_waqi(None, batch, AS_OF)
    expected = _sorted(once)
    twice = loading.load_waqi(once, batch, AS_OF)
    assert _sorted(twice) == expected
    cut = batch.approxQuantile("arrival_seq", [0.5], 0.0)[0]
    early = loading.load_waqi(None, batch.filter(F.col("arrival_seq") <= cut), AS_OF)
    split = loading.load_waqi(early, batch.filter(F.col("arrival_seq") > cut), AS_OF)
    assert _sorted(split) == expected


def test_forecast_upsert_last_values_first_id(spark):
    rows = [
        (1, 0, "X", "2026-10-02", "pm25", 10.0, 5.0, 15.0, 1.0, 2.0, FETCHED),
        (4, 1, "X", "2026-10-02", "pm25", None, 6.0, 16.0, 3.0, 4.0, FETCHED),
        (2, 0, "X", "2026-13-40", "pm25", 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED),
        (3, 0, "X", "", "pm25", 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED),
    ]
    batch = spark.createDataFrame(rows, FORECAST_BATCH)
    got = loading.load_forecasts(None, batch, AS_OF).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["id"], r["avg"], str(r["min"]), str(r["latitude"])) == (1, None, "6.00", "1.000000")
    replay = loading.load_forecasts(loading.load_forecasts(None, batch, AS_OF), batch, AS_OF).collect()
    assert [tuple(x) for x in replay] == [tuple(r)]
