"""Alerts of a stream that stops and restarts, against a plain loop over the readings."""

import datetime as dt
import random

from smogline.streaming.alerts import start_alerts
from tests.helpers import readings


def plain(rows):
    newest, out = {}, set()
    for r in rows:
        when = dt.datetime.combine(r["day"], dt.time(r["hour"]))
        site = r["source"], r["station_id"]
        last = newest.get(site)
        if last and when <= last[0]:
            continue
        if r["aqi"] > 150 and (last is None or last[1] <= 150):
            out.add((*site, when, r["aqi"], last and last[1]))
        newest[site] = when, r["aqi"]
    return out


def test_splits_and_restarts_give_the_same_alerts(spark, tmp_path):
    rng = random.Random(3)
    rows = [{"id": k, "source": rng.choice(["waqi", "openaq"]), "station_id": rng.randint(1, 3), "aqi": rng.choice([149, 150, 151, 300]),
             "day": dt.date(2026, 10, 1 + k // 20), "hour": rng.randint(0, 23)} for k in range(120)]
    want = plain(rows)
    assert len(want) > 10
    for name, cuts in {"whole": [0, 120], "parts": [0, 1, 50, 120]}.items():
        landing, found = str(tmp_path / name / "landing"), str(tmp_path / name / "alerts")
        for begin, end in zip(cuts, cuts[1:]):
            part = readings(spark, rows[begin:end])
            part.repartition(3).write.mode("append").parquet(landing)
            stream = spark.readStream.schema(part.schema).parquet(landing)
            start_alerts(stream, found, str(tmp_path / name / "checkpoint")).awaitTermination()
        got = [(r.data_source, r.station_id, r.reading_timestamp, r.aqi, r.previous_aqi) for r in spark.read.parquet(found).collect()]
        assert len(got) == len(want) and set(got) == want
