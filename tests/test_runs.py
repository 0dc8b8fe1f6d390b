"""Runs that write: the scheduled refresh, its lease, and the ingest stream with a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogline.operators import loading
from smogline.plans.lease import RunActive, single_run
from smogline.plans.warehouse import ANOMALIES, HEALTH, ValidationFailed, Warehouse, scheduled_refresh
from smogline.schemas import OPENAQ_BATCH, WAQI_BATCH
from smogline.streaming.ingest import run_available

AS_OF = "2027-01-01T00:00:00Z"


def openaq_rows(spark, rows):
    """Rows (arrival_seq, city, location_id, pm25, reading_time)."""
    fetched = dt.datetime(2026, 12, 31, 20)
    return spark.createDataFrame(
        [(seq, 0, city, "EC", None, site, pm25, None, None, None, None, None, None, None, at, fetched) for seq, city, site, pm25, at in rows], OPENAQ_BATCH
    )


def test_scheduled_refresh_rebuilds_marts_and_counts_every_city(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = openaq_rows(spark, [
        (1, "Echo", 5, 12.0, "2026-12-31T00:00:00Z"), (1, "Echo", 5, 12.0, "2026-12-31T00:00:00Z"),
        (2, "Echo", 5, None, "2026-12-31T01:00:00Z"),  # no PM2.5, so no AQI is expected
        (3, "Lima", 0, 12.0, "2026-12-31T00:00:00Z"),  # no location
    ])
    for _ in range(2):
        assert {tuple(r) for r in scheduled_refresh(wh, batch, AS_OF).collect()} == {("Echo", 3, 2, 0), ("Lima", 0, 2, 0)}
    assert [(r.city, str(r.avg_aqi)) for r in wh.table(HEALTH).collect()] == [("Echo", "50.0")]
    assert wh.table(ANOMALIES).count() == 0


def test_scheduled_refresh_stops_before_models_when_validation_fails(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = openaq_rows(spark, [(1, "Echo", 5, 12.0, "2027-01-02T00:00:00Z")])
    assert [tuple(r) for r in scheduled_refresh(wh, batch, AS_OF).collect()] == [("Echo", 1, None, None)]
    assert wh.table(ANOMALIES) is None
    with pytest.raises(ValidationFailed, match="no_future_timestamps on openaq_readings.reading_time: observed 1"):
        scheduled_refresh(wh, batch, AS_OF, raise_on_failure=True)


def test_one_run_at_a_time(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = openaq_rows(spark, [(1, "Echo", 5, 12.0, "2026-12-31T00:00:00Z")])
    now = dt.datetime.now(dt.timezone.utc)
    with single_run(spark, wh.path("runs"), now=now) as first:
        with pytest.raises(RunActive):
            scheduled_refresh(wh, batch, AS_OF)
        first.check()
        # It counts as dead once its lease is over, and must not publish any more.
        with single_run(spark, wh.path("runs"), now=now + dt.timedelta(hours=7)):
            with pytest.raises(RunActive, match="took over"):
                first.check()
    assert scheduled_refresh(wh, batch, AS_OF).count() == 1


def _batch_rows(spark, rows):
    fetched = dt.datetime(2026, 10, 2)
    return spark.createDataFrame(
        [(seq, 0, city, None, sid, aqi, "pm25", None, None, None, None, None, None, None, None, None, None, t, fetched)
         for seq, city, sid, aqi, t in rows],
        WAQI_BATCH,
    )


def test_stream_with_restart_equals_one_batch_load(spark, tmp_path):
    first = [
        (1, "A", 1, "50", "2026-10-01T00:00:00Z"),
        (2, "A", 1, "60", "2026-10-01T01:00:00Z"),
        (2, "A", 1, "60", "2026-10-01T01:00:00Z"),  # replayed row
        (3, "B", 2, "-", "2026-10-01T00:00:00Z"),   # rejected AQI text
    ]
    second = [
        (4, "A", 1, "99", "2026-10-01T05:00:00+05:00"),  # same instant as seq 1: skipped
        (5, "A", 1, "70", "2026-09-20T00:00:00Z"),       # ten days late: accepted
        (6, "B", 0, "10", "2026-10-01T00:00:00Z"),       # no station id: dropped
    ]
    landing = str(tmp_path / "landing")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    sources = {"waqi_batches": landing}
    _batch_rows(spark, first).coalesce(1).write.mode("append").parquet(landing)
    run_available(spark, wh, sources, str(tmp_path / "stream-checkpoints"), refresh_marts=True)
    _batch_rows(spark, second).coalesce(1).write.mode("append").parquet(landing)
    run_available(spark, wh, sources, str(tmp_path / "stream-checkpoints"), refresh_marts=True)
    run_available(spark, wh, sources, str(tmp_path / "stream-checkpoints"), refresh_marts=True)

    streamed = sorted((r["id"], r["aqi"]) for r in wh.raw("waqi_readings").collect())
    batch = loading.load_waqi(None, _batch_rows(spark, first + second), AS_OF)
    assert streamed == sorted((r["id"], r["aqi"]) for r in batch.collect()) == [(1, 50), (2, 60), (5, 70)]
    daily = wh.table("int_city_daily_averages").orderBy("reading_date").select("reading_date", "avg_aqi").collect()
    assert [str(r["avg_aqi"]) for r in daily] == ["70.0", "55.0"]
    assert wh.table("fct_aqi_health_risk").filter(F.col("city") == "A").count() == 2
