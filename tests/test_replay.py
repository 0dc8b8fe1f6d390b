"""Runs that stop halfway and run again, and rows that can't be stored."""

import datetime as dt
import random

import pytest

from smogline.operators import loading, models
from smogline.plans import warehouse
from smogline.plans.published import PublishConflict, PublishedTables
from smogline.schemas import FORECAST_BATCH, OPENAQ_BATCH
from smogline.streaming import ingest

AT = dt.datetime(2026, 10, 4, 6)
AS_OF = "2026-10-04T06:00:00Z"


class Stopped(Exception):
    pass


@pytest.fixture()
def stops(monkeypatch):
    """Makes every publish stop before readers are switched to the new version."""
    def stop(self, number, tables):
        raise Stopped

    def set_to(active):
        monkeypatch.undo()
        if active:
            monkeypatch.setattr(PublishedTables, "_switch", stop)

    return set_to


def rows(spark, schema, dicts):
    return spark.createDataFrame([tuple(d.get(f.name) for f in schema.fields) for d in dicts], schema)


def openaq(spark, readings):
    """Rows from (arrival_seq, city, pm25, reading_time)."""
    base = {"poll_id": 1, "country_code": "EC", "location_id": 5, "fetched_at": AT}
    return rows(spark, OPENAQ_BATCH, [base | {"arrival_seq": k, "location_id": hash(c) % 1000 + 1, "city": c, "pm25": x, "reading_time": t} for k, c, x, t in readings])


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(a.columns).collect()))


def test_marts_after_late_rows_and_stops_equal_a_full_rebuild(spark, tmp_path, stops):
    rng = random.Random(4)
    start = dt.date(2026, 7, 1)
    readings = []
    for city, days in (("Echo", 80), ("Lima", 40)):
        for day in range(days):
            if rng.random() < 0.9:
                readings.append((len(readings), city, 400.0 if rng.random() < 0.1 else float(rng.randint(5, 15)), f"{start + dt.timedelta(day)}T00:00:00Z"))
    late = [readings.pop(20), readings.pop(5)]
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    write = ingest._readings_writer(wh, "openaq_batches", refresh_marts=True)
    write(openaq(spark, readings), 0)
    before = wh.table(warehouse.DAILY)
    stops(True)
    with pytest.raises(Stopped):
        write(openaq(spark, late), 1)
    # The readings are stored, the marts still as they were.
    assert wh.raw("openaq_readings").count() == len(readings) + 2
    assert wh.table(warehouse.DAILY).count() == before.count() == len(readings)
    stops(False)
    write(openaq(spark, late), 1)
    daily = models.city_daily(warehouse.staged_views(wh)["stg_all__readings"])
    assert daily.count() == len(readings) + 2
    assert same(daily, wh.table(warehouse.DAILY))
    assert same(models.health_risk(daily), wh.table(warehouse.HEALTH))
    assert models.anomaly_events(daily).count() > 0
    assert same(models.anomaly_events(daily), wh.table(warehouse.ANOMALIES))
    # Months that no late row reaches are those of the first version.
    _, tables = wh.layers._newest()
    assert len(set(tables[warehouse.DAILY]["partitions"].values())) == 2


def test_refresh_reads_touched_days_only(spark, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.load_openaq_batch(wh, openaq(spark, [(k, "Echo", 9.0, f"2026-10-0{k}T00:00:00Z") for k in range(1, 9)]), AS_OF)
    touched = warehouse.staged_views(wh, [dt.date(2026, 10, 3)])["stg_all__readings"]
    assert touched.count() == 1
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-10-03" in plan


def test_refresh_reads_the_readings_once(spark, tmp_path, monkeypatch):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    write = ingest._readings_writer(wh, "openaq_batches", refresh_marts=True)
    write(openaq(spark, [(k, "Echo", 9.0, f"2026-10-0{k}T00:00:00Z") for k in range(1, 9)]), 0)
    publish, read = wh.layers.publish, []

    def watched(tables, replaced=None):
        # What each table is made of: the daily rows were computed before, not from readings again.
        read.extend(f for made_of in tables.values() for f in made_of({}).inputFiles())
        publish(tables, replaced)

    monkeypatch.setattr(wh.layers, "publish", watched)
    write(openaq(spark, [(9, "Echo", 300.0, "2026-10-03T06:00:00Z")]), 1)
    assert read and not [f for f in read if "/raw/" in f]
    assert wh.table(warehouse.DAILY).where("reading_count = 2").count() == 1


def test_forecasts_survive_a_stopped_upsert(spark, tmp_path, stops):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    base = {"poll_id": 1, "city": "Echo", "pollutant": "o3", "fetched_at": AT}

    def batch(*forecasts):
        return rows(spark, FORECAST_BATCH, [base | {"arrival_seq": k, "forecast_day": d, "avg": x} for k, d, x in forecasts])

    first = batch((1, "2026-10-05", 1.0), (2, "2026-10-06", 2.0), (3, "2026-13-01", 3.0), (4, "2026-10-07", 1e9))
    attempted = warehouse.load_forecast_batch(wh, first, AS_OF)
    assert [tuple(r) for r in attempted.collect()] == [("Echo", 4)]
    rejected = spark.read.parquet(wh.path("quarantine", "forecast_rejects"))
    assert {(r.arrival_seq, r.reason) for r in rejected.collect()} == {(3, "bad_day"), (4, "too_large")}
    second = batch((5, "2026-10-06", 5.0), (6, "2026-10-08", 6.0))

    def stored():
        return sorted((r.id, r.forecast_day.day, float(r.avg)) for r in wh.raw("waqi_forecasts").collect())

    stops(True)
    with pytest.raises(Stopped):
        warehouse.load_forecast_batch(wh, second, AS_OF)
    assert stored() == [(1, 5, 1.0), (2, 6, 2.0)]
    stops(False)
    for _ in range(2):
        warehouse.load_forecast_batch(wh, second, AS_OF)
        assert stored() == [(1, 5, 1.0), (2, 6, 5.0), (6, 8, 6.0)]


def test_unfinished_lists_are_ignored_and_only_one_run_publishes_a_version(spark, tmp_path):
    table = PublishedTables(spark, str(tmp_path), "day_of", "month")
    made = spark.createDataFrame([(dt.date(2026, 10, 5), 1), (dt.date(2026, 11, 5), 2)], "day_of date, x int")
    assert table.read("t") is None
    table.publish({"t": lambda _: made})
    (tmp_path / "published" / "0000000002.json").write_text('{"t": {"sch')
    assert table.read("t").count() == 2
    table.publish({"t": lambda _: table.read("t").where("x = 1")}, replaced=[dt.date(2026, 11, 30)])
    assert [r.x for r in table.read("t", since=dt.date(2026, 10, 31)).collect()] == [1]
    with pytest.raises(PublishConflict):
        table._switch(3, {})
    table.publish({"t": lambda _: made.limit(0)})
    assert table.read("t").columns == ["day_of", "x"] and table.read("t").count() == 0


def test_catalog_tables_of_others_are_left_alone(spark, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.load_openaq_batch(wh, openaq(spark, [(1, "Echo", 9.0, "2026-10-01T00:00:00Z")]), AS_OF)
    name = warehouse.HEALTH
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    for _ in range(2):
        warehouse.materialize_layers(wh)
        assert spark.table(name).count() == 1
    assert "1 rows" in spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Statistics'").first()["data_type"]
    spark.sql(f"DROP TABLE {name}")
    spark.createDataFrame([(k,) for k in range(7)], "mine int").createOrReplaceTempView("numbers")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{tmp_path}/mine' AS SELECT * FROM numbers")
    warehouse.materialize_layers(wh)
    assert spark.table(name).count() == 7
    spark.sql(f"DROP TABLE {name}")


def test_every_landed_row_has_one_outcome(spark):
    batch = openaq(spark, [(1, "Echo", 9.0, "2026-10-01T00:00:00Z"), (1, "Echo", 9.0, "2026-10-01T00:00:00Z"), (2, "Echo", 8.0, "2026-10-01T02:00:00+02:00"),
                           (3, "Echo", 8.0, ""), (3, "Echo", 8.0, ""), (4, "Echo", 8.0, "soon"), (5, "Echo", 1e12, "2026-10-02T00:00:00Z")])
    row = loading.load_audit({"openaq": batch}).first()
    assert row.asDict() == {"source": "openaq", "city": "Echo", "landed": 7, "attempted": 5, "replayed": 2, "missing_key": 1, "rejected": 2, "duplicate": 1, "stored": 1}
