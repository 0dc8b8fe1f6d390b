"""Stored tables under one shared root, and the runs that fill them.

Layout under ``root``:

- ``raw/<table>``: stored readings of both providers, by day.  Loads only append
  rows whose key is new, so a load that ran halfway can run again.
- ``forecasts``: stored forecasts, and ``layers``: the daily table and both marts.
  Their rows change, so they are published in new versions (see ``published``):
  readers see a table as it was before a run or after it.
- ``quarantine/<table>``: rejected rows and failed payloads, with the reason.
- ``reports/<name>``: counts of each run, such as the rows handed to a load per city.

Staging is published as temporary views.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import ingest, loading, models, quality, staging
from smogline.plans.lease import single_run
from smogline.plans.published import PublishedTables
from smogline.schemas import RAW_SCHEMAS
from smogline.session import prepare_session, shared_workspace
from smogline.sources import payloads as p
from smogline.sources.files import SharedFolder
from smogline.sources.tables import read_raw

log = logging.getLogger(__name__)

RAW_KEYS = {"waqi_readings": loading.WAQI_KEY, "openaq_readings": loading.OPENAQ_KEY}
FORECASTS = "waqi_forecasts"
DAILY = "int_city_daily_averages"
HEALTH = "fct_aqi_health_risk"
ANOMALIES = "fct_anomaly_events"
LAYERS = (DAILY, HEALTH, ANOMALIES)


class ValidationFailed(RuntimeError):
    """Strict validation found a failed check."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        prepare_session(spark)
        self.spark, self.root = spark, root
        self.forecasts = PublishedTables(spark, self.path("forecasts"), "forecast_day", "day")
        self.layers = PublishedTables(spark, self.path("layers"), "reading_date", "month")
        self.documents = PublishedTables(spark, self.path("dashboard"), "as_of", "day")

    def path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def _exists(self, path: str) -> bool:
        # A write of no rows leaves only markers such as _SUCCESS.
        return bool(SharedFolder(self.spark, path).names())

    # Raw tables
    def raw(self, name: str, since: dt.date | None = None, days: list[dt.date] | None = None) -> DataFrame | None:
        """A stored raw table with its declared columns, or None.  ``since`` and
        ``days`` name the UTC days whose partitions are read."""
        if name == FORECASTS:
            return self.forecasts.read(name, since, days)
        path = self.path("raw", name)
        if not self._exists(path):
            return None
        wanted = F.lit(True)
        if since is not None:
            wanted = wanted & (F.col("day") >= since)
        if days is not None:
            wanted = wanted & F.col("day").isin(days)
        return read_raw(self.spark, path, name, wanted)

    def raw_or_empty(self, name: str, since: dt.date | None = None, days: list[dt.date] | None = None) -> DataFrame:
        found = self.raw(name, since, days)
        return found if found is not None else self.spark.createDataFrame([], RAW_SCHEMAS[name])

    def append_new(self, name: str, conformed: DataFrame) -> None:
        """Insert if absent: append only the rows whose key is not stored."""
        conformed = conformed.persist(StorageLevel.MEMORY_AND_DISK)
        stored = None
        if self._exists(self.path("raw", name)):
            stored = self.raw(name, days=dates_of(conformed, "reading_time"))
        added = loading.added_rows(stored, conformed, RAW_KEYS[name]).withColumn("day", F.to_date("reading_time"))
        # Adaptive execution merges small days and splits a hot one across tasks.
        added.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(self.path("raw", name))
        conformed.unpersist()

    def upsert_forecasts(self, conformed: DataFrame) -> None:
        """Merge a batch into the forecast days it touches; other days are neither
        read nor written."""
        conformed = conformed.persist(StorageLevel.MEMORY_AND_DISK)
        days = dates_of(conformed, "forecast_day")
        stored = self.forecasts.read(FORECASTS, only=days)
        self.forecasts.publish({FORECASTS: lambda _: loading.upsert_forecasts(stored, conformed)}, replaced=days)
        conformed.unpersist()

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Keep rejected rows, one for each arrival_seq, also when a batch is
        loaded again.  Returns all that are kept under this name."""
        path = self.path("quarantine", name)
        rows = rows.dropDuplicates(["arrival_seq"])
        if self._exists(path):
            known = self.spark.read.schema(rows.schema).parquet(path).select("arrival_seq")
            rows = rows.join(known, "arrival_seq", "left_anti").select(rows.columns)
        rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def report(self, name: str, counts: DataFrame) -> DataFrame:
        """Store a run's counts as rows of their own, and read them back."""
        path = self.path("reports", name, f"run={uuid.uuid4().hex}")
        counts.write.parquet(path)
        log.info("%s are in %s", name, path)
        return self.spark.read.schema(counts.schema).parquet(path)

    def report_attempted(self, source: str, classified: DataFrame) -> DataFrame:
        """Rows that a load was handed for each city: those with all keys, also if
        they are stored already; 0 for cities without any."""
        attempted = F.count_if(~F.col("reason").eqNullSafe("missing_key"))
        counts = classified.groupBy(F.lit(source).alias("source"), "city").agg(attempted.alias("rows_attempted"))
        return self.report("rows_attempted", counts).drop("source")

    # Layers
    def table(self, name: str, since: dt.date | None = None) -> DataFrame | None:
        """A published layer; ``since`` leaves out the months before that date."""
        return self.layers.read(name, since)

    def analyze(self, name: str) -> None:
        """Show a published layer in the session's catalog, each month at the folder
        that now holds it, with fresh row and column statistics for the optimizer.
        A catalog table of this name that isn't ours stays as it is."""
        sql, folder = self.spark.sql, f"{self.layers.root}/{name}"
        if self.spark.catalog.tableExists(name):
            about = {r["col_name"]: r["data_type"] for r in sql(f"DESCRIBE EXTENDED {name}").collect()}
            if about.get("Type") != "EXTERNAL" or not about.get("Location", "").endswith(folder.split(":", 1)[-1]):
                log.warning("the catalog has another table %s; it is left alone", name)
                return
        else:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.table(name).schema)
            sql(f"CREATE TABLE {name} ({columns}, month date) USING parquet PARTITIONED BY (month) LOCATION '{folder}'")
        # The table is external: this changes entries, never files.
        for row in sql(f"SHOW PARTITIONS {name}").collect():
            sql(f"ALTER TABLE {name} DROP PARTITION (month = '{row[0].split('=')[1]}')")
        months = [f"PARTITION (month = '{month}') LOCATION '{at}'" for month, at in self.layers.folders(name).items()]
        if months:
            sql(f"ALTER TABLE {name} ADD {' '.join(months)}")
        sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS city, reading_date")


def dates_of(rows: DataFrame, column: str) -> list[dt.date]:
    """Distinct calendar days of one batch: as many as data arrives late, however many rows."""
    return [r[0] for r in rows.select(F.to_date(column)).distinct().collect() if r[0] is not None]


# Loads ---------------------------------------------------------------------

def load_waqi_batch(wh: Warehouse, batch: DataFrame, as_of: str) -> DataFrame:
    """Key check, conform, quarantine rejects, insert if absent.  Returns the
    rows attempted for each city (those that pass the key check, replays included)."""
    # Parsed once: the quarantine, the report and the load all read the cache.
    classified = loading.classify_waqi(batch).persist(StorageLevel.MEMORY_AND_DISK)
    wh.quarantine("waqi_rejects", loading.waqi_rejects(classified))
    attempted = wh.report_attempted("waqi", classified)
    wh.append_new("waqi_readings", loading.conform_waqi(classified, as_of))
    classified.unpersist()
    return attempted


def load_openaq_batch(wh: Warehouse, batch: DataFrame, as_of: str) -> DataFrame:
    classified = loading.classify_openaq(batch).persist(StorageLevel.MEMORY_AND_DISK)
    wh.quarantine("openaq_rejects", loading.rejected_rows(classified))
    attempted = wh.report_attempted("openaq", classified)
    wh.append_new("openaq_readings", loading.conform_openaq(classified, as_of))
    classified.unpersist()
    return attempted


def load_forecast_batch(wh: Warehouse, batch: DataFrame, as_of: str) -> DataFrame:
    classified = loading.classify_forecasts(batch).persist(StorageLevel.MEMORY_AND_DISK)
    wh.quarantine("forecast_rejects", loading.rejected_rows(classified))
    attempted = wh.report_attempted("forecast", classified)
    wh.upsert_forecasts(loading.conform_forecasts(classified, as_of))
    classified.unpersist()
    return attempted


def ingest_waqi_payloads(wh: Warehouse, payloads: DataFrame, boxes: DataFrame, as_of: str) -> DataFrame:
    """Captured first-provider payloads into the stored readings: failed payloads
    and bad rows are quarantined.  Returns the rows attempted for each city."""
    wh.quarantine("payload_failures", p.payload_failures(payloads))
    active = p.filter_active_stations(p.flatten_stations(payloads, boxes))
    candidates = ingest.waqi_candidates(active, p.flatten_feed(payloads))
    classified = loading.classify_waqi(candidates, time_is_text=False).persist(StorageLevel.MEMORY_AND_DISK)
    wh.quarantine("waqi_rejects", loading.waqi_rejects(classified))
    attempted = wh.report_attempted("waqi", classified)
    wh.append_new("waqi_readings", loading.conform_waqi(classified, as_of))
    classified.unpersist()
    return attempted


def ingest_openaq_payloads(wh: Warehouse, payloads: DataFrame, as_of: str) -> DataFrame:
    """Captured second-provider payloads into the stored readings, likewise."""
    wh.quarantine("payload_failures", p.payload_failures(payloads))
    useful = ingest.filter_useful_locations(ingest.pivot_measurements(p.flatten_measurements(payloads)))
    snapshot = ingest.openaq_snapshot(p.flatten_locations(payloads), useful)
    classified = loading.classify_openaq(snapshot, time_is_text=False).persist(StorageLevel.MEMORY_AND_DISK)
    wh.quarantine("openaq_rejects", loading.rejected_rows(classified))
    attempted = wh.report_attempted("openaq", classified)
    wh.append_new("openaq_readings", loading.conform_openaq(classified, as_of))
    classified.unpersist()
    return attempted


def ingest_forecast_payloads(wh: Warehouse, payloads: DataFrame, as_of: str) -> None:
    """Forecasts of captured city feeds into the stored ones."""
    wh.quarantine("payload_failures", p.payload_failures(payloads))
    wh.upsert_forecasts(loading.forecast_candidates(p.flatten_forecast(payloads), as_of))


# Layers --------------------------------------------------------------------

def staged_views(wh: Warehouse, days: list[dt.date] | None = None) -> dict[str, DataFrame]:
    """The staging relations, over all stored readings or those of some days."""
    waqi = staging.stage_waqi(wh.raw_or_empty("waqi_readings", days=days))
    openaq = staging.stage_openaq(wh.raw_or_empty("openaq_readings", days=days))
    return {"stg_waqi__readings": waqi, "stg_openaq__readings": openaq, "stg_all__readings": staging.union_readings(waqi, openaq)}


def publish_layers(wh: Warehouse, daily: DataFrame) -> None:
    """Replace the daily table and both marts in one step.  The daily table is
    computed once; the marts read what was written."""
    wh.layers.publish({
        DAILY: lambda _: daily,
        HEALTH: lambda new: models.health_risk(new[DAILY]),
        ANOMALIES: lambda new: models.anomaly_events(new[DAILY]),
    })


def materialize_layers(wh: Warehouse) -> DataFrame:
    """Publish staging as views and rebuild the daily table and both marts in
    full.  Returns (relation, kind, row_count)."""
    views = staged_views(wh)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    publish_layers(wh, models.city_daily(views["stg_all__readings"]))
    for name in (HEALTH, ANOMALIES):
        wh.analyze(name)
    counts = [(name, "view", views[name].count()) for name in views] + [(name, "table", wh.table(name).count()) for name in LAYERS]
    return wh.spark.createDataFrame(counts, "relation string, kind string, row_count bigint")


def refresh_days(wh: Warehouse, touched: DataFrame) -> None:
    """Bring the layers up to date after readings of some city-days were stored.

    ``touched`` has city (staged spelling) and reading_date.  Only those days of
    the raw tables are read.  Windows then run over the stored daily rows of these
    cities, and every row that a changed day reaches is replaced, in all three
    tables at once: up to 29 rows later, and anomalies that are none any more go.
    """
    key = models.DAY_KEY
    if wh.table(DAILY) is None:
        publish_layers(wh, models.city_daily(staged_views(wh)["stg_all__readings"]))
        return
    touched = touched.select(*key).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    days = dates_of(touched, "reading_date")
    if not days:
        return
    readings = staged_views(wh, days)["stg_all__readings"].join(touched, key, "left_semi")
    fresh = models.daily_rows(readings).withColumn("changed", F.lit(True))
    old = wh.table(DAILY).join(touched.select("city").distinct(), "city", "left_semi").join(touched, key, "left_anti")
    rows = old.withColumn("changed", F.lit(False)).select(fresh.columns).unionByName(fresh)
    rows = models.with_rolling_averages(rows).withColumn("reached", models.reached_by(F.col("changed")))
    # The joins below use these rows several times over, where Spark wouldn't find them in
    # its cache and would read the readings again each time.
    path = shared_workspace(wh.spark, "city-days")
    rows.write.parquet(path)
    rows = wh.spark.read.schema(rows.schema).parquet(path)
    reached = rows.where("reached").select(*key)
    months = dates_of(reached.select(wh.layers.period_of(F.col("reading_date")).alias("month")), "month")
    daily = rows.select(*models.CITY_DAILY_COLUMNS)

    def renewed(name: str, computed: DataFrame) -> DataFrame:
        kept = wh.layers.read(name, only=months).join(reached, key, "left_anti")
        return kept.unionByName(computed.join(reached, key, "left_semi").select(kept.columns))

    if months:
        wh.layers.publish({
            DAILY: lambda _: renewed(DAILY, daily),
            HEALTH: lambda _: renewed(HEALTH, models.health_risk(daily)),
            ANOMALIES: lambda _: renewed(ANOMALIES, models.anomaly_events(daily)),
        }, replaced=months)
    touched.unpersist()


def relations(wh: Warehouse) -> dict[str, DataFrame]:
    waqi, openaq = wh.raw_or_empty("waqi_readings"), wh.raw_or_empty("openaq_readings")
    return {
        "waqi_readings": waqi, "openaq_readings": openaq, "stg_waqi__readings": staging.stage_waqi(waqi),
        HEALTH: wh.table(HEALTH), ANOMALIES: wh.table(ANOMALIES),
    }


def column_checks(wh: Warehouse) -> DataFrame:
    rels = relations(wh)
    return quality.check_not_null(rels).unionByName(quality.check_unique(rels)).unionByName(quality.check_accepted_values(rels))


def settled(checks: DataFrame) -> DataFrame:
    """Check results are a fixed, small number of rows (one per declared
    check), so they are evaluated once and kept on the driver; warnings and
    the returned table then share one evaluation."""
    rows = checks.collect()
    return checks.sparkSession.createDataFrame(rows, checks.schema)


def warn_failures(checks: DataFrame) -> list[str]:
    """Log each failed check; returns what was logged."""
    failed = [f"{r['check']} on {r['table']}.{r['column']}: observed {r['observed']}" for r in checks.where(~F.col("passed")).collect()]
    for text in failed:
        log.warning("failed check %s", text)
    return failed


def fail_unless_passed(checks: DataFrame) -> None:
    failed = warn_failures(checks)
    if failed:
        raise ValidationFailed("; ".join(failed))


def end_to_end_refresh(wh: Warehouse, waqi: DataFrame, openaq: DataFrame, forecasts: DataFrame, as_of: str) -> DataFrame:
    """Load the three landed batches, validate (warn only), publish the
    layers, then run the column checks and the hazardous-without-anomaly
    report.  Failed checks never stop publication."""
    with single_run(wh.spark, wh.path("runs")) as lease:
        load_waqi_batch(wh, waqi, as_of)
        load_openaq_batch(wh, openaq, as_of)
        load_forecast_batch(wh, forecasts, as_of)
        validation = settled(quality.validate_waqi(wh.raw_or_empty("waqi_readings"), as_of))
        warn_failures(validation)
        lease.check()
        materialize_layers(wh)
        hazardous = models.hazardous_without_anomaly(wh.table(HEALTH), wh.table(ANOMALIES))
        report = quality.report_check("hazardous_without_anomaly", HEALTH, "aqi_category", hazardous)
        after = settled(column_checks(wh).unionByName(report))
        warn_failures(after)
        return validation.unionByName(after)


def scheduled_refresh(wh: Warehouse, openaq: DataFrame, as_of: str, raise_on_failure: bool = False) -> DataFrame:
    """The six-hourly run; RunActive if another one is under way.

    Cities are loaded together in one job: no row makes it fail, and a city's rows
    only touch its own keys.  Strict validation follows.  A missing AQI counts
    where there is PM2.5 to compute it from.  If a check fails, the layers stay as
    they are (ValidationFailed with ``raise_on_failure``).

    One row per city: rows_attempted, and, the same in all rows, rows_stored (all
    stored rows of the provider) and tests_failed (column checks after the
    rebuild), both null if validation stopped the run."""
    with single_run(wh.spark, wh.path("runs")) as lease:
        attempted = load_openaq_batch(wh, openaq, as_of)
        computable = F.col("pm25") > 0
        validation = settled(quality.validate_openaq(wh.raw_or_empty("openaq_readings"), as_of, computable))
        stored = failed_tests = None
        if warn_failures(validation):
            log.error("validation failed; the daily table and marts were not rebuilt")
            if raise_on_failure:
                fail_unless_passed(validation)
        else:
            lease.check()
            materialize_layers(wh)
            failed_tests = len(warn_failures(settled(column_checks(wh))))
            stored = wh.raw_or_empty("openaq_readings").count()
            log.info("stored second-provider rows: %d", stored)
        return attempted.withColumns({"rows_stored": F.lit(stored).cast("long"), "tests_failed": F.lit(failed_tests).cast("long")})
