"""One function per job, each taking a SparkSession and the folder that
holds the landed tables (``waqi_batches``, ``openaq_batches``,
``forecast_batches``, ``payloads``, ``city_bounds``), and returning a
DataFrame.  The raw tables are those that a first load of the landed batches into
empty tables stores, at load instant ``as_of``.

Jobs that write take ``warehouse_dir``, the root of the stored tables; without one
they write to a new folder beside the session's checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import DEFAULT_AS_OF
from smogline.functions import aqi as aqi_rules
from smogline.operators import ingest, loading, models, places, prediction, quality, reports, serving, staging
from smogline.plans import dashboard
from smogline.plans import warehouse as w
from smogline.schemas import RAW_SCHEMAS
from smogline.session import prepare_session, shared_workspace
from smogline.sources import payloads, tables
from smogline.sources.tables import read_landed


def _landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_landed(spark, tables_dir, name)


# What a first load of the landed tables stores, and the models over it -------

def raw_waqi(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return loading.load_waqi(None, _landed(spark, tables_dir, "waqi_batches"), as_of)


def raw_openaq(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return loading.load_openaq(None, _landed(spark, tables_dir, "openaq_batches"), as_of)


def raw_forecasts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return loading.load_forecasts(None, _landed(spark, tables_dir, "forecast_batches"), as_of)


def daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.city_daily(union_readings(spark, tables_dir))


def risk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.health_risk(daily_rows(spark, tables_dir))


def anomaly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.anomaly_events(daily_rows(spark, tables_dir))


# Loads that write --------------------------------------------------------------

def _warehouse(spark: SparkSession, warehouse_dir: str | None, name: str) -> w.Warehouse:
    prepare_session(spark)
    return w.Warehouse(spark, warehouse_dir or shared_workspace(spark, name))


def load_waqi(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed first-provider row into the stored readings, which are
    returned; rejected rows and the rows attempted per city are stored beside them."""
    wh = _warehouse(spark, warehouse_dir, "load")
    w.load_waqi_batch(wh, _landed(spark, tables_dir, "waqi_batches"), as_of)
    return wh.raw_or_empty("waqi_readings")


def load_openaq(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed second-provider row into the stored readings, likewise."""
    wh = _warehouse(spark, warehouse_dir, "load")
    w.load_openaq_batch(wh, _landed(spark, tables_dir, "openaq_batches"), as_of)
    return wh.raw_or_empty("openaq_readings")


def upsert_forecasts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Upsert every landed forecast row into the stored forecasts, likewise."""
    wh = _warehouse(spark, warehouse_dir, "load")
    w.load_forecast_batch(wh, _landed(spark, tables_dir, "forecast_batches"), as_of)
    return wh.raw_or_empty("waqi_forecasts")


def _published(spark: SparkSession, warehouse_dir: str | None, name: str, rows: DataFrame) -> DataFrame:
    """Replace one stored layer by the rows, and read it back."""
    wh = _warehouse(spark, warehouse_dir, "layer")
    wh.layers.publish({name: lambda _: rows})
    return wh.table(name)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the three loaders make of every landed row, counted per source and city."""
    names = {"waqi": "waqi_batches", "openaq": "openaq_batches", "forecast": "forecast_batches"}
    return loading.load_audit({source: _landed(spark, tables_dir, name) for source, name in names.items()})


# Staging and models -------------------------------------------------------

def stage_waqi(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored first-provider readings cleaned: plausible AQI, trimmed text, UTC day and hour."""
    return staging.stage_waqi(raw_waqi(spark, tables_dir, as_of))


def stage_openaq(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored second-provider readings cleaned, with inferred dominant pollutant and a source tag."""
    return staging.stage_openaq(raw_openaq(spark, tables_dir, as_of))


def union_readings(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Both staged providers on 21 aligned columns, tagged by source, not deduplicated."""
    return staging.union_readings(stage_waqi(spark, tables_dir, as_of), stage_openaq(spark, tables_dir, as_of))


def city_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC day: AQI mean and extremes, pollutant means, mean coordinates, reading count."""
    return models.city_daily_stats(union_readings(spark, tables_dir))


def city_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct stations per city and day across both providers."""
    return models.city_station_count(union_readings(spark, tables_dir))


def approx_city_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate (HyperLogLog++) distinct stations per city and day."""
    return models.approx_city_station_count(union_readings(spark, tables_dir))


def city_dominant_pollutant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent dominant pollutant per city and day, ties to the smallest text."""
    return models.city_dominant_pollutant(union_readings(spark, tables_dir))


def rolling_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row trailing means of daily AQI and PM2.5 per city."""
    return models.rolling_averages(union_readings(spark, tables_dir))


def city_daily(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the daily city table: statistics, distinct stations, dominant pollutant, rolling means."""
    return _published(spark, warehouse_dir, w.DAILY, daily_rows(spark, tables_dir))


def trailing_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of daily AQI over the 29 previous rows per city."""
    return models.trailing_baseline(daily_rows(spark, tables_dir))


def z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard score and percent above baseline of each city-day's AQI."""
    return models.z_scores(daily_rows(spark, tables_dir))


def anomaly_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days with z >= 2.5, graded Medium, High or Critical."""
    return models.anomaly_severity(daily_rows(spark, tables_dir))


def anomaly_events(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the anomaly mart."""
    return _published(spark, warehouse_dir, w.ANOMALIES, anomaly_rows(spark, tables_dir))


def health_risk(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the health-risk mart."""
    return _published(spark, warehouse_dir, w.HEALTH, risk_rows(spark, tables_dir))


def aqi_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health category of each city-day's mean AQI."""
    return models.aqi_categories(daily_rows(spark, tables_dir))


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI as a percentage of 300, capped at 100."""
    return models.risk_scores(daily_rows(spark, tables_dir))


def day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each city's mean AQI from its previous row."""
    return models.day_over_day(daily_rows(spark, tables_dir))


def above_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a city-day's mean AQI is more than 20% above its rolling mean."""
    return models.above_baseline(daily_rows(spark, tables_dir))


def hazardous_without_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hazardous city-days without an anomaly row (a report; rows are expected)."""
    daily = daily_rows(spark, tables_dir)
    return models.hazardous_without_anomaly(models.health_risk(daily), models.anomaly_events(daily))


def pm25_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health category of each staged reading's PM2.5 concentration."""
    return staging.pm25_categories(union_readings(spark, tables_dir))


def infer_dominant_pollutant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred dominant pollutant of each stored second-provider reading."""
    return staging.dominant_pollutants(raw_openaq(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored first-provider reading per station."""
    return serving.latest_per_key(raw_waqi(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored first-provider rows per exact city text, plus a total row."""
    return quality.row_counts(raw_waqi(spark, tables_dir))


def scan_raw(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """(table, id) of every row of the three stored raw tables, read with their
    declared types.  Without a warehouse the landed tables are loaded into a new one."""
    wh = _warehouse(spark, warehouse_dir, "scan")
    if warehouse_dir is None:
        w.load_waqi_batch(wh, _landed(spark, tables_dir, "waqi_batches"), as_of)
        w.load_openaq_batch(wh, _landed(spark, tables_dir, "openaq_batches"), as_of)
        w.load_forecast_batch(wh, _landed(spark, tables_dir, "forecast_batches"), as_of)
    return tables.scan_raw({name: wh.raw_or_empty(name) for name in RAW_SCHEMAS})


# Loading steps ------------------------------------------------------------

def filter_required_keys(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """(source, arrival_seq) of landed rows whose required keys are all present;
    how many each source dropped is stored as a report."""
    kept, dropped = loading.required_key_report({
        "waqi": _landed(spark, tables_dir, "waqi_batches"),
        "openaq": _landed(spark, tables_dir, "openaq_batches"),
        "forecast": _landed(spark, tables_dir, "forecast_batches"),
    })
    _warehouse(spark, warehouse_dir, "keys").report("rows_dropped", dropped)
    return kept


def conform_raw(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Landed first-provider rows coerced to the raw readings schema (replays
    kept); rows that can't be are quarantined."""
    classified = loading.classify_waqi(_landed(spark, tables_dir, "waqi_batches"))
    _warehouse(spark, warehouse_dir, "conform").quarantine("waqi_rejects", loading.waqi_rejects(classified))
    return loading.conform_waqi(classified, as_of)


def conform_rejects(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Quarantine landed first-provider rows that fail key checks or coercion, with the reason."""
    classified = loading.classify_waqi(_landed(spark, tables_dir, "waqi_batches"))
    return _warehouse(spark, warehouse_dir, "conform").quarantine("waqi_rejects", loading.waqi_rejects(classified))


def pm25_to_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AQI computed from each landed second-provider row's unrounded PM2.5."""
    batch = _landed(spark, tables_dir, "openaq_batches")
    return batch.select("arrival_seq", "pm25").dropDuplicates(["arrival_seq"]).select(
        "arrival_seq", "pm25", aqi_rules.pm25_to_aqi(F.col("pm25")).alias("aqi")
    )


# Serving ------------------------------------------------------------------

def latest_city_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest health-risk row of every city."""
    return serving.latest_city_snapshot(risk_rows(spark, tables_dir))


def city_history(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, city: str | None = None) -> DataFrame:
    """Health-risk rows of the last 31 dates."""
    return serving.city_history(risk_rows(spark, tables_dir), as_of, city)


def city_forecast(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, city: str | None = None) -> DataFrame:
    """Stored forecast rows from today on."""
    return serving.city_forecast(raw_forecasts(spark, tables_dir, as_of), as_of, city)


def recent_anomalies(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 50 newest anomalies of the last 31 dates, ranked."""
    return serving.recent_anomalies(anomaly_rows(spark, tables_dir), as_of)


def latest_city_anomaly(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, city: str | None = None) -> DataFrame:
    """Per lower-cased city, the newest anomaly of the last four dates."""
    return serving.latest_city_anomaly(anomaly_rows(spark, tables_dir), as_of, city)


def recent_weather(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, city: str | None = None) -> DataFrame:
    """Mean temperature and humidity per lower-cased city over the last 48 hours."""
    return serving.recent_weather(raw_waqi(spark, tables_dir, as_of), as_of, city)


def city_stations(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, city: str | None = None) -> DataFrame:
    """Per lower-cased city, newest readings of up to 15 stations of the last 48 hours."""
    return serving.city_stations(raw_waqi(spark, tables_dir, as_of), as_of, city)


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most polluted and 5 cleanest cities by their newest daily mean AQI."""
    return serving.leaderboard(risk_rows(spark, tables_dir))


def city_feed(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, city: str | None = None) -> DataFrame:
    """Per lower-cased city, a feed document shaped like the provider's own feed."""
    return serving.city_feed(
        risk_rows(spark, tables_dir), raw_waqi(spark, tables_dir, as_of),
        raw_forecasts(spark, tables_dir, as_of), as_of, city,
    )


# Reports ------------------------------------------------------------------

def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive unhealthy days per city."""
    return reports.pollution_episodes(risk_rows(spark, tables_dir))


def monthly_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month, days by health category, days without data, anomalies and the worst day."""
    daily = daily_rows(spark, tables_dir)
    return reports.monthly_city_report(models.health_risk(daily), models.anomaly_events(daily))


def forecast_skill_by_lead(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How far PM2.5 forecasts missed, per city and days ahead."""
    return reports.forecast_skill_by_lead(_landed(spark, tables_dir, "forecast_batches"), daily_rows(spark, tables_dir), as_of)


def station_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of polls of each station that failed or gave no AQI."""
    return reports.station_health(*[_landed(spark, tables_dir, name) for name in ("payloads", "city_bounds", "waqi_batches")])


def provider_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each second-provider location against its nearest first-provider station."""
    return reports.provider_calibration(union_readings(spark, tables_dir))


def forecast_accuracy(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored PM2.5 forecasts of past days against what was observed."""
    return reports.forecast_accuracy(raw_forecasts(spark, tables_dir, as_of), daily_rows(spark, tables_dir), as_of)


def predict_city_aqi(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each city's AQI today and on the next two days, and what such predictions were worth."""
    return prediction.predict_city_aqi(daily_rows(spark, tables_dir), as_of)


def city_pollutant_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and seven-row means of six pollutants per city, one row per pollutant."""
    return reports.city_pollutant_trend(union_readings(spark, tables_dir))


def unify_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which city each spelling in the readings stands for."""
    return places.unify_city_names(union_readings(spark, tables_dir), _landed(spark, tables_dir, "city_bounds"))


def air_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily AQI on a grid over every city, estimated from the stations nearby."""
    return places.air_map(union_readings(spark, tables_dir), _landed(spark, tables_dir, "city_bounds"))


# Quality ------------------------------------------------------------------

def validate_waqi(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Three data-quality counts on stored first-provider readings; failed ones are logged."""
    checks = w.settled(quality.validate_waqi(raw_waqi(spark, tables_dir, as_of), as_of))
    w.warn_failures(checks)
    return checks


def validate_openaq(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Three data-quality counts on stored second-provider readings (7-hour
    freshness).  ``strict`` fails the job if any check failed, naming them all."""
    checks = w.settled(quality.validate_openaq(raw_openaq(spark, tables_dir, as_of), as_of))
    if strict:
        w.fail_unless_passed(checks)
    return checks


def _relations(spark: SparkSession, tables_dir: str, as_of: str) -> dict[str, DataFrame]:
    waqi, openaq = raw_waqi(spark, tables_dir, as_of), raw_openaq(spark, tables_dir, as_of)
    daily = daily_rows(spark, tables_dir)
    return {
        "waqi_readings": waqi, "openaq_readings": openaq, "stg_waqi__readings": staging.stage_waqi(waqi),
        w.HEALTH: models.health_risk(daily), w.ANOMALIES: models.anomaly_events(daily),
    }


def check_not_null(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Null counts of the declared not-null columns of raw, staging and marts."""
    return quality.check_not_null(_relations(spark, tables_dir, as_of))


def check_unique(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Repeated non-null ids in both raw tables and the staged reading id."""
    return quality.check_unique(_relations(spark, tables_dir, as_of))


def check_accepted_values(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Values outside the health categories and anomaly severities."""
    return quality.check_accepted_values(_relations(spark, tables_dir, as_of))


# Payloads -----------------------------------------------------------------

def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed(spark, tables_dir, "payloads")


def filter_ok_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-provider payloads whose body is a JSON object with status 'ok'."""
    return payloads.filter_ok_payloads(_payloads(spark, tables_dir))


def payload_failures(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Quarantine payloads that yield no data, with the reason."""
    failed = payloads.payload_failures(_payloads(spark, tables_dir))
    return _warehouse(spark, warehouse_dir, "payloads").quarantine("payload_failures", failed)


def flatten_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations listed in successful bounds responses of configured cities."""
    return payloads.flatten_stations(_payloads(spark, tables_dir), _landed(spark, tables_dir, "city_bounds"))


def filter_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stations with an integer AQI text."""
    return payloads.filter_active_stations(flatten_stations(spark, tables_dir))


def stations_in_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which city boxes contain each listed station (edges inclusive)."""
    return ingest.stations_in_bounds(
        payloads.listed_stations(_payloads(spark, tables_dir)), _landed(spark, tables_dir, "city_bounds")
    )


def flatten_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per successful station or city feed."""
    return payloads.flatten_feed(_payloads(spark, tables_dir))


def flatten_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pollutant and day of each city feed's outlook."""
    return payloads.flatten_forecast(_payloads(spark, tables_dir))


def flatten_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per second-provider location listed in a locations response."""
    return payloads.flatten_locations(_payloads(spark, tables_dir))


def flatten_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measurement of a latest response."""
    return payloads.flatten_measurements(_payloads(spark, tables_dir))


def pivot_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per latest response: last value per pollutant and the reading time."""
    return ingest.pivot_measurements(flatten_measurements(spark, tables_dir)).drop("poll_id")


def filter_useful_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted rows with at least one of pm25, pm10, no2, o3."""
    pivoted = ingest.pivot_measurements(flatten_measurements(spark, tables_dir))
    return ingest.filter_useful_locations(pivoted).drop("poll_id")


def station_feed_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active stations joined to their station feeds in the same poll."""
    return ingest.station_feed_join(filter_active_stations(spark, tables_dir), flatten_feed(spark, tables_dir))


def city_feed_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-feed readings for polls and cities without an active station."""
    return ingest.city_feed_fallback(filter_active_stations(spark, tables_dir), flatten_feed(spark, tables_dir))


def openaq_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations joined to their useful latest measurements, with computed AQI."""
    p = _payloads(spark, tables_dir)
    useful = ingest.filter_useful_locations(ingest.pivot_measurements(payloads.flatten_measurements(p)))
    return ingest.openaq_snapshot(payloads.flatten_locations(p), useful)


def ingest_waqi_payloads(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Captured first-provider payloads to the stored readings, which are returned."""
    wh = _warehouse(spark, warehouse_dir, "payloads")
    w.ingest_waqi_payloads(wh, _payloads(spark, tables_dir), _landed(spark, tables_dir, "city_bounds"), as_of)
    return wh.raw_or_empty("waqi_readings")


def ingest_openaq_payloads(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Captured second-provider payloads to the stored readings, which are returned."""
    wh = _warehouse(spark, warehouse_dir, "payloads")
    w.ingest_openaq_payloads(wh, _payloads(spark, tables_dir), as_of)
    return wh.raw_or_empty("openaq_readings")


def ingest_forecast_payloads(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Captured city feeds to the stored forecasts, which are returned."""
    wh = _warehouse(spark, warehouse_dir, "payloads")
    w.ingest_forecast_payloads(wh, _payloads(spark, tables_dir), as_of)
    return wh.raw_or_empty("waqi_forecasts")


# Runs ---------------------------------------------------------------------------

def materialize_layers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Load the landed batches, then publish staging views and rebuild the
    daily table and marts; returns each relation's row count."""
    wh = _warehouse(spark, warehouse_dir, "materialize")
    w.load_waqi_batch(wh, _landed(spark, tables_dir, "waqi_batches"), as_of)
    w.load_openaq_batch(wh, _landed(spark, tables_dir, "openaq_batches"), as_of)
    return w.materialize_layers(wh)


def end_to_end_refresh(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """One run from landed batches to published marts and their checks."""
    landed = (_landed(spark, tables_dir, name) for name in ("waqi_batches", "openaq_batches", "forecast_batches"))
    return w.end_to_end_refresh(_warehouse(spark, warehouse_dir, "refresh"), *landed, as_of)


def scheduled_refresh(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """The scheduled second-provider run: rows attempted per city, rows stored, failed tests."""
    return w.scheduled_refresh(_warehouse(spark, warehouse_dir, "scheduled"), _landed(spark, tables_dir, "openaq_batches"), as_of)


def publish_dashboard(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Every response of the dashboard as a stored document.  Without a warehouse
    the landed tables are loaded and modelled in a new one first."""
    wh = _warehouse(spark, warehouse_dir, "dashboard")
    if warehouse_dir is None:
        w.load_waqi_batch(wh, _landed(spark, tables_dir, "waqi_batches"), as_of)
        w.load_openaq_batch(wh, _landed(spark, tables_dir, "openaq_batches"), as_of)
        w.load_forecast_batch(wh, _landed(spark, tables_dir, "forecast_batches"), as_of)
        w.publish_layers(wh, models.city_daily(w.staged_views(wh)["stg_all__readings"]))
    dashboard.publish(wh, as_of)
    return dashboard.documents(wh)
