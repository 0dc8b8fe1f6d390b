"""The same jobs stated as DuckDB SQL over the landed tables, registered as
views under their table names.  They are written independently of the
Spark code (exact means by integer arithmetic, explicit mode ranking) and
serve as its test: both must return the same rows.  DuckDB runs with its
session time zone set to UTC."""

from __future__ import annotations

import re

AS_OF = "TIMESTAMP '2027-01-01 00:00:00'"
TODAY = "DATE '2027-01-01'"
ISO = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$"
AQI_TEXT = r"^\s*-?[0-9]+\s*$"


def _dec(col: str, dtype: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS {dtype})"


def _instant(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{ISO}') THEN (try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"


def _mean(expr: str, scale_in: int, k: int, dtype: str, over: str = "") -> str:
    """Exact mean rounded half away from zero, by integer arithmetic."""
    u = f"sum(CAST(({expr}) * {10 ** scale_in} AS HUGEINT)){over}"
    n = f"count({expr}){over}"
    a = f"({u} * {10 ** k})"
    b = f"({10 ** scale_in} * {n})"
    r = f"(sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})))"
    unit = "0." + "0" * (k - 1) + "1"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({r} AS DECIMAL(38,0)) * {unit} AS {dtype}) END)"


RAW_WAQI_SQL = f"""
WITH kept AS (
  SELECT * FROM waqi_batches
  WHERE station_id IS NOT NULL AND station_id <> 0 AND reading_time IS NOT NULL AND reading_time <> ''
), conf AS (
  SELECT arrival_seq AS id, city, station_name, station_id,
         CAST(regexp_extract(aqi, '^\\s*(-?[0-9]+)\\s*$', 1) AS INTEGER) AS aqi,
         dominant_pollutant,
         {_dec('pm25', 'DECIMAL(10,2)')} AS pm25, {_dec('pm10', 'DECIMAL(10,2)')} AS pm10,
         {_dec('no2', 'DECIMAL(10,2)')} AS no2, {_dec('o3', 'DECIMAL(10,2)')} AS o3,
         {_dec('co', 'DECIMAL(10,4)')} AS co, {_dec('so2', 'DECIMAL(10,2)')} AS so2,
         {_dec('temperature', 'DECIMAL(6,2)')} AS temperature, {_dec('humidity', 'DECIMAL(6,2)')} AS humidity,
         {_dec('latitude', 'DECIMAL(9,6)')} AS latitude, {_dec('longitude', 'DECIMAL(9,6)')} AS longitude,
         {_instant('reading_time')} AS reading_time,
         {AS_OF} AS inserted_at
  FROM kept
  WHERE (aqi IS NULL OR regexp_matches(aqi, '{AQI_TEXT}')) AND {_instant('reading_time')} IS NOT NULL
)
SELECT * FROM conf
QUALIFY row_number() OVER (PARTITION BY station_id, reading_time ORDER BY id) = 1
"""

PM25_TO_AQI = """
CASE WHEN {x} IS NULL OR {x} < 0 THEN NULL
     WHEN {x} < 12.05 THEN CAST(round_even((50.0 - 0.0) / (12.0 - 0.0) * ({x} - 0.0) + 0.0, 0) AS INTEGER)
     WHEN {x} < 35.45 THEN CAST(round_even((100.0 - 51.0) / (35.4 - 12.1) * ({x} - 12.1) + 51.0, 0) AS INTEGER)
     WHEN {x} < 55.45 THEN CAST(round_even((150.0 - 101.0) / (55.4 - 35.5) * ({x} - 35.5) + 101.0, 0) AS INTEGER)
     WHEN {x} <= 150.45 THEN CAST(round_even((200.0 - 151.0) / (150.4 - 55.5) * ({x} - 55.5) + 151.0, 0) AS INTEGER)
     WHEN {x} <= 250.45 THEN CAST(round_even((300.0 - 201.0) / (250.4 - 150.5) * ({x} - 150.5) + 201.0, 0) AS INTEGER)
     WHEN {x} <= 350.45 THEN CAST(round_even((400.0 - 301.0) / (350.4 - 250.5) * ({x} - 250.5) + 301.0, 0) AS INTEGER)
     WHEN {x} <= 500.45 THEN CAST(round_even((500.0 - 401.0) / (500.4 - 350.5) * ({x} - 350.5) + 401.0, 0) AS INTEGER)
     ELSE 500 END"""


def _aqi(x: str) -> str:
    # Literals as DOUBLE so the arithmetic is binary floating point.
    expr = PM25_TO_AQI.replace("{x}", f"CAST({x} AS DOUBLE)")
    return re.sub(r"(?<![\w.])(\d+\.\d+)(?![\w.])", r"CAST(\1 AS DOUBLE)", expr)


PM25_TO_AQI_SQL = f"""
SELECT DISTINCT arrival_seq, pm25, {_aqi('pm25')} AS aqi FROM openaq_batches
"""

RAW_OPENAQ_SQL = f"""
WITH kept AS (
  SELECT * FROM openaq_batches
  WHERE location_id IS NOT NULL AND location_id <> 0 AND reading_time IS NOT NULL AND reading_time <> ''
), conf AS (
  SELECT arrival_seq AS id, city, station_name, location_id,
         {_dec('pm25', 'DECIMAL(10,2)')} AS pm25, {_dec('pm10', 'DECIMAL(10,2)')} AS pm10,
         {_dec('no2', 'DECIMAL(10,2)')} AS no2, {_dec('o3', 'DECIMAL(10,2)')} AS o3,
         {_dec('co', 'DECIMAL(10,4)')} AS co, {_dec('so2', 'DECIMAL(10,2)')} AS so2,
         {_aqi('pm25')} AS aqi_computed,
         {_dec('latitude', 'DECIMAL(9,6)')} AS latitude, {_dec('longitude', 'DECIMAL(9,6)')} AS longitude,
         country_code,
         {_instant('reading_time')} AS reading_time,
         {AS_OF} AS inserted_at
  FROM kept
  WHERE {_instant('reading_time')} IS NOT NULL
)
SELECT * FROM conf
QUALIFY row_number() OVER (PARTITION BY location_id, reading_time ORDER BY id) = 1
"""

RAW_FORECASTS_SQL = f"""
WITH kept AS (
  SELECT *, CASE WHEN regexp_matches(forecast_day, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(forecast_day AS DATE) END AS day
  FROM forecast_batches
  WHERE city IS NOT NULL AND city <> '' AND forecast_day IS NOT NULL AND forecast_day <> ''
    AND pollutant IS NOT NULL AND pollutant <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, day, pollutant ORDER BY arrival_seq) AS first_rank,
            row_number() OVER (PARTITION BY city, day, pollutant ORDER BY arrival_seq DESC) AS last_rank
  FROM kept WHERE day IS NOT NULL
)
SELECT f.arrival_seq AS id, f.city, f.day AS forecast_day, f.pollutant,
       {_dec('l.avg', 'DECIMAL(8,2)')} AS avg, {_dec('l.min', 'DECIMAL(8,2)')} AS min, {_dec('l.max', 'DECIMAL(8,2)')} AS max,
       {_dec('f.latitude', 'DECIMAL(9,6)')} AS latitude, {_dec('f.longitude', 'DECIMAL(9,6)')} AS longitude,
       {AS_OF} AS fetched_at
FROM ranked f JOIN ranked l ON f.city = l.city AND f.day = l.day AND f.pollutant = l.pollutant
WHERE f.first_rank = 1 AND l.last_rank = 1
"""

_STAGE_COLS = """
  trim(city, ' ') AS city, trim(station_name, ' ') AS station_name, {sid} AS station_id, {aqi} AS aqi, {dom} AS dominant_pollutant,
  CASE WHEN pm25 < 0 THEN NULL ELSE pm25 END AS pm25, CASE WHEN pm10 < 0 THEN NULL ELSE pm10 END AS pm10,
  CASE WHEN no2 < 0 THEN NULL ELSE no2 END AS no2, CASE WHEN o3 < 0 THEN NULL ELSE o3 END AS o3,
  CASE WHEN co < 0 THEN NULL ELSE co END AS co, CASE WHEN so2 < 0 THEN NULL ELSE so2 END AS so2,
  {t} AS temperature, {h} AS humidity, latitude, longitude,
  reading_time AS reading_timestamp, CAST(reading_time AS DATE) AS reading_date,
  CAST(hour(reading_time) AS INTEGER) AS reading_hour"""

STAGE_WAQI_SQL = f"""
SELECT id AS reading_id, {_STAGE_COLS.format(sid='station_id', aqi='aqi', dom="lower(trim(dominant_pollutant, ' '))", t='temperature', h='humidity')},
       inserted_at
FROM ({RAW_WAQI_SQL}) r WHERE aqi BETWEEN 0 AND 500 AND reading_time IS NOT NULL
"""

_INFER = """CASE WHEN pm25 >= 35.5 THEN 'pm25' WHEN pm10 >= 55 THEN 'pm10' WHEN no2 >= 100 THEN 'no2'
  WHEN o3 >= 100 THEN 'o3' WHEN so2 >= 75 THEN 'so2' WHEN co >= 9 THEN 'co' ELSE 'pm25' END"""

STAGE_OPENAQ_SQL = f"""
SELECT id AS reading_id, {_STAGE_COLS.format(sid='location_id', aqi='aqi_computed', dom=_INFER, t='CAST(NULL AS DECIMAL(6,2))', h='CAST(NULL AS DECIMAL(6,2))')},
       'openaq' AS data_source, inserted_at
FROM ({RAW_OPENAQ_SQL}) r WHERE aqi_computed BETWEEN 0 AND 500 AND reading_time IS NOT NULL
"""

INFER_DOMINANT_POLLUTANT_SQL = f"SELECT id, {_INFER} AS dominant_pollutant FROM ({RAW_OPENAQ_SQL}) r"

UNION_READINGS_SQL = f"""
SELECT reading_id, city, station_name, station_id, aqi, dominant_pollutant, pm25, pm10, no2, o3, co, so2,
       temperature, humidity, latitude, longitude, reading_timestamp, reading_date, reading_hour,
       'waqi' AS data_source, inserted_at
FROM ({STAGE_WAQI_SQL}) w
UNION ALL
SELECT * FROM ({STAGE_OPENAQ_SQL}) o
"""

CITY_DAILY_STATS_SQL = f"""
SELECT city, reading_date,
  {_mean('aqi', 0, 1, 'DECIMAL(10,1)')} AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
  {_mean('pm25', 2, 2, 'DECIMAL(12,2)')} AS avg_pm25, max(pm25) AS max_pm25,
  {_mean('pm10', 2, 2, 'DECIMAL(12,2)')} AS avg_pm10, {_mean('no2', 2, 2, 'DECIMAL(12,2)')} AS avg_no2,
  {_mean('o3', 2, 2, 'DECIMAL(12,2)')} AS avg_o3,
  {_mean('latitude', 6, 6, 'DECIMAL(12,6)')} AS city_lat, {_mean('longitude', 6, 6, 'DECIMAL(12,6)')} AS city_lon,
  count(*) AS reading_count
FROM ({UNION_READINGS_SQL}) u GROUP BY city, reading_date
"""

CITY_STATION_COUNT_SQL = f"""
SELECT city, reading_date, count(DISTINCT station_id) AS station_count
FROM ({UNION_READINGS_SQL}) u GROUP BY city, reading_date
"""

CITY_DOMINANT_POLLUTANT_SQL = f"""
WITH g AS (SELECT DISTINCT city, reading_date FROM ({UNION_READINGS_SQL}) u),
c AS (
  SELECT city, reading_date, dominant_pollutant, count(*) AS n FROM ({UNION_READINGS_SQL}) u
  WHERE dominant_pollutant IS NOT NULL GROUP BY ALL
), best AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY city, reading_date ORDER BY n DESC, encode(dominant_pollutant)) = 1
)
SELECT g.city, g.reading_date, best.dominant_pollutant FROM g LEFT JOIN best USING (city, reading_date)
"""

_W7 = " OVER (PARTITION BY city ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"

CITY_DAILY_SQL = f"""
WITH s AS ({CITY_DAILY_STATS_SQL}), c AS ({CITY_STATION_COUNT_SQL}), d AS ({CITY_DOMINANT_POLLUTANT_SQL})
SELECT s.*, c.station_count, d.dominant_pollutant,
  {_mean('s.avg_aqi', 1, 1, 'DECIMAL(10,1)', _W7)} AS rolling_7d_avg_aqi,
  {_mean('s.avg_pm25', 2, 2, 'DECIMAL(12,2)', _W7)} AS rolling_7d_avg_pm25
FROM s JOIN c USING (city, reading_date) JOIN d USING (city, reading_date)
"""

ROLLING_AVERAGES_SQL = f"SELECT city, reading_date, rolling_7d_avg_aqi, rolling_7d_avg_pm25 FROM ({CITY_DAILY_SQL}) d"

_CATEGORY = """CASE WHEN avg_aqi <= 50 THEN 'Good' WHEN avg_aqi <= 100 THEN 'Moderate'
  WHEN avg_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN avg_aqi <= 200 THEN 'Unhealthy'
  WHEN avg_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""
_WC = " OVER (PARTITION BY city ORDER BY reading_date)"

HEALTH_RISK_SQL = f"""
SELECT city, reading_date, avg_aqi, max_aqi, min_aqi, avg_pm25, avg_pm10, avg_no2, avg_o3,
  rolling_7d_avg_aqi, rolling_7d_avg_pm25, city_lat, city_lon, reading_count, station_count, dominant_pollutant,
  {_CATEGORY} AS aqi_category,
  CAST(least(100, round(avg_aqi / 3, 1)) AS DECIMAL(4,1)) AS risk_score,
  CAST(avg_aqi - lag(avg_aqi){_WC} AS DECIMAL(10,1)) AS day_over_day_change,
  coalesce(avg_aqi > 1.20 * rolling_7d_avg_aqi, false) AS is_above_7d_baseline
FROM ({CITY_DAILY_SQL}) d
"""

_W29 = " OVER (PARTITION BY city ORDER BY reading_date ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING)"

BASELINE_SQL = f"""
WITH d AS ({CITY_DAILY_SQL}), w AS (
  SELECT d.*,
    count(avg_aqi){_W29} AS n,
    sum(CAST(avg_aqi * 10 AS HUGEINT)){_W29} AS s10,
    sum(CAST(avg_aqi * 10 AS HUGEINT) * CAST(avg_aqi * 10 AS HUGEINT)){_W29} AS q100
  FROM d
)
SELECT *,
  CASE WHEN n > 0 THEN CAST(s10 AS DOUBLE) / 10.0 / n END AS rolling_mean,
  CASE WHEN n >= 2 THEN sqrt(CAST(n * q100 - s10 * s10 AS DOUBLE) / 100.0 / (n * (n - 1))) END AS rolling_stddev,
  CAST(avg_aqi * 10 AS HUGEINT) * n - s10 AS excess10
FROM w
"""

TRAILING_BASELINE_SQL = f"SELECT city, reading_date, rolling_mean, rolling_stddev FROM ({BASELINE_SQL}) b"

Z_SQL = f"""
SELECT *,
  CASE WHEN rolling_stddev > 0 THEN round(CAST(CAST(excess10 AS DOUBLE) / 10.0 / (n * rolling_stddev) AS DECIMAL(30,10)), 2) END::DECIMAL(10,2) AS z_score,
  CASE WHEN s10 <> 0 THEN round(CAST(excess10 AS DECIMAL(38,0)) * 100 / CAST(s10 AS DECIMAL(38,0)), 1) END::DECIMAL(10,1) AS pct_above_baseline
FROM ({BASELINE_SQL}) b
"""

Z_SCORES_SQL = f"SELECT city, reading_date, z_score, pct_above_baseline FROM ({Z_SQL}) z"

ANOMALY_EVENTS_SQL = f"""
SELECT city, reading_date, avg_aqi AS anomaly_aqi,
  CAST(CAST((2 * s10 + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS baseline_mean_aqi,
  CAST(round(CAST(rolling_stddev AS DECIMAL(30,10)), 2) AS DECIMAL(12,2)) AS baseline_stddev,
  z_score, pct_above_baseline, dominant_pollutant, station_count, city_lat, city_lon,
  CASE WHEN z_score >= 4 THEN 'Critical' WHEN z_score >= 3 THEN 'High' ELSE 'Medium' END AS severity
FROM ({Z_SQL}) z
WHERE z_score >= 2.5 AND rolling_mean IS NOT NULL AND avg_aqi > 0
"""

HAZARDOUS_WITHOUT_ANOMALY_SQL = f"""
SELECT h.city, h.reading_date, h.aqi_category, h.avg_aqi FROM ({HEALTH_RISK_SQL}) h
WHERE h.aqi_category = 'Hazardous'
  AND NOT EXISTS (SELECT 1 FROM ({ANOMALY_EVENTS_SQL}) a WHERE a.city = h.city AND a.reading_date = h.reading_date)
"""

LATEST_CITY_SNAPSHOT_SQL = f"""
SELECT city, reading_date, avg_aqi, aqi_category, risk_score, dominant_pollutant, avg_pm25, avg_pm10, avg_no2,
  avg_o3, rolling_7d_avg_aqi, city_lat AS latitude, city_lon AS longitude, station_count, day_over_day_change,
  is_above_7d_baseline
FROM ({HEALTH_RISK_SQL}) h QUALIFY row_number() OVER (PARTITION BY city ORDER BY reading_date DESC) = 1
"""

CITY_HISTORY_SQL = f"""
SELECT city, reading_date, avg_aqi, max_aqi, min_aqi, aqi_category, risk_score, dominant_pollutant, avg_pm25,
  avg_pm10, avg_no2, avg_o3, rolling_7d_avg_aqi, day_over_day_change, city_lat AS latitude, city_lon AS longitude
FROM ({HEALTH_RISK_SQL}) h WHERE reading_date >= {TODAY} - INTERVAL 30 DAY
"""

CITY_FORECAST_SQL = f"""
SELECT city, forecast_day, pollutant, avg, min, max FROM ({RAW_FORECASTS_SQL}) f WHERE forecast_day >= {TODAY}
"""

RECENT_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reading_date DESC, encode(city)) AS INTEGER) AS rank,
  city, reading_date, anomaly_aqi, baseline_mean_aqi, pct_above_baseline, severity, dominant_pollutant,
  city_lat AS latitude, city_lon AS longitude
FROM ({ANOMALY_EVENTS_SQL}) a WHERE reading_date >= {TODAY} - INTERVAL 30 DAY
ORDER BY reading_date DESC, encode(city) LIMIT 50
"""

LATEST_CITY_ANOMALY_SQL = f"""
SELECT lower(city) AS city_key, city, reading_date, anomaly_aqi, baseline_mean_aqi, pct_above_baseline, severity,
  dominant_pollutant
FROM ({ANOMALY_EVENTS_SQL}) a WHERE reading_date >= {TODAY} - INTERVAL 3 DAY
QUALIFY row_number() OVER (PARTITION BY lower(city) ORDER BY reading_date DESC, encode(city)) = 1
"""

LEADERBOARD_SQL = f"""
WITH latest AS (
  SELECT * FROM ({HEALTH_RISK_SQL}) h WHERE avg_aqi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY reading_date DESC) = 1
), worst AS (
  SELECT 'worst' AS board, CAST(row_number() OVER (ORDER BY avg_aqi DESC, encode(city)) AS INTEGER) AS rank, * FROM latest
), best AS (
  SELECT 'best' AS board, CAST(row_number() OVER (ORDER BY avg_aqi ASC, encode(city) DESC) AS INTEGER) AS rank, * FROM latest
)
SELECT board, rank, city, avg_aqi, aqi_category, dominant_pollutant, reading_date, day_over_day_change FROM worst WHERE rank <= 10
UNION ALL
SELECT board, rank, city, avg_aqi, aqi_category, dominant_pollutant, reading_date, day_over_day_change FROM best WHERE rank <= 5
"""

LATEST_PER_KEY_SQL = f"""
SELECT * FROM ({RAW_WAQI_SQL}) r QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY reading_time DESC) = 1
"""

ROW_COUNTS_SQL = f"""
SELECT city, count(*) AS row_count FROM ({RAW_WAQI_SQL}) r GROUP BY city
UNION ALL SELECT NULL, count(*) FROM ({RAW_WAQI_SQL}) r
"""

RECENT_WEATHER_SQL = f"""
SELECT lower(city) AS city_key,
  {_mean('temperature', 2, 6, 'DECIMAL(16,6)')} AS avg_temperature,
  {_mean('humidity', 2, 6, 'DECIMAL(16,6)')} AS avg_humidity
FROM ({RAW_WAQI_SQL}) r WHERE reading_time > {AS_OF} - INTERVAL 48 HOUR GROUP BY lower(city)
"""

CITY_STATIONS_SQL = f"""
WITH recent AS (
  SELECT *, lower(city) AS city_key FROM ({RAW_WAQI_SQL}) r
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND reading_time > {AS_OF} - INTERVAL 48 HOUR
  QUALIFY row_number() OVER (PARTITION BY lower(city), station_id ORDER BY reading_time DESC) = 1
), lowest AS (
  SELECT *, trunc(epoch({AS_OF}) - epoch(reading_time)) AS secs FROM recent
  QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY station_id) <= 15
)
SELECT city_key, station_id AS uid, coalesce(CAST(aqi AS VARCHAR), '-') AS aqi,
  CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
  CASE WHEN station_name IS NULL OR station_name = '' THEN 'Station ' || station_id ELSE station_name END AS name,
  CASE WHEN trunc(secs / 60) < 2 THEN 'Just now'
       WHEN trunc(secs / 60) < 60 THEN CAST(CAST(trunc(secs / 60) AS BIGINT) AS VARCHAR) || ' min ago'
       ELSE CAST(CAST(trunc(secs / 60) AS BIGINT) // 60 AS VARCHAR) || 'h ago' END AS time
FROM lowest
"""

VALIDATE_WAQI_SQL = f"""
SELECT 'no_null_aqi' AS "check", 'waqi_readings' AS "table", 'aqi' AS "column",
  count(*) FILTER (WHERE aqi IS NULL) AS observed, count(*) FILTER (WHERE aqi IS NULL) = 0 AS passed FROM ({RAW_WAQI_SQL}) r
UNION ALL
SELECT 'no_future_timestamps', 'waqi_readings', 'reading_time',
  count(*) FILTER (WHERE reading_time > {AS_OF} + INTERVAL 1 HOUR), count(*) FILTER (WHERE reading_time > {AS_OF} + INTERVAL 1 HOUR) = 0 FROM ({RAW_WAQI_SQL}) r
UNION ALL
SELECT 'recent_data_exists', 'waqi_readings', 'inserted_at',
  count(*) FILTER (WHERE inserted_at > {AS_OF} - INTERVAL 2 HOUR), count(*) FILTER (WHERE inserted_at > {AS_OF} - INTERVAL 2 HOUR) > 0 FROM ({RAW_WAQI_SQL}) r
"""

FILTER_REQUIRED_KEYS_SQL = """
SELECT DISTINCT 'waqi' AS source, arrival_seq FROM waqi_batches
  WHERE station_id IS NOT NULL AND station_id <> 0 AND reading_time IS NOT NULL AND reading_time <> ''
UNION ALL
SELECT DISTINCT 'openaq', arrival_seq FROM openaq_batches
  WHERE location_id IS NOT NULL AND location_id <> 0 AND reading_time IS NOT NULL AND reading_time <> ''
UNION ALL
SELECT DISTINCT 'forecast', arrival_seq FROM forecast_batches
  WHERE city IS NOT NULL AND city <> '' AND forecast_day IS NOT NULL AND forecast_day <> '' AND pollutant IS NOT NULL AND pollutant <> ''
"""

CONFORM_REJECTS_SQL = f"""
SELECT DISTINCT arrival_seq, station_id, aqi, reading_time,
  CASE WHEN station_id IS NULL OR station_id = 0 OR reading_time IS NULL OR reading_time = '' THEN 'missing_key'
       WHEN aqi IS NOT NULL AND NOT regexp_matches(aqi, '{AQI_TEXT}') THEN 'bad_aqi'
       ELSE 'bad_time' END AS reason
FROM waqi_batches
WHERE station_id IS NULL OR station_id = 0 OR reading_time IS NULL OR reading_time = ''
   OR (aqi IS NOT NULL AND NOT regexp_matches(aqi, '{AQI_TEXT}'))
   OR {_instant('reading_time')} IS NULL
"""

AQI_CATEGORY_SQL = f"SELECT city, reading_date, avg_aqi, aqi_category FROM ({HEALTH_RISK_SQL}) h"

RISK_SCORE_SQL = f"SELECT city, reading_date, risk_score FROM ({HEALTH_RISK_SQL}) h"

DAY_OVER_DAY_SQL = f"SELECT city, reading_date, day_over_day_change FROM ({HEALTH_RISK_SQL}) h"

ABOVE_BASELINE_SQL = f"SELECT city, reading_date, is_above_7d_baseline FROM ({HEALTH_RISK_SQL}) h"

ANOMALY_SEVERITY_SQL = f"SELECT city, reading_date, z_score, severity FROM ({ANOMALY_EVENTS_SQL}) a"

PM25_CATEGORY_SQL = f"""
SELECT data_source, reading_id, pm25,
  CASE WHEN pm25 IS NULL THEN NULL WHEN pm25 <= 12.0 THEN 'Good' WHEN pm25 <= 35.4 THEN 'Moderate'
       WHEN pm25 <= 55.4 THEN 'Unhealthy for Sensitive Groups' WHEN pm25 <= 150.4 THEN 'Unhealthy'
       WHEN pm25 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS pm25_category
FROM ({UNION_READINGS_SQL}) u
"""

VALIDATE_OPENAQ_SQL = f"""
SELECT 'no_null_aqi' AS "check", 'openaq_readings' AS "table", 'aqi_computed' AS "column",
  count(*) FILTER (WHERE aqi_computed IS NULL) AS observed, count(*) FILTER (WHERE aqi_computed IS NULL) = 0 AS passed FROM ({RAW_OPENAQ_SQL}) r
UNION ALL
SELECT 'no_future_timestamps', 'openaq_readings', 'reading_time',
  count(*) FILTER (WHERE reading_time > {AS_OF} + INTERVAL 1 HOUR), count(*) FILTER (WHERE reading_time > {AS_OF} + INTERVAL 1 HOUR) = 0 FROM ({RAW_OPENAQ_SQL}) r
UNION ALL
SELECT 'recent_data_exists', 'openaq_readings', 'inserted_at',
  count(*) FILTER (WHERE inserted_at > {AS_OF} - INTERVAL 7 HOUR), count(*) FILTER (WHERE inserted_at > {AS_OF} - INTERVAL 7 HOUR) > 0 FROM ({RAW_OPENAQ_SQL}) r
"""

SCAN_RAW_SQL = f"""
SELECT 'waqi_readings' AS "table", id FROM ({RAW_WAQI_SQL}) w
UNION ALL SELECT 'openaq_readings', id FROM ({RAW_OPENAQ_SQL}) o
UNION ALL SELECT 'waqi_forecasts', id FROM ({RAW_FORECASTS_SQL}) f
"""


def _not_null(table: str, source: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT 'not_null' AS \"check\", '{table}' AS \"table\", '{c}' AS \"column\", "
        f"count(*) FILTER (WHERE {c} IS NULL) AS observed, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({source}) s"
        for c in cols
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join([
    _not_null("waqi_readings", RAW_WAQI_SQL, ["id", "city", "station_id", "reading_time"]),
    _not_null("openaq_readings", RAW_OPENAQ_SQL, ["id", "city", "location_id", "reading_time"]),
    _not_null("stg_waqi__readings", STAGE_WAQI_SQL, ["reading_id", "city", "station_id", "aqi", "reading_timestamp"]),
    _not_null("fct_aqi_health_risk", HEALTH_RISK_SQL, ["city", "reading_date", "avg_aqi"]),
    _not_null("fct_anomaly_events", ANOMALY_EVENTS_SQL, ["city", "reading_date", "z_score"]),
])


def _unique(table: str, source: str, col: str) -> str:
    return (
        f"SELECT 'unique' AS \"check\", '{table}' AS \"table\", '{col}' AS \"column\", count(*) AS observed, count(*) = 0 AS passed "
        f"FROM (SELECT {col} FROM ({source}) s WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1) d"
    )


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join([
    _unique("waqi_readings", RAW_WAQI_SQL, "id"),
    _unique("openaq_readings", RAW_OPENAQ_SQL, "id"),
    _unique("stg_waqi__readings", STAGE_WAQI_SQL, "reading_id"),
])

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT 'accepted_values' AS "check", 'fct_aqi_health_risk' AS "table", 'aqi_category' AS "column",
  count(DISTINCT aqi_category) FILTER (WHERE aqi_category NOT IN ('Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy', 'Hazardous')) AS observed,
  count(DISTINCT aqi_category) FILTER (WHERE aqi_category NOT IN ('Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy', 'Hazardous')) = 0 AS passed
FROM ({HEALTH_RISK_SQL}) h
UNION ALL
SELECT 'accepted_values', 'fct_anomaly_events', 'severity',
  count(DISTINCT severity) FILTER (WHERE severity NOT IN ('Critical', 'High', 'Medium', 'Low')),
  count(DISTINCT severity) FILTER (WHERE severity NOT IN ('Critical', 'High', 'Medium', 'Low')) = 0
FROM ({ANOMALY_EVENTS_SQL}) a
"""

_VALID_PAYLOADS = """
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM payloads
"""

FILTER_OK_PAYLOADS_SQL = f"""
WITH v AS ({_VALID_PAYLOADS})
SELECT arrival_seq, poll_id, kind, city FROM v
WHERE kind IN ('bounds', 'station_feed', 'city_feed') AND json_type(j) = 'OBJECT'
  AND json_type(j, '$.status') = 'VARCHAR' AND json_extract_string(j, '$.status') = 'ok'
"""

PAYLOAD_FAILURES_SQL = f"""
WITH v AS ({_VALID_PAYLOADS}), c AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         coalesce(json_type(j, '$.status') = 'VARCHAR' AND json_extract_string(j, '$.status') = 'ok', false) AS ok,
         coalesce(json_type(j, '$.results') = 'ARRAY', false) AS has_results
  FROM v
)
SELECT arrival_seq, poll_id, kind, city, request_id,
  CASE WHEN body IS NULL OR body = '' THEN 'missing'
       WHEN NOT is_object THEN 'unparsable'
       WHEN kind IN ('bounds', 'station_feed', 'city_feed') THEN 'status'
       ELSE 'no_results' END AS reason
FROM c
WHERE body IS NULL OR body = '' OR NOT is_object
   OR (kind IN ('bounds', 'station_feed', 'city_feed') AND NOT ok)
   OR (kind IN ('locations', 'latest') AND NOT has_results)
"""


def _jnum(doc: str, path: str) -> str:
    """A JSON number as DOUBLE; anything else (text, null, absent) is null."""
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END)")


def _jint(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) END)")


def _jtext(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') <> 'NULL' THEN json_extract_string({doc}, '{path}') END)"


_OK_WAQI = f"""
  SELECT * FROM ({_VALID_PAYLOADS}) v
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.status') = 'VARCHAR' AND json_extract_string(j, '$.status') = 'ok'
"""

LISTED_STATIONS_SQL = f"""
SELECT ok.arrival_seq, CAST(t.pos - 1 AS INTEGER) AS pos, ok.poll_id, ok.city,
  {_jint('t.el', '$.uid')} AS uid, {_jtext('t.el', '$.aqi')} AS aqi,
  {_jnum('t.el', '$.lat')} AS lat, {_jnum('t.el', '$.lon')} AS lon,
  {_jtext('t.el', '$.station.name')} AS station_name
FROM ({_OK_WAQI}) ok, unnest(json_extract(ok.j, '$.data[*]')) WITH ORDINALITY AS t(el, pos)
WHERE ok.kind = 'bounds' AND json_type(ok.j, '$.data') = 'ARRAY'
"""

FLATTEN_STATIONS_SQL = f"SELECT * FROM ({LISTED_STATIONS_SQL}) s WHERE city IN (SELECT city FROM city_bounds)"

FILTER_ACTIVE_STATIONS_SQL = f"SELECT * FROM ({FLATTEN_STATIONS_SQL}) s WHERE regexp_matches(aqi, '^-*[0-9]+$')"

STATIONS_IN_BOUNDS_SQL = f"""
SELECT DISTINCT s.uid, b.city FROM ({LISTED_STATIONS_SQL}) s JOIN city_bounds b
  ON s.lat BETWEEN b.lat_min AND b.lat_max AND s.lon BETWEEN b.lon_min AND b.lon_max
WHERE s.uid IS NOT NULL
"""

FLATTEN_LOCATIONS_SQL = f"""
SELECT v.arrival_seq, CAST(t.pos - 1 AS INTEGER) AS pos, v.poll_id, v.city, v.country,
  {_jint('t.el', '$.id')} AS location_id, coalesce({_jtext('t.el', '$.name')}, '') AS name,
  {_jnum('t.el', '$.coordinates.latitude')} AS latitude, {_jnum('t.el', '$.coordinates.longitude')} AS longitude
FROM ({_VALID_PAYLOADS}) v, unnest(json_extract(v.j, '$.results[*]')) WITH ORDINALITY AS t(el, pos)
WHERE v.kind = 'locations' AND json_type(v.j) = 'OBJECT' AND json_type(v.j, '$.results') = 'ARRAY'
"""

FLATTEN_MEASUREMENTS_SQL = f"""
SELECT v.arrival_seq, CAST(t.pos - 1 AS INTEGER) AS pos, v.poll_id, v.request_id AS location_id,
  lower(coalesce({_jtext('t.el', '$.parameter.name')}, '')) AS parameter,
  {_jnum('t.el', '$.value')} AS value,
  CASE WHEN json_type(t.el, '$.datetime') = 'OBJECT' THEN nullif({_jtext('t.el', '$.datetime.utc')}, '')
       WHEN json_type(t.el, '$.datetime') = 'VARCHAR' THEN json_extract_string(t.el, '$.datetime') END AS time_text,
  v.fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM ({_VALID_PAYLOADS}) v, unnest(json_extract(v.j, '$.results[*]')) WITH ORDINALITY AS t(el, pos)
WHERE v.kind = 'latest' AND json_type(v.j) = 'OBJECT' AND json_type(v.j, '$.results') = 'ARRAY'
"""

PIVOT_MEASUREMENTS_SQL = f"""
WITH m AS ({FLATTEN_MEASUREMENTS_SQL}), t AS (
  SELECT arrival_seq, arg_max(time_text, pos) AS time_text FROM m WHERE time_text IS NOT NULL GROUP BY arrival_seq
)
SELECT m.arrival_seq, any_value(m.location_id) AS location_id,
  arg_max(value, pos) FILTER (WHERE parameter = 'pm25' AND value IS NOT NULL) AS pm25,
  arg_max(value, pos) FILTER (WHERE parameter = 'pm10' AND value IS NOT NULL) AS pm10,
  arg_max(value, pos) FILTER (WHERE parameter = 'no2' AND value IS NOT NULL) AS no2,
  arg_max(value, pos) FILTER (WHERE parameter = 'o3' AND value IS NOT NULL) AS o3,
  arg_max(value, pos) FILTER (WHERE parameter = 'co' AND value IS NOT NULL) AS co,
  arg_max(value, pos) FILTER (WHERE parameter = 'so2' AND value IS NOT NULL) AS so2,
  CASE WHEN any_value(t.arrival_seq) IS NULL THEN any_value(m.fetched_at) ELSE {_instant('any_value(t.time_text)')} END AS reading_time
FROM m LEFT JOIN t USING (arrival_seq) GROUP BY m.arrival_seq
"""

FILTER_USEFUL_LOCATIONS_SQL = f"""
SELECT * FROM ({PIVOT_MEASUREMENTS_SQL}) p WHERE coalesce(pm25, pm10, no2, o3) IS NOT NULL
"""

FLATTEN_FORECAST_SQL = f"""
WITH ok AS (SELECT * FROM ({_OK_WAQI}) o WHERE kind = 'city_feed' AND json_type(j, '$.data.forecast.daily') = 'OBJECT'),
k AS (SELECT ok.*, unnest(json_keys(json_extract(j, '$.data.forecast.daily'))) AS pollutant FROM ok)
SELECT k.arrival_seq, k.pollutant, CAST(t.pos - 1 AS INTEGER) AS pos, k.poll_id, k.city,
  {_jtext('t.el', '$.day')} AS forecast_day, {_jnum('t.el', '$.avg')} AS avg, {_jnum('t.el', '$.min')} AS min,
  {_jnum('t.el', '$.max')} AS max,
  {_jnum('k.j', '$.data.city.geo[0]')} AS latitude, {_jnum('k.j', '$.data.city.geo[1]')} AS longitude
FROM k, unnest(TRY_CAST(json_extract(k.j, '$.data.forecast.daily."' || k.pollutant || '"') AS JSON[])) WITH ORDINALITY AS t(el, pos)
"""


def _iaqi(name: str) -> str:
    return _jnum("j", f"$.data.iaqi.{name}.v")


FLATTEN_FEED_SQL = f"""
SELECT arrival_seq, poll_id, kind, city, request_id, {_jint('j', '$.data.idx')} AS idx,
  coalesce({_jtext('j', '$.data.city.name')}, '') AS station_name,
  {_jtext('j', '$.data.aqi')} AS aqi,
  coalesce({_jtext('j', '$.data.dominentpol')}, '') AS dominant_pollutant,
  {_iaqi('pm25')} AS pm25, {_iaqi('pm10')} AS pm10, {_iaqi('no2')} AS no2, {_iaqi('o3')} AS o3,
  {_iaqi('co')} AS co, {_iaqi('so2')} AS so2, {_iaqi('t')} AS temperature, {_iaqi('h')} AS humidity,
  {_jnum('j', '$.data.city.geo[0]')} AS latitude, {_jnum('j', '$.data.city.geo[1]')} AS longitude,
  CASE WHEN coalesce({_jtext('j', '$.data.time.iso')}, '') = '' THEN fetched_at AT TIME ZONE 'UTC'
       ELSE {_instant(_jtext('j', '$.data.time.iso'))} END AS reading_time
FROM ({_OK_WAQI}) ok WHERE kind IN ('station_feed', 'city_feed')
"""

_READING_COLS = """arrival_seq, poll_id, city, station_id, station_name, aqi, dominant_pollutant, pm25, pm10, no2, o3,
  co, so2, temperature, humidity, latitude, longitude, reading_time"""

STATION_FEED_JOIN_SQL = f"""
SELECT f.arrival_seq, f.poll_id, a.city, a.uid AS station_id, f.station_name, f.aqi, f.dominant_pollutant,
  f.pm25, f.pm10, f.no2, f.o3, f.co, f.so2, f.temperature, f.humidity, f.latitude, f.longitude, f.reading_time
FROM ({FILTER_ACTIVE_STATIONS_SQL}) a JOIN ({FLATTEN_FEED_SQL}) f
  ON f.kind = 'station_feed' AND f.poll_id = a.poll_id AND f.request_id = a.uid
"""

CITY_FEED_FALLBACK_SQL = f"""
SELECT arrival_seq, poll_id, city, CASE WHEN idx IS NULL OR idx = 0 THEN 0 ELSE idx END AS station_id,
  station_name, aqi, dominant_pollutant, pm25, pm10, no2, o3, co, so2, temperature, humidity, latitude, longitude, reading_time
FROM ({FLATTEN_FEED_SQL}) f
WHERE kind = 'city_feed'
  AND NOT EXISTS (SELECT 1 FROM ({FILTER_ACTIVE_STATIONS_SQL}) a WHERE a.poll_id = f.poll_id AND a.city = f.city)
"""

OPENAQ_SNAPSHOT_SQL = f"""
WITH wide AS (
  SELECT p.*, m.poll_id FROM ({FILTER_USEFUL_LOCATIONS_SQL}) p
  JOIN (SELECT DISTINCT arrival_seq, poll_id FROM ({FLATTEN_MEASUREMENTS_SQL}) x) m USING (arrival_seq)
)
SELECT p.arrival_seq, p.poll_id, l.city, l.country AS country_code, l.name AS station_name, p.location_id,
  p.pm25, p.pm10, p.no2, p.o3, p.co, p.so2, {_aqi('p.pm25')} AS aqi_computed, l.latitude, l.longitude, p.reading_time
FROM wide p JOIN ({FLATTEN_LOCATIONS_SQL}) l ON l.poll_id = p.poll_id AND l.location_id = p.location_id
"""

INGEST_WAQI_PAYLOADS_SQL = f"""
WITH c AS (
  SELECT {_READING_COLS} FROM ({STATION_FEED_JOIN_SQL}) s
  UNION ALL SELECT {_READING_COLS} FROM ({CITY_FEED_FALLBACK_SQL}) f
), conf AS (
  SELECT arrival_seq AS id, city, station_name, station_id,
    CAST(regexp_extract(aqi, '^\\s*(-?[0-9]+)\\s*$', 1) AS INTEGER) AS aqi, dominant_pollutant,
    {_dec('pm25', 'DECIMAL(10,2)')} AS pm25, {_dec('pm10', 'DECIMAL(10,2)')} AS pm10,
    {_dec('no2', 'DECIMAL(10,2)')} AS no2, {_dec('o3', 'DECIMAL(10,2)')} AS o3,
    {_dec('co', 'DECIMAL(10,4)')} AS co, {_dec('so2', 'DECIMAL(10,2)')} AS so2,
    {_dec('temperature', 'DECIMAL(6,2)')} AS temperature, {_dec('humidity', 'DECIMAL(6,2)')} AS humidity,
    {_dec('latitude', 'DECIMAL(9,6)')} AS latitude, {_dec('longitude', 'DECIMAL(9,6)')} AS longitude,
    reading_time, {AS_OF} AS inserted_at
  FROM c
  WHERE station_id IS NOT NULL AND station_id <> 0 AND reading_time IS NOT NULL
    AND (aqi IS NULL OR regexp_matches(aqi, '{AQI_TEXT}'))
)
SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY station_id, reading_time ORDER BY id) = 1
"""

INGEST_OPENAQ_PAYLOADS_SQL = f"""
WITH conf AS (
  SELECT arrival_seq AS id, city, station_name, location_id,
    {_dec('pm25', 'DECIMAL(10,2)')} AS pm25, {_dec('pm10', 'DECIMAL(10,2)')} AS pm10,
    {_dec('no2', 'DECIMAL(10,2)')} AS no2, {_dec('o3', 'DECIMAL(10,2)')} AS o3,
    {_dec('co', 'DECIMAL(10,4)')} AS co, {_dec('so2', 'DECIMAL(10,2)')} AS so2,
    aqi_computed, {_dec('latitude', 'DECIMAL(9,6)')} AS latitude, {_dec('longitude', 'DECIMAL(9,6)')} AS longitude,
    country_code, reading_time, {AS_OF} AS inserted_at
  FROM ({OPENAQ_SNAPSHOT_SQL}) s
  WHERE location_id IS NOT NULL AND location_id <> 0 AND reading_time IS NOT NULL
)
SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY location_id, reading_time ORDER BY id) = 1
"""

CONFORM_RAW_SQL = RAW_WAQI_SQL.split("SELECT * FROM conf\nQUALIFY")[0] + "SELECT * FROM conf\n"

MATERIALIZE_LAYERS_SQL = f"""
SELECT 'stg_waqi__readings' AS relation, 'view' AS kind, count(*) AS row_count FROM ({STAGE_WAQI_SQL}) a
UNION ALL SELECT 'stg_openaq__readings', 'view', count(*) FROM ({STAGE_OPENAQ_SQL}) b
UNION ALL SELECT 'stg_all__readings', 'view', count(*) FROM ({UNION_READINGS_SQL}) c
UNION ALL SELECT 'int_city_daily_averages', 'table', count(*) FROM ({CITY_DAILY_SQL}) d
UNION ALL SELECT 'fct_aqi_health_risk', 'table', count(*) FROM ({HEALTH_RISK_SQL}) e
UNION ALL SELECT 'fct_anomaly_events', 'table', count(*) FROM ({ANOMALY_EVENTS_SQL}) f
"""

END_TO_END_REFRESH_SQL = f"""
{VALIDATE_WAQI_SQL}
UNION ALL {CHECK_NOT_NULL_SQL}
UNION ALL {CHECK_UNIQUE_SQL}
UNION ALL {CHECK_ACCEPTED_VALUES_SQL}
UNION ALL
SELECT 'hazardous_without_anomaly', 'fct_aqi_health_risk', 'aqi_category', count(*), count(*) = 0
FROM ({HAZARDOUS_WITHOUT_ANOMALY_SQL}) h
"""

# Column checks can't fail for rows of this provider: their keys are required.
SCHEDULED_REFRESH_SQL = f"""
WITH stored AS ({RAW_OPENAQ_SQL}), verdict AS (
  SELECT count(*) AS n, count(*) > 0 AND count(*) FILTER (WHERE aqi_computed IS NULL AND pm25 > 0) = 0
         AND count(*) FILTER (WHERE reading_time > {AS_OF} + INTERVAL 1 HOUR) = 0 AS passed
  FROM stored
)
SELECT city,
       count(*) FILTER (WHERE location_id IS NOT NULL AND location_id <> 0 AND reading_time IS NOT NULL AND reading_time <> '') AS rows_attempted,
       (SELECT CASE WHEN passed THEN n END FROM verdict) AS rows_stored,
       (SELECT CASE WHEN passed THEN 0 END FROM verdict) AS tests_failed
FROM openaq_batches GROUP BY city
"""


def _audit(source: str, table: str, keys: list[str], missing: str, bad: str, last_wins: bool) -> str:
    columns, order = ", ".join(keys), "DESC" if last_wins else ""
    return f"""
    SELECT '{source}' AS source, city, count(*) AS landed, count(*) FILTER (WHERE NOT missing) AS attempted,
           count(*) FILTER (WHERE copy > 1) AS replayed,
           count(*) FILTER (WHERE copy = 1 AND missing) AS missing_key,
           count(*) FILTER (WHERE copy = 1 AND NOT missing AND bad) AS rejected,
           count(*) FILTER (WHERE copy = 1 AND NOT missing AND NOT bad AND place > 1) AS duplicate,
           count(*) FILTER (WHERE copy = 1 AND NOT missing AND NOT bad AND place = 1) AS stored
    FROM (SELECT *, row_number() OVER (PARTITION BY copy = 1 AND NOT missing AND NOT bad, {columns} ORDER BY arrival_seq {order}) AS place
          FROM (SELECT *, row_number() OVER (PARTITION BY arrival_seq) AS copy, {missing} AS missing, {bad} AS bad FROM {table}) c) p
    GROUP BY city"""


_BAD_TIME = f"{_instant('reading_time')} IS NULL"
LOAD_AUDIT_SQL = "\nUNION ALL\n".join([
    _audit("waqi", "waqi_batches", ["station_id", _instant("reading_time")],
           "coalesce(station_id, 0) = 0 OR coalesce(reading_time, '') = ''",
           f"((aqi IS NOT NULL AND NOT regexp_matches(aqi, '{AQI_TEXT}')) OR {_BAD_TIME})", False),
    _audit("openaq", "openaq_batches", ["location_id", _instant("reading_time")],
           "coalesce(location_id, 0) = 0 OR coalesce(reading_time, '') = ''", _BAD_TIME, False),
    _audit("forecast", "forecast_batches", ["city", "forecast_day", "pollutant"],
           "coalesce(city, '') = '' OR coalesce(forecast_day, '') = '' OR coalesce(pollutant, '') = ''",
           "try_cast(forecast_day AS DATE) IS NULL", True),
])

# A day begins an episode if the day before is not one of the unhealthy ones.
POLLUTION_EPISODES_SQL = f"""
WITH bad AS (
  SELECT city, reading_date, avg_aqi FROM ({HEALTH_RISK_SQL}) h WHERE aqi_category IN ('Unhealthy', 'Very Unhealthy', 'Hazardous')
), begins AS (
  SELECT * FROM bad b WHERE NOT EXISTS (SELECT 1 FROM bad a WHERE a.city = b.city AND a.reading_date = b.reading_date - 1)
), numbered AS (
  SELECT b.*, (SELECT max(s.reading_date) FROM begins s WHERE s.city = b.city AND s.reading_date <= b.reading_date) AS start_date FROM bad b
)
SELECT city, start_date, max(reading_date) AS end_date, count(*) AS days, max(avg_aqi) AS peak_aqi,
       first(reading_date ORDER BY avg_aqi DESC, reading_date) AS peak_date, {_mean('avg_aqi', 1, 1, 'DECIMAL(10,1)')} AS mean_aqi
FROM numbered GROUP BY city, start_date
"""

_MONTH_OF = "CAST(date_trunc('month', reading_date) AS DATE)"
_DAYS_OF = ", ".join(
    f"count(*) FILTER (WHERE aqi_category = '{c}')"
    for c in ("Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous")
)
MONTHLY_CITY_REPORT_SQL = f"""
WITH months AS (
  SELECT city, {_MONTH_OF} AS month, {_DAYS_OF}, day(last_day(min(reading_date))) - count(*) AS missing_days,
         {_mean('avg_aqi', 1, 1, 'DECIMAL(10,1)')} AS mean_aqi, max(avg_aqi) AS worst_aqi,
         first(reading_date ORDER BY avg_aqi DESC, reading_date) AS worst_date
  FROM ({HEALTH_RISK_SQL}) h GROUP BY ALL
), flagged AS (SELECT city, {_MONTH_OF} AS month, count(*) AS n FROM ({ANOMALY_EVENTS_SQL}) a GROUP BY ALL)
SELECT months.* EXCLUDE (mean_aqi, worst_aqi, worst_date), coalesce(n, 0) AS anomaly_days, mean_aqi, worst_aqi, worst_date
FROM months LEFT JOIN flagged USING (city, month)
"""

FORECAST_SKILL_BY_LEAD_SQL = f"""
WITH received AS (
  SELECT DISTINCT arrival_seq, trim(city, ' ') AS city, try_cast(forecast_day AS DATE) AS day, {_dec('avg', 'DECIMAL(8,2)')} AS avg,
         CAST(fetched_at AS DATE) AS fetched
  FROM forecast_batches WHERE pollutant = 'pm25' AND avg IS NOT NULL AND city <> ''
), pairs AS (
  SELECT r.city, r.day - r.fetched AS lead_days, r.avg,
         CAST({PM25_TO_AQI.format(x='CAST(d.avg_pm25 AS DOUBLE)')} AS DECIMAL(8,2)) AS seen
  FROM received r JOIN ({CITY_DAILY_SQL}) d ON d.city = r.city AND d.reading_date = r.day
  WHERE r.day < {TODAY} AND r.day >= r.fetched AND d.avg_pm25 IS NOT NULL
)
SELECT city, lead_days, count(*) AS forecasts, {_mean('avg', 2, 2, 'DECIMAL(12,2)')}, {_mean('seen', 2, 2, 'DECIMAL(12,2)')},
       {_mean('abs(avg - seen)', 2, 2, 'DECIMAL(12,2)')}
FROM pairs GROUP BY city, lead_days
"""

_NO_AQI = "coalesce(trim({}, ' '), '') IN ('', '-')"
STATION_HEALTH_SQL = f"""
WITH failed AS ({PAYLOAD_FAILURES_SQL}), fed AS ({FLATTEN_FEED_SQL}), seen AS (
  SELECT request_id AS station_id, poll_id, 'failed' AS state FROM failed WHERE kind = 'station_feed'
  UNION ALL SELECT request_id, poll_id, CASE WHEN {_NO_AQI.format('aqi')} THEN 'none' ELSE 'good' END FROM fed WHERE kind = 'station_feed'
  UNION ALL SELECT station_id, poll_id, CASE WHEN {_NO_AQI.format('aqi')} THEN 'none' ELSE 'good' END FROM waqi_batches
  UNION ALL SELECT uid, poll_id, 'none' FROM ({FLATTEN_STATIONS_SQL}) s WHERE {_NO_AQI.format('aqi')}
), polls AS (
  SELECT station_id, poll_id, bool_or(state = 'good') AS good, bool_or(state = 'failed') AS failed
  FROM seen WHERE station_id <> 0 GROUP BY station_id, poll_id
)
SELECT station_id, count(*) AS polls, count(*) FILTER (WHERE failed AND NOT good), count(*) FILTER (WHERE NOT failed AND NOT good),
       count(*) FILTER (WHERE NOT good) / count(*)
FROM polls GROUP BY station_id
"""

# Every location is compared with every station.
PROVIDER_CALIBRATION_SQL = f"""
WITH readings AS ({UNION_READINGS_SQL}), sites AS (
  SELECT data_source, station_id AS id, arg_max({{'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE}}, reading_timestamp) AS at
  FROM readings WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0) GROUP BY ALL
), pairs AS (
  SELECT o.id AS location_id, w.id AS station_id,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(w.at.lat - o.at.lat) / 2), 2)
           + cos(radians(o.at.lat)) * cos(radians(w.at.lat)) * pow(sin(radians(w.at.lon - o.at.lon) / 2), 2)))) AS km
  FROM sites o, sites w WHERE o.data_source = 'openaq' AND w.data_source = 'waqi'
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY round(km, 7), w.id) = 1
), hours AS (
  SELECT data_source, station_id AS id, reading_date, reading_hour, avg(aqi) AS aqi FROM readings GROUP BY ALL
)
SELECT location_id, station_id, any_value(km), count(w.aqi), avg(o.aqi) FILTER (WHERE w.aqi IS NOT NULL), avg(w.aqi)
FROM pairs
LEFT JOIN hours o ON o.data_source = 'openaq' AND o.id = location_id
LEFT JOIN hours w ON w.data_source = 'waqi' AND w.id = station_id AND w.reading_date = o.reading_date AND w.reading_hour = o.reading_hour
GROUP BY location_id, station_id
"""

FORECAST_ACCURACY_SQL = f"""
WITH pairs AS (
  SELECT f.city, f.forecast_day, f.avg, d.avg_pm25, {PM25_TO_AQI.format(x='CAST(d.avg_pm25 AS DOUBLE)')} AS seen
  FROM ({RAW_FORECASTS_SQL}) f JOIN ({CITY_DAILY_SQL}) d ON d.city = trim(f.city, ' ') AND d.reading_date = f.forecast_day
  WHERE f.pollutant = 'pm25' AND f.forecast_day < {TODAY}
)
SELECT *, avg - seen FROM pairs
"""

# Every day is compared with all earlier ones of its city, every fit with all earlier days.
PREDICT_CITY_AQI_SQL = f"""
WITH known AS (
  SELECT city, reading_date AS day, avg_aqi AS aqi, CAST(avg_aqi AS DOUBLE) AS y FROM ({CITY_DAILY_SQL}) c WHERE reading_date < {TODAY}
), asked AS (
  SELECT city, day, aqi, CAST(k AS INT) AS ahead FROM known, range(1, 4) r(k)
  UNION ALL
  SELECT DISTINCT city, {TODAY} + CAST(k AS INT) - 1, CAST(NULL AS DECIMAL(10,1)), CAST(k AS INT) FROM known, range(1, 4) r(k)
), seen AS (
  SELECT a.city, a.day, a.aqi, a.ahead, arg_max(k.aqi, k.day) AS naive, avg(k.y) AS usual, avg(k.y) FILTER (k.day >= a.day - a.ahead - 6) AS week
  FROM asked a JOIN known k ON k.city = a.city AND k.day <= a.day - a.ahead GROUP BY ALL
), moves AS (
  SELECT *, CAST(naive AS DOUBLE) AS n, coalesce(week, n) - n AS w, usual - n AS u, CAST(aqi AS DOUBLE) - n AS c FROM seen
), fits AS (
  SELECT p.ahead, p.day, 1 + coalesce(sum(w * w), 0) AS ww, coalesce(sum(w * u), 0) AS wu, 1 + coalesce(sum(u * u), 0) AS uu,
         coalesce(sum(w * c), 0) AS wc, coalesce(sum(u * c), 0) AS uc
  FROM (SELECT DISTINCT ahead, day FROM moves) p LEFT JOIN moves m ON m.ahead = p.ahead AND m.day < p.day AND m.c IS NOT NULL GROUP BY ALL
)
SELECT city, day, CASE WHEN day < {TODAY} THEN 'backtest' ELSE 'forecast' END,
       round(greatest(0, least(500, n + (w * (wc * uu - uc * wu) + u * (uc * ww - wc * wu)) / (ww * uu - wu * wu))), 4), naive, aqi
FROM moves JOIN fits USING (ahead, day)
WHERE day >= {TODAY} OR (ahead = 1 AND day >= {TODAY} - 31)
"""

_TREND = " UNION ALL ".join(
    f"SELECT city, reading_date, '{c}' AS pollutant, {_mean(c, k, k, 'DECIMAL(14,4)')} AS daily FROM readings GROUP BY city, reading_date"
    for c, k in {"pm25": 2, "pm10": 2, "no2": 2, "o3": 2, "co": 4, "so2": 2}.items()
)
_WEEK = " OVER (PARTITION BY city, pollutant ORDER BY reading_date ROWS 6 PRECEDING)"
CITY_POLLUTANT_TREND_SQL = f"""
WITH readings AS ({UNION_READINGS_SQL}), daily AS ({_TREND})
SELECT *, CASE WHEN pollutant = 'co' THEN {_mean('daily', 4, 4, 'DECIMAL(14,4)', _WEEK)} ELSE {_mean('daily', 4, 2, 'DECIMAL(14,4)', _WEEK)} END
FROM daily
"""

# Every site is compared with every box.
UNIFY_CITY_NAMES_SQL = f"""
WITH readings AS (SELECT *, lower(city) AS g FROM ({UNION_READINGS_SQL}) r), sites AS (
  SELECT g, data_source, station_id,
         arg_max({{'lat': latitude, 'lon': longitude}}, reading_timestamp) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS at
  FROM readings GROUP BY ALL
), named AS (SELECT lower(city) AS g, min(city) AS city FROM city_bounds GROUP BY ALL), held AS (
  SELECT g, b.city, count(*) AS n FROM sites s JOIN city_bounds b
    ON s.at.lat BETWEEN {_dec('b.lat_min', 'DECIMAL(20,10)')} - 0.1 AND {_dec('b.lat_max', 'DECIMAL(20,10)')} + 0.1
   AND s.at.lon BETWEEN {_dec('b.lon_min', 'DECIMAL(20,10)')} - 0.1 AND {_dec('b.lon_max', 'DECIMAL(20,10)')} + 0.1
  GROUP BY ALL
), placed AS (SELECT g, first(city ORDER BY n DESC, city) AS city FROM held GROUP BY g),
spelled AS (SELECT g, first(city ORDER BY n DESC, city) AS city FROM (SELECT g, city, count(*) AS n FROM readings GROUP BY ALL) t GROUP BY g)
SELECT DISTINCT r.city, coalesce(n.city, p.city, s.city),
       CASE WHEN n.city IS NOT NULL THEN 'name' WHEN p.city IS NOT NULL THEN 'place' ELSE 'spelling' END,
       (SELECT count(*) FROM sites x WHERE x.g = r.g)
FROM readings r JOIN spelled s USING (g) LEFT JOIN placed p USING (g) LEFT JOIN named n USING (g)
"""

# Every map point is compared with every site.
AIR_MAP_SQL = f"""
WITH readings AS ({UNION_READINGS_SQL}), sites AS (
  SELECT data_source, station_id, arg_max({{'lat': latitude::DOUBLE, 'lon': longitude::DOUBLE}}, reading_timestamp) AS at
  FROM readings WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0) GROUP BY ALL
), points AS (
  SELECT DISTINCT CAST(y.range * 0.1 AS DECIMAL(3,1)) AS lat, CAST(x.range * 0.1 AS DECIMAL(4,1)) AS lon
  FROM range(-900, 901) y, range(-1800, 1801) x, city_bounds b
  WHERE y.range BETWEEN 10 * {_dec('lat_min', 'DECIMAL(20,10)')} AND 10 * {_dec('lat_max', 'DECIMAL(20,10)')}
    AND x.range BETWEEN 10 * {_dec('lon_min', 'DECIMAL(20,10)')} AND 10 * {_dec('lon_max', 'DECIMAL(20,10)')}
), pairs AS (
  SELECT p.lat, p.lon, s.data_source, s.station_id,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.at.lat - p.lat::DOUBLE) / 2), 2)
           + cos(radians(p.lat::DOUBLE)) * cos(radians(s.at.lat)) * pow(sin(radians(s.at.lon - p.lon::DOUBLE) / 2), 2)))) AS km
  FROM points p, sites s
), days AS (SELECT data_source, station_id, reading_date, avg(aqi) AS aqi FROM readings GROUP BY ALL)
SELECT lat, lon, reading_date, sum(aqi / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)), count(*)
FROM pairs JOIN days USING (data_source, station_id) WHERE km <= 25 GROUP BY lat, lon, reading_date
"""

# A reading is current if none of its site that came before it is as new.
UNHEALTHY_ALERTS_SQL = f"""
WITH arrived AS (
  SELECT *, max(reading_timestamp) OVER (PARTITION BY data_source, station_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM ({UNION_READINGS_SQL}) r
), present AS (
  SELECT *, lag(aqi) OVER (PARTITION BY data_source, station_id ORDER BY reading_id) AS previous_aqi
  FROM arrived WHERE newest IS NULL OR reading_timestamp > newest
)
SELECT data_source, station_id, reading_timestamp, city, aqi, previous_aqi
FROM present WHERE aqi > 150 AND (previous_aqi IS NULL OR previous_aqi <= 150)
"""
