"""Fixed schemas for landed batches, stored raw tables and payload bodies.

Nothing in the library infers a schema: every read and every JSON parse
declares its types here.
"""

import re

from pyspark.sql import types as T

_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _struct(columns: str) -> T.StructType:
    """A flat schema from "name type, name type, ..." (no SparkContext needed)."""
    fields = []
    protected = re.sub(r"decimal\((\d+),(\d+)\)", r"decimal(\1;\2)", columns)
    for item in protected.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _type(dtype.replace(";", ","))))
    return T.StructType(fields)


# Landed batch tables, as the polling clients flattened them.
WAQI_BATCH = _struct(
    "arrival_seq bigint, poll_id bigint, city string, station_name string, station_id int, "
    "aqi string, dominant_pollutant string, pm25 double, pm10 double, no2 double, o3 double, "
    "co double, so2 double, temperature double, humidity double, latitude double, "
    "longitude double, reading_time string, fetched_at timestamp"
)
OPENAQ_BATCH = _struct(
    "arrival_seq bigint, poll_id bigint, city string, country_code string, station_name string, "
    "location_id int, pm25 double, pm10 double, no2 double, o3 double, co double, so2 double, "
    "latitude double, longitude double, reading_time string, fetched_at timestamp"
)
FORECAST_BATCH = _struct(
    "arrival_seq bigint, poll_id bigint, city string, forecast_day string, pollutant string, "
    "avg double, min double, max double, latitude double, longitude double, fetched_at timestamp"
)
PAYLOADS = _struct(
    "arrival_seq bigint, poll_id bigint, kind string, city string, country string, "
    "request_id int, fetched_at timestamp, body string"
)
CITY_BOUNDS = _struct("city string, lat_min double, lon_min double, lat_max double, lon_max double")

BATCH_SCHEMAS = {
    "waqi_batches": WAQI_BATCH,
    "openaq_batches": OPENAQ_BATCH,
    "forecast_batches": FORECAST_BATCH,
    "payloads": PAYLOADS,
    "city_bounds": CITY_BOUNDS,
}

# Stored raw tables.
WAQI_READINGS = _struct(
    "id bigint, city string, station_name string, station_id int, aqi int, "
    "dominant_pollutant string, pm25 decimal(10,2), pm10 decimal(10,2), no2 decimal(10,2), "
    "o3 decimal(10,2), co decimal(10,4), so2 decimal(10,2), temperature decimal(6,2), "
    "humidity decimal(6,2), latitude decimal(9,6), longitude decimal(9,6), "
    "reading_time timestamp, inserted_at timestamp"
)
OPENAQ_READINGS = _struct(
    "id bigint, city string, station_name string, location_id int, pm25 decimal(10,2), "
    "pm10 decimal(10,2), no2 decimal(10,2), o3 decimal(10,2), co decimal(10,4), "
    "so2 decimal(10,2), aqi_computed int, latitude decimal(9,6), longitude decimal(9,6), "
    "country_code string, reading_time timestamp, inserted_at timestamp"
)
WAQI_FORECASTS = _struct(
    "id bigint, city string, forecast_day date, pollutant string, avg decimal(8,2), "
    "min decimal(8,2), max decimal(8,2), latitude decimal(9,6), longitude decimal(9,6), "
    "fetched_at timestamp"
)

RAW_SCHEMAS = {
    "waqi_readings": WAQI_READINGS,
    "openaq_readings": OPENAQ_READINGS,
    "waqi_forecasts": WAQI_FORECASTS,
}

# Provider payload bodies.  Fields typed string also accept numbers and
# objects: Spark keeps their JSON text, which is how `aqi` (number or "-") is
# read.  `datetime` (an object or text) keeps its type.
BOUNDS_BODY = (
    "status string, data array<struct<uid:int, aqi:string, lat:double, lon:double, "
    "station:struct<name:string, time:string>>>"
)
FEED_BODY = (
    "status string, data struct<idx:int, aqi:string, dominentpol:string, "
    "city:struct<name:string, geo:array<double>>, time:struct<iso:string>, "
    "iaqi:map<string,struct<v:double>>, "
    "forecast:struct<daily:map<string,array<struct<day:string, avg:double, min:double, max:double>>>>>"
)
LOCATIONS_BODY = (
    "results array<struct<id:int, name:string, "
    "coordinates:struct<latitude:double, longitude:double>>>"
)
LATEST_BODY = (
    "results array<struct<parameter:struct<name:string>, value:double, datetime:variant>>"
)

WAQI_KINDS = ("bounds", "station_feed", "city_feed")
OPENAQ_KINDS = ("locations", "latest")
