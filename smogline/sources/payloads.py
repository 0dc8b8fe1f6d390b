"""Captured provider responses, parsed with fixed schemas.

A payload table holds one envelope per HTTP response (arrival_seq, poll_id,
kind, city, country, request_id, fetched_at, body).  Bodies are parsed with
``from_json`` in permissive mode: a null, empty, HTML, truncated or error
body yields no rows and never fails the job, and a malformed field inside a
valid body only nulls that field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import text
from smogline.schemas import BOUNDS_BODY, FEED_BODY, LATEST_BODY, LOCATIONS_BODY, OPENAQ_KINDS, WAQI_KINDS

ENVELOPE = ["arrival_seq", "poll_id", "kind", "city"]
FEED_KINDS = ("station_feed", "city_feed")


def _is_object(body: Column) -> Column:
    """Whether a body is one JSON object and nothing else.  The parser stops after
    the first value, so the body is read as the only item of a list."""
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<status:string>>")
    return F.coalesce((F.size(items) == 1) & body.rlike(r"\}\s*\z"), F.lit(False))


def _parsed(payloads: DataFrame, kinds, schema) -> DataFrame:
    whole = payloads.filter(F.col("kind").isin(*kinds) & _is_object(F.col("body")))
    return whole.withColumn("p", F.from_json(F.col("body"), schema))


def _ok(payloads: DataFrame, kinds, schema) -> DataFrame:
    return _parsed(payloads, kinds, schema).filter(F.col("p.status") == F.lit("ok"))


def filter_ok_payloads(payloads: DataFrame) -> DataFrame:
    """First-provider payloads whose body is a JSON object with status 'ok'."""
    status = F.from_json(F.col("body"), "status string")["status"]
    return payloads.filter(F.col("kind").isin(*WAQI_KINDS) & (status == F.lit("ok")) & _is_object(F.col("body"))).select(*ENVELOPE)


def failure_reason() -> Column:
    """Why a payload yields no data, the first reason that applies: missing,
    unparsable, status, or no_results; null if it does."""
    body = F.col("body")
    envelope = F.from_json(body, "status string, results string")
    status, results = envelope["status"], envelope["results"]
    results_is_array = F.coalesce(F.trim(results).startswith("["), F.lit(False))
    return (
        F.when(body.isNull() | (body == ""), F.lit("missing"))
        .when(~_is_object(body), F.lit("unparsable"))
        .when(F.col("kind").isin(*WAQI_KINDS) & ~F.coalesce(status == F.lit("ok"), F.lit(False)), F.lit("status"))
        .when(F.col("kind").isin(*OPENAQ_KINDS) & ~results_is_array, F.lit("no_results"))
    )


def payload_failures(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no data, with the reason."""
    return payloads.withColumn("reason", failure_reason()).filter(F.col("reason").isNotNull()).select(
        "arrival_seq", "poll_id", "kind", "city", "request_id", "reason"
    )


def listed_stations(payloads: DataFrame) -> DataFrame:
    """Every element of every successful bounds response, any city."""
    ok = _ok(payloads, ["bounds"], BOUNDS_BODY)
    return ok.select("arrival_seq", "poll_id", "city", F.posexplode(F.col("p.data")).alias("pos", "s")).select(
        "arrival_seq",
        F.col("pos").cast("int").alias("pos"),
        "poll_id",
        "city",
        F.col("s.uid").alias("uid"),
        F.col("s.aqi").alias("aqi"),
        F.col("s.lat").alias("lat"),
        F.col("s.lon").alias("lon"),
        F.col("s.station.name").alias("station_name"),
    )


def flatten_stations(payloads: DataFrame, boxes: DataFrame) -> DataFrame:
    """Listed stations of cities that have a search box (exact city text)."""
    return listed_stations(payloads).join(boxes.select("city"), "city", "left_semi").select(
        "arrival_seq", "pos", "poll_id", "city", "uid", "aqi", "lat", "lon", "station_name"
    )


def filter_active_stations(stations: DataFrame) -> DataFrame:
    """Stations whose AQI text is digits after any leading minus signs."""
    return stations.filter(F.coalesce(F.col("aqi").rlike(text.ACTIVE_AQI_PATTERN), F.lit(False)))


def _iaqi(name: str) -> Column:
    return F.try_element_at(F.col("p.data.iaqi"), F.lit(name))["v"]


def flatten_feed(payloads: DataFrame) -> DataFrame:
    """One reading per successful station or city feed."""
    ok = _ok(payloads, FEED_KINDS, FEED_BODY)
    iso = F.col("p.data.time.iso")
    reading_time = F.when(iso.isNull() | (iso == ""), F.col("fetched_at")).otherwise(text.parse_instant(iso))
    geo = F.col("p.data.city.geo")
    return ok.select(
        *ENVELOPE,
        "request_id",
        F.col("p.data.idx").alias("idx"),
        F.coalesce(F.col("p.data.city.name"), F.lit("")).alias("station_name"),
        F.col("p.data.aqi").alias("aqi"),
        F.coalesce(F.col("p.data.dominentpol"), F.lit("")).alias("dominant_pollutant"),
        _iaqi("pm25").alias("pm25"),
        _iaqi("pm10").alias("pm10"),
        _iaqi("no2").alias("no2"),
        _iaqi("o3").alias("o3"),
        _iaqi("co").alias("co"),
        _iaqi("so2").alias("so2"),
        _iaqi("t").alias("temperature"),
        _iaqi("h").alias("humidity"),
        F.get(geo, 0).alias("latitude"),
        F.get(geo, 1).alias("longitude"),
        reading_time.alias("reading_time"),
    )


def flatten_forecast(payloads: DataFrame) -> DataFrame:
    """One row per (pollutant, list position) of a city feed's daily outlook."""
    ok = _ok(payloads, ["city_feed"], FEED_BODY)
    geo = F.col("p.data.city.geo")
    by_pollutant = ok.select(
        "arrival_seq", "poll_id", "city",
        F.get(geo, 0).alias("latitude"), F.get(geo, 1).alias("longitude"),
        F.explode(F.col("p.data.forecast.daily")).alias("pollutant", "days"),
    )
    return by_pollutant.select(
        "arrival_seq", "pollutant", "poll_id", "city", "latitude", "longitude",
        F.posexplode(F.col("days")).alias("pos", "d"),
    ).select(
        "arrival_seq",
        "pollutant",
        F.col("pos").cast("int").alias("pos"),
        "poll_id",
        "city",
        F.col("d.day").alias("forecast_day"),
        F.col("d.avg").alias("avg"),
        F.col("d.min").alias("min"),
        F.col("d.max").alias("max"),
        "latitude",
        "longitude",
    )


def flatten_locations(payloads: DataFrame) -> DataFrame:
    """One row per second-provider location listed in a locations response."""
    parsed = _parsed(payloads, ["locations"], LOCATIONS_BODY).filter(F.col("p.results").isNotNull())
    return parsed.select(
        "arrival_seq", "poll_id", "city", "country", F.posexplode(F.col("p.results")).alias("pos", "r")
    ).select(
        "arrival_seq",
        F.col("pos").cast("int").alias("pos"),
        "poll_id",
        "city",
        "country",
        F.col("r.id").alias("location_id"),
        F.coalesce(F.col("r.name"), F.lit("")).alias("name"),
        F.col("r.coordinates.latitude").alias("latitude"),
        F.col("r.coordinates.longitude").alias("longitude"),
    )


def flatten_measurements(payloads: DataFrame) -> DataFrame:
    """One row per measurement of a latest response.  ``datetime`` is either
    an object with ``utc`` or a bare ISO string; both give ``time_text``."""
    parsed = _parsed(payloads, ["latest"], LATEST_BODY).filter(F.col("p.results").isNotNull())
    rows = parsed.select(
        "arrival_seq", "poll_id", F.col("request_id").alias("location_id"), "fetched_at",
        F.posexplode(F.col("p.results")).alias("pos", "m"),
    )
    # "STRING" or another type name; what the object's utc is not text for is no time.
    at, utc = F.col("m.datetime"), F.try_variant_get("m.datetime", "$.utc", "string")
    time_text = F.when(F.schema_of_variant(at) == "STRING", F.try_variant_get(at, "$", "string")).when(utc != "", utc)
    return rows.select(
        "arrival_seq",
        F.col("pos").cast("int").alias("pos"),
        "poll_id",
        "location_id",
        F.lower(F.coalesce(F.col("m.parameter.name"), F.lit(""))).alias("parameter"),
        F.col("m.value").alias("value"),
        time_text.alias("time_text"),
        "fetched_at",
    )
