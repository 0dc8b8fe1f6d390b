"""Staging: plausible readings only, cleaned text and pollutants, UTC day
and hour; then both providers on 21 aligned columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import aqi as aqi_rules

POLLUTANTS = ["pm25", "pm10", "no2", "o3", "co", "so2"]
UNIFIED_COLUMNS = [
    "reading_id", "city", "station_name", "station_id", "aqi", "dominant_pollutant",
    "pm25", "pm10", "no2", "o3", "co", "so2", "temperature", "humidity", "latitude",
    "longitude", "reading_timestamp", "reading_date", "reading_hour", "data_source", "inserted_at",
]
AQI_MIN, AQI_MAX = 0, 500


def _non_negative(name: str) -> Column:
    """Negative measurements mean "missing"; they become null."""
    c = F.col(name)
    return F.when(c >= 0, c)


def _time_columns() -> list[Column]:
    ts = F.col("reading_time")
    return [
        ts.alias("reading_timestamp"),
        F.to_date(ts).alias("reading_date"),
        F.hour(ts).alias("reading_hour"),
    ]


def stage_waqi(raw: DataFrame) -> DataFrame:
    """Stored first-provider rows with AQI in [0, 500] and a time."""
    return raw.filter(F.col("aqi").between(AQI_MIN, AQI_MAX) & F.col("reading_time").isNotNull()).select(
        F.col("id").alias("reading_id"),
        F.trim(F.col("city")).alias("city"),
        F.trim(F.col("station_name")).alias("station_name"),
        "station_id",
        "aqi",
        F.lower(F.trim(F.col("dominant_pollutant"))).alias("dominant_pollutant"),
        *[_non_negative(p).alias(p) for p in POLLUTANTS],
        "temperature",
        "humidity",
        "latitude",
        "longitude",
        *_time_columns(),
        "inserted_at",
    )


def stage_openaq(raw: DataFrame) -> DataFrame:
    """Stored second-provider rows with computed AQI in [0, 500] and a time;
    rows without PM2.5 have no AQI and drop here."""
    dominant = aqi_rules.infer_dominant_pollutant({p: F.col(p) for p in POLLUTANTS})
    return raw.filter(F.col("aqi_computed").between(AQI_MIN, AQI_MAX) & F.col("reading_time").isNotNull()).select(
        F.col("id").alias("reading_id"),
        F.trim(F.col("city")).alias("city"),
        F.trim(F.col("station_name")).alias("station_name"),
        F.col("location_id").alias("station_id"),
        F.col("aqi_computed").alias("aqi"),
        dominant.alias("dominant_pollutant"),
        *[_non_negative(p).alias(p) for p in POLLUTANTS],
        F.lit(None).cast("decimal(6,2)").alias("temperature"),
        F.lit(None).cast("decimal(6,2)").alias("humidity"),
        "latitude",
        "longitude",
        *_time_columns(),
        F.lit("openaq").alias("data_source"),
        "inserted_at",
    )


def union_readings(staged_waqi: DataFrame, staged_openaq: DataFrame) -> DataFrame:
    """Both providers, tagged, nothing deduplicated."""
    waqi = staged_waqi.withColumn("data_source", F.lit("waqi")).select(*UNIFIED_COLUMNS)
    return waqi.unionByName(staged_openaq.select(*UNIFIED_COLUMNS))


def pm25_categories(unified: DataFrame) -> DataFrame:
    """Health category of each staged reading's PM2.5 concentration."""
    return unified.select("data_source", "reading_id", "pm25", aqi_rules.pm25_category(F.col("pm25")).alias("pm25_category"))


def dominant_pollutants(raw_openaq: DataFrame) -> DataFrame:
    """Inferred dominant pollutant of each stored second-provider reading."""
    return raw_openaq.select("id", aqi_rules.infer_dominant_pollutant({p: F.col(p) for p in POLLUTANTS}).alias("dominant_pollutant"))
