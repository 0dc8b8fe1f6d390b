"""Reports over months, runs of days, forecasts, stations and both providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import aqi as aqi_rules
from smogline.functions import numeric
from smogline.operators import loading
from smogline.sources import payloads as p

UNHEALTHY = ["Unhealthy", "Very Unhealthy", "Hazardous"]
CATEGORY_DAYS = ["good_days", "moderate_days", "sensitive_days", "unhealthy_days", "very_unhealthy_days", "hazardous_days"]

EARTH_RADIUS_KM = 6371
# Sides of the grid cells in which a nearest station is searched, on a sphere of
# radius 1: from 200 m to the whole globe, each four times the one before.
CELL_SIDES = [4.0**k / 2**15 for k in range(9)]


def _first_highest() -> Column:
    """The highest avg_aqi of a group and the earliest date that has it."""
    return F.max(F.struct("avg_aqi", (-F.unix_date("reading_date")).alias("day")))


def _date(first_highest: str) -> Column:
    return F.date_from_unix_date(-F.col(first_highest)["day"])


def pollution_episodes(risk: DataFrame) -> DataFrame:
    """Runs of unhealthy days of a city on consecutive dates, with start, end,
    length, peak and mean.  In such a run, date minus row number stays the same."""
    unhealthy = risk.where(F.col("aqi_category").isin(UNHEALTHY))
    number = F.row_number().over(Window.partitionBy("city").orderBy("reading_date"))
    runs = unhealthy.withColumn("run", F.date_sub("reading_date", number)).groupBy("city", "run").agg(
        F.min("reading_date").alias("start_date"), F.max("reading_date").alias("end_date"), F.count(F.lit(1)).alias("days"),
        _first_highest().alias("peak"), numeric.exact_mean(F.col("avg_aqi"), 1, "decimal(10,1)").alias("mean_aqi"),
    )
    return runs.select("city", "start_date", "end_date", "days", F.col("peak.avg_aqi").alias("peak_aqi"), _date("peak").alias("peak_date"), "mean_aqi")


def monthly_city_report(risk: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per city and calendar month: days in each health category and without data
    (together the length of the month), anomalies, mean AQI and the worst day."""
    key, month = ["city", "month"], F.trunc("reading_date", "month").alias("month")
    in_category = [F.count_if(F.col("aqi_category") == c).alias(n) for c, n in zip(aqi_rules.HEALTH_CATEGORIES, CATEGORY_DAYS)]
    months = risk.select("*", month).groupBy(*key).agg(
        *in_category, F.count(F.lit(1)).alias("rows"), _first_highest().alias("worst"),
        numeric.exact_mean(F.col("avg_aqi"), 1, "decimal(10,1)").alias("mean_aqi"),
    )
    flagged = anomalies.select("city", month).groupBy(*key).agg(F.count(F.lit(1)).alias("anomaly_days"))
    return months.join(flagged, key, "left").select(
        *key, *CATEGORY_DAYS, (F.day(F.last_day("month")) - F.col("rows")).alias("missing_days"),
        F.coalesce("anomaly_days", F.lit(0)).alias("anomaly_days"), "mean_aqi",
        F.col("worst.avg_aqi").alias("worst_aqi"), _date("worst").alias("worst_date"),
    )


def forecast_skill_by_lead(forecasts: DataFrame, daily: DataFrame, as_of: str) -> DataFrame:
    """Landed PM2.5 forecasts against what was observed, per city and days ahead.
    Every forecast that arrived counts, also if a later one replaced it in store."""
    accepted = loading.conform_forecasts(
        loading.classify_forecasts(forecasts.where("pollutant = 'pm25'")).withColumn("fetched", F.to_date("fetched_at")), as_of, keep=["fetched"]
    ).dropDuplicates(["id"])
    past = accepted.where(F.col("avg").isNotNull() & (F.col("forecast_day") < F.to_date(F.lit(as_of).cast("timestamp"))))
    ahead = past.select(
        F.trim("city").alias("city"), F.col("forecast_day").alias("reading_date"), "avg",
        F.date_diff("forecast_day", "fetched").alias("lead_days"),
    ).where("lead_days >= 0")
    observed = daily.select("city", "reading_date", aqi_rules.pm25_to_aqi(F.col("avg_pm25")).cast("decimal(8,2)").alias("observed"))
    pairs = ahead.join(observed.where("observed is not null"), ["city", "reading_date"])
    means = {"mean_forecast": F.col("avg"), "mean_observed": F.col("observed"), "mean_abs_error": F.abs(F.col("avg") - F.col("observed"))}
    return pairs.groupBy("city", "lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"), *[numeric.exact_mean(x, 2, "decimal(12,2)").alias(n) for n, x in means.items()]
    )


def forecast_accuracy(forecasts: DataFrame, daily: DataFrame, as_of: str) -> DataFrame:
    """Stored PM2.5 forecasts of past days beside what was observed.  Forecasts are
    on the AQI scale, so the observed concentration is converted before the two are
    compared; a positive error means that the forecast was too high."""
    past = forecasts.where((F.col("pollutant") == "pm25") & (F.col("forecast_day") < F.to_date(F.lit(as_of).cast("timestamp"))))
    past = past.select("city", F.trim("city").alias("name"), "forecast_day", F.col("avg").alias("forecast_avg"))
    seen = daily.select(F.col("city").alias("name"), F.col("reading_date").alias("forecast_day"), "avg_pm25")
    observed = aqi_rules.pm25_to_aqi(F.col("avg_pm25"))
    return past.join(seen, ["name", "forecast_day"]).select(
        "city", "forecast_day", "forecast_avg", "avg_pm25", observed.alias("observed_aqi"),
        (F.col("forecast_avg") - observed).cast("decimal(13,2)").alias("error"),
    )


def city_pollutant_trend(unified: DataFrame) -> DataFrame:
    """Daily mean of each of six pollutants per city and its mean over seven rows.
    A day without values of a pollutant keeps its row and its place in the seven."""
    places = {"pm25": 2, "pm10": 2, "no2": 2, "o3": 2, "co": 4, "so2": 2}
    key = ["city", "reading_date"]
    daily = unified.groupBy(*key).agg(*[numeric.exact_mean(F.col(c), k, "decimal(14,4)").alias(c) for c, k in places.items()])
    long = daily.unpivot(key, list(places), "pollutant", "daily_avg")
    week = Window.partitionBy("city", "pollutant").orderBy("reading_date").rowsBetween(-6, 0)
    mean = numeric.exact_quotient(F.sum("daily_avg").over(week), F.count("daily_avg").over(week))
    rounded = F.when(F.col("pollutant") == "co", F.round(mean, 4)).otherwise(F.round(mean, 2))
    return long.select("*", rounded.cast("decimal(14,4)").alias("rolling_7d_avg"))


def station_health(payloads: DataFrame, boxes: DataFrame, batch: DataFrame) -> DataFrame:
    """Per first-provider station, how many polls failed or gave no AQI.

    A poll of a station has one state, the best that any of its rows shows: good,
    failed (the feed gave no data) or without AQI."""
    good, failed, without = 2, 1, 0
    feeds = payloads.where("kind = 'station_feed'")
    aqi = F.from_json("body", "data struct<aqi:string>")["data"]["aqi"]

    def state(aqi: Column) -> Column:
        return F.when(F.coalesce(F.trim(aqi), F.lit("")).isin("", "-"), without).otherwise(good)

    unasked = p.flatten_stations(payloads, boxes).where(state(F.col("aqi")) == without)
    seen = (
        feeds.select(F.col("request_id").alias("station_id"), "poll_id", F.when(p.failure_reason().isNotNull(), failed).otherwise(state(aqi)).alias("state"))
        .union(batch.select("station_id", "poll_id", state(F.col("aqi"))))
        .union(unasked.select("uid", "poll_id", F.lit(without)))
    )
    polls = seen.where("station_id <> 0").groupBy("station_id", "poll_id").agg(F.max("state").alias("state"))
    return polls.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("state") == failed).alias("failed_polls"),
        F.count_if(F.col("state") == without).alias("no_aqi_polls"),
        F.avg((F.col("state") != good).cast("double")).alias("bad_share"),
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(places: DataFrame, targets: DataFrame) -> DataFrame:
    """For each distinct place (lat, lon) the nearest of ``targets`` (id, lat, lon),
    the smallest id of equally near ones: (lat, lon, id, distance_km).

    Points on a sphere are put into cubic cells of several sizes, so neither the
    date line nor the poles are special.  The smallest cells around a place that
    hold any target bound its distance; cells four times as large then hold all
    targets within that bound.  No place meets every target."""
    cell = ["level", "x", "y", "z"]
    top = len(CELL_SIDES) - 1

    def in_cells(points: DataFrame, reach: int) -> DataFrame:
        """Each point under its cell of every size, and the neighbours within ``reach``."""
        lat, lon = F.radians("lat"), F.radians("lon")
        each = points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
        each = each.select("*", F.posexplode(F.lit(CELL_SIDES)).alias("level", "side"))
        for c in "xyz":
            # The largest cell is the whole globe.
            at = F.when(F.col("level") == top, 0).otherwise(F.floor(F.col(c) / F.col("side")))
            near = F.when(F.col("level") == top, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-reach), F.lit(reach)))
            each = each.withColumn("near", F.explode(near)).withColumn(c, at + F.col("near"))
        return each.select(*points.columns, *cell)

    places = places.select("lat", "lon").distinct()
    # Of targets in one place only the smallest id can be the answer.
    targets = in_cells(targets.groupBy("lat", "lon").agg(F.min("id").alias("id")), reach=0)
    around = in_cells(places, reach=1)
    occupied = around.join(targets.select(*cell).distinct(), cell, "left_semi")
    level = F.least(F.min("level") + 1, F.lit(top))
    search = around.join(occupied.groupBy("lat", "lon").agg(level.alias("level")), ["lat", "lon", "level"])
    pairs = search.join(targets.select(*cell, "id", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon")), cell)
    distance = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    # Equal distances may differ in their last digits.
    best = pairs.groupBy("lat", "lon").agg(F.min(F.struct(F.round(distance, 7).alias("rounded"), "id", distance.alias("distance_km"))).alias("best"))
    return best.select("lat", "lon", "best.id", "best.distance_km")


def provider_calibration(unified: DataFrame) -> DataFrame:
    """Each second-provider location beside its nearest first-provider station:
    distance, hours in which both report, and both mean AQIs over those hours,
    every hour weighing the same."""
    placed = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    at = F.max_by(F.struct(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")), "reading_timestamp")
    sites = unified.where(placed).groupBy("data_source", "station_id").agg(at.alias("at")).select("data_source", F.col("station_id").alias("id"), "at.*")
    locations = sites.where("data_source = 'openaq'").select(F.col("id").alias("location_id"), "lat", "lon")
    nearest = nearest_places(locations, sites.where("data_source = 'waqi'")).withColumnRenamed("id", "station_id")
    pairs = locations.join(nearest, ["lat", "lon"]).select("location_id", "station_id", "distance_km")

    hour = ["reading_date", "reading_hour"]
    hourly = unified.groupBy("data_source", "station_id", *hour).agg(F.avg("aqi").alias("aqi"))
    of_location = hourly.where("data_source = 'openaq'").select(F.col("station_id").alias("location_id"), *hour, F.col("aqi").alias("location_aqi"))
    of_station = hourly.where("data_source = 'waqi'").select("station_id", *hour, F.col("aqi").alias("station_aqi"))
    shared = pairs.join(of_location, "location_id").join(of_station, ["station_id", *hour]).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("shared_hours"), F.avg("location_aqi").alias("location_aqi"), F.avg("station_aqi").alias("station_aqi")
    )
    return pairs.join(shared, "location_id", "left").select(
        "location_id", "station_id", "distance_km", F.coalesce("shared_hours", F.lit(0)).alias("shared_hours"), "location_aqi", "station_aqi"
    )
