"""Serving queries over the marts and raw tables.

Each query answers for every city in one job; an optional ``city`` argument
narrows it to the spellings whose lower-cased text equals the lower-cased
argument.  Per-city limits are window ranks, global limits are ordered takes,
and nothing is sorted or collected on the driver.  Horizons are relative to
an explicit ``as_of`` instant (its UTC date is "today").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import numeric, text

SNAPSHOT_COLUMNS = [
    "city", "reading_date", "avg_aqi", "aqi_category", "risk_score", "dominant_pollutant",
    "avg_pm25", "avg_pm10", "avg_no2", "avg_o3", "rolling_7d_avg_aqi", "latitude", "longitude",
    "station_count", "day_over_day_change", "is_above_7d_baseline",
]
HISTORY_COLUMNS = [
    "city", "reading_date", "avg_aqi", "max_aqi", "min_aqi", "aqi_category", "risk_score",
    "dominant_pollutant", "avg_pm25", "avg_pm10", "avg_no2", "avg_o3", "rolling_7d_avg_aqi",
    "day_over_day_change", "latitude", "longitude",
]
ANOMALY_LIST_COLUMNS = [
    "city", "reading_date", "anomaly_aqi", "baseline_mean_aqi", "pct_above_baseline",
    "severity", "dominant_pollutant",
]
HISTORY_DAYS = 30
ANOMALY_LIST_DAYS = 30
ANOMALY_LIST_SIZE = 50
LATEST_ANOMALY_DAYS = 3
RECENT_HOURS = 48
STATIONS_PER_CITY = 15
FORECAST_DAYS_IN_FEED = 5
WORST_SIZE, BEST_SIZE = 10, 5
FEED_URL_PREFIX = "https://aqicn.org/city/"
FEED_ATTRIBUTION = "World Air Quality Index (WAQI)"


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp")


def _today(as_of: str) -> Column:
    return F.to_date(_as_of(as_of))


def _city_filter(df: DataFrame, city: str | None) -> DataFrame:
    if city is None:
        return df
    return df.filter(F.lower(F.col("city")) == F.lower(F.lit(city)))


def _coordinates() -> list[Column]:
    return [F.col("city_lat").alias("latitude"), F.col("city_lon").alias("longitude")]


def newest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """First row of each key under ``order``.  Spark limits each key to one
    row per task before the shuffle, so hot keys cost nothing extra."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(raw_waqi: DataFrame) -> DataFrame:
    """Newest stored reading of each station."""
    return newest_per_key(raw_waqi, ["station_id"], [F.col("reading_time").desc()])


def latest_city_snapshot(risk: DataFrame) -> DataFrame:
    """Newest health-risk row of every city text, however old."""
    latest = newest_per_key(risk, ["city"], [F.col("reading_date").desc()])
    return latest.withColumns({"latitude": F.col("city_lat"), "longitude": F.col("city_lon")}).select(*SNAPSHOT_COLUMNS)


def city_history(risk: DataFrame, as_of: str, city: str | None = None) -> DataFrame:
    """Health-risk rows of the last 31 dates (no upper bound)."""
    rows = _city_filter(risk, city).filter(F.col("reading_date") >= F.date_sub(_today(as_of), HISTORY_DAYS))
    return rows.withColumns({"latitude": F.col("city_lat"), "longitude": F.col("city_lon")}).select(*HISTORY_COLUMNS)


def city_forecast(forecasts: DataFrame, as_of: str, city: str | None = None) -> DataFrame:
    """Stored forecast rows from today on."""
    return _city_filter(forecasts, city).filter(F.col("forecast_day") >= _today(as_of)).select(
        "city", "forecast_day", "pollutant", "avg", "min", "max"
    )


def recent_anomalies(anomalies: DataFrame, as_of: str) -> DataFrame:
    """The 50 newest anomalies of the last 31 dates, ranked."""
    order = [F.col("reading_date").desc(), F.col("city").asc()]
    top = (
        anomalies.filter(F.col("reading_date") >= F.date_sub(_today(as_of), ANOMALY_LIST_DAYS))
        .orderBy(*order)
        .limit(ANOMALY_LIST_SIZE)
    )
    # The rank window sees at most 50 rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *ANOMALY_LIST_COLUMNS, *_coordinates())


def latest_city_anomaly(anomalies: DataFrame, as_of: str, city: str | None = None) -> DataFrame:
    """Per lower-cased city, the newest anomaly of the last four dates."""
    recent = _city_filter(anomalies, city).filter(
        F.col("reading_date") >= F.date_sub(_today(as_of), LATEST_ANOMALY_DAYS)
    ).withColumn("city_key", F.lower(F.col("city")))
    newest = newest_per_key(recent, ["city_key"], [F.col("reading_date").desc(), F.col("city").asc()])
    return newest.select("city_key", *ANOMALY_LIST_COLUMNS)


def recent_weather(raw_waqi: DataFrame, as_of: str, city: str | None = None) -> DataFrame:
    """Mean temperature and humidity per lower-cased raw city text over the
    last 48 hours of stored readings."""
    recent = _city_filter(raw_waqi, city).filter(
        F.col("reading_time") > _as_of(as_of) - F.expr(f"INTERVAL {RECENT_HOURS} HOURS")
    )
    return recent.groupBy(F.lower(F.col("city")).alias("city_key")).agg(
        numeric.exact_mean(F.col("temperature"), 6, "decimal(16,6)").alias("avg_temperature"),
        numeric.exact_mean(F.col("humidity"), 6, "decimal(16,6)").alias("avg_humidity"),
    )


def city_stations(raw_waqi: DataFrame, as_of: str, city: str | None = None) -> DataFrame:
    """Per lower-cased raw city text, the newest reading of each station in
    the last 48 hours, for the 15 lowest station ids, with display fields."""
    now = _as_of(as_of)
    recent = _city_filter(raw_waqi, city).filter(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("reading_time") > now - F.expr(f"INTERVAL {RECENT_HOURS} HOURS"))
    ).withColumn("city_key", F.lower(F.col("city")))
    newest = newest_per_key(recent, ["city_key", "station_id"], [F.col("reading_time").desc()])
    lowest = newest.withColumn(
        "_n", F.row_number().over(Window.partitionBy("city_key").orderBy("station_id"))
    ).filter(F.col("_n") <= STATIONS_PER_CITY)
    minutes = ((F.unix_micros(now) - F.unix_micros("reading_time")) / F.lit(60_000_000)).cast("bigint")
    name = F.when(F.coalesce(F.col("station_name"), F.lit("")) == "", F.concat(F.lit("Station "), F.col("station_id").cast("string"))).otherwise(F.col("station_name"))
    return lowest.select(
        "city_key",
        F.col("station_id").alias("uid"),
        F.coalesce(F.col("aqi").cast("string"), F.lit("-")).alias("aqi"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
        name.alias("name"),
        text.age_label(minutes).alias("time"),
    )


def leaderboard(risk: DataFrame) -> DataFrame:
    """The 10 most polluted and 5 cleanest cities by their newest daily mean.
    Each board is an ordered take; only the rows taken are numbered."""
    latest = newest_per_key(risk.filter(F.col("avg_aqi").isNotNull()), ["city"], [F.col("reading_date").desc()])
    aqi, city = F.col("avg_aqi"), F.col("city")
    cols = ["city", "avg_aqi", "aqi_category", "dominant_pollutant", "reading_date", "day_over_day_change"]

    def board(name: str, size: int, order: list[Column]) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(*order))
        return latest.orderBy(*order).limit(size).select(F.lit(name).alias("board"), rank.alias("rank"), *cols)

    return board("worst", WORST_SIZE, [aqi.desc(), city.asc()]).union(board("best", BEST_SIZE, [aqi.asc(), city.desc()]))


def _one_place_or_zero(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit(0)) == 0, F.lit(0.0)).otherwise(F.round(c, 1).cast("double"))


def city_feed(risk: DataFrame, raw_waqi: DataFrame, forecasts: DataFrame, as_of: str, city: str | None = None) -> DataFrame:
    """Per lower-cased city, a document shaped like the provider's own feed:
    the newest health-risk row of the first spelling in sort order, the
    48-hour weather means, and the first five PM2.5 forecast days from today."""
    keyed = _city_filter(risk, city).withColumn("city_key", F.lower(F.col("city")))
    snap = newest_per_key(keyed, ["city_key"], [F.col("city").asc(), F.col("reading_date").desc()])

    weather = recent_weather(raw_waqi, as_of, city)

    fc = (
        _city_filter(forecasts, city)
        .filter((F.col("pollutant") == "pm25") & (F.col("forecast_day") >= _today(as_of)))
        .withColumn("city_key", F.lower(F.col("city")))
    )
    fc = fc.withColumn(
        "_n", F.row_number().over(Window.partitionBy("city_key").orderBy("forecast_day", "city"))
    ).filter(F.col("_n") <= FORECAST_DAYS_IN_FEED)
    days = fc.groupBy("city_key").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("forecast_day").alias("_day"),
            F.date_format("forecast_day", "EEE").alias("day"),
            _one_place_or_zero(F.col("avg")).alias("avg"),
            _one_place_or_zero(F.col("min")).alias("min"),
            _one_place_or_zero(F.col("max")).alias("max"),
        ))).alias("_days")
    )

    joined = snap.join(weather, "city_key", "left").join(days, "city_key", "left")

    def v(c: Column) -> Column:
        return F.when(c.isNotNull(), F.struct(F.round(c.cast("double"), 2).alias("v")))

    iaqi = F.map_filter(
        F.create_map(
            F.lit("pm25"), v(F.col("avg_pm25")),
            F.lit("pm10"), v(F.col("avg_pm10")),
            F.lit("no2"), v(F.col("avg_no2")),
            F.lit("o3"), v(F.col("avg_o3")),
            F.lit("t"), v(F.col("avg_temperature")),
            F.lit("h"), v(F.col("avg_humidity")),
        ),
        lambda k, val: val.isNotNull(),
    )
    def coord(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    pollutant = F.col("dominant_pollutant")
    feed = F.struct(
        F.coalesce(F.col("avg_aqi").cast("int"), F.lit(0)).alias("aqi"),
        F.lower(F.when(F.coalesce(pollutant, F.lit("")) == "", F.lit("pm25")).otherwise(pollutant)).alias("dominentpol"),
        F.struct(
            F.col("city").alias("name"),
            F.array(coord("city_lat"), coord("city_lon")).alias("geo"),
            F.concat(F.lit(FEED_URL_PREFIX), F.replace(F.lower(F.col("city")), F.lit(" "), F.lit("-")), F.lit("/")).alias("url"),
        ).alias("city"),
        iaqi.alias("iaqi"),
        F.array(F.struct(F.lit(FEED_ATTRIBUTION).alias("name"))).alias("attributions"),
        F.struct(
            F.col("reading_date").cast("string").alias("s"),
            F.concat(F.col("reading_date").cast("string"), F.lit("T00:00:00Z")).alias("iso"),
        ).alias("time"),
        F.struct(F.struct(
            F.coalesce(
                F.transform(F.col("_days"), lambda d: F.struct(d["day"].alias("day"), d["avg"].alias("avg"), d["min"].alias("min"), d["max"].alias("max"))),
                F.array().cast("array<struct<day:string,avg:double,min:double,max:double>>"),
            ).alias("pm25")
        ).alias("daily")).alias("forecast"),
    )
    return joined.select("city_key", feed.alias("feed")).withColumn("document", F.to_json(F.col("feed")))
