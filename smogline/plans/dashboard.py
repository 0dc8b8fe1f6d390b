"""The dashboard's responses, published as documents.

Every response is computed for all cities at once from the stored marts and raw
tables, and only from the days that it looks back on.  Serving a request then reads
one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators import serving
from smogline.plans.warehouse import ANOMALIES, FORECASTS, HEALTH, Warehouse

DOCUMENTS = "documents"
# One document each.
SHARED_ROUTES = {"cities": ["city"], "anomalies": ["rank"], "leaderboard": ["best", "rank"]}
# One document per lower-cased city, and the order of its items.
CITY_ROUTES = {
    "city": ["reading_date", "city"], "forecast": ["forecast_day", "pollutant", "city"], "stations": ["uid"],
    "anomaly": ["reading_date"], "feed": [],
}


def answers(wh: Warehouse, as_of: str, city: str | None = None) -> dict[str, DataFrame]:
    """Route -> rows of its responses, for all cities or one."""
    today = dt.datetime.fromisoformat(as_of).astimezone(dt.timezone.utc).date()

    def back(days: int) -> dt.date:
        return today - dt.timedelta(days)

    risk = wh.table(HEALTH)
    recent_readings = wh.raw_or_empty("waqi_readings", since=back(serving.RECENT_HOURS // 24))
    coming = wh.raw_or_empty(FORECASTS, since=today)
    return {
        "cities": serving.latest_city_snapshot(risk),
        "anomalies": serving.recent_anomalies(wh.table(ANOMALIES, since=back(serving.ANOMALY_LIST_DAYS)), as_of),
        "leaderboard": serving.leaderboard(risk),
        "city": serving.city_history(wh.table(HEALTH, since=back(serving.HISTORY_DAYS)), as_of, city),
        "forecast": serving.city_forecast(coming, as_of, city),
        "stations": serving.city_stations(recent_readings, as_of, city),
        "anomaly": serving.latest_city_anomaly(wh.table(ANOMALIES, since=back(serving.LATEST_ANOMALY_DAYS)), as_of, city),
        "feed": serving.city_feed(risk, recent_readings, coming, as_of, city),
    }


def _items(rows: DataFrame, order: list[str], left_out: list[str]) -> Column:
    """JSON list of the rows in order; a null stays in its item."""
    item = F.struct(*[F.col(c) for c in rows.columns if c not in left_out])
    ordered = F.array_sort(F.collect_list(F.struct(*order, item.alias("item"))))
    return F.to_json(F.transform(ordered, lambda x: x["item"]), {"ignoreNullFields": "false"})


def publish(wh: Warehouse, as_of: str) -> None:
    """Replace all documents: (route, city_key, items, body), each with ``as_of``."""
    found = answers(wh, as_of)
    parts = []
    for route, order in SHARED_ROUTES.items():
        rows, left_out = found[route], []
        if route == "leaderboard":
            rows, left_out = rows.withColumn("best", F.col("board") == "best"), ["best"]
        parts.append(rows.agg(F.count(F.lit(1)).alias("items"), _items(rows, order, left_out).alias("body")).select(
            F.lit(route).alias("route"), F.lit(None).cast("string").alias("city_key"), "items", "body"))
    for route, order in CITY_ROUTES.items():
        rows = found[route]
        if route == "feed":
            documents = rows.select("city_key", F.lit(1).cast("long").alias("items"), F.col("document").alias("body"))
        else:
            keyed = rows if "city_key" in rows.columns else rows.withColumn("city_key", F.lower("city"))
            documents = keyed.groupBy("city_key").agg(F.count(F.lit(1)).alias("items"), _items(keyed, order, ["city_key"]).alias("body"))
        parts.append(documents.select(F.lit(route).alias("route"), "city_key", "items", "body"))
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.unionByName(part)
    dated = everything.withColumn("as_of", F.lit(as_of).cast("timestamp"))
    wh.documents.publish({DOCUMENTS: lambda _: dated})


def documents(wh: Warehouse, route: str | None = None, city: str | None = None) -> DataFrame:
    """Published documents, or those of one route and city."""
    rows = wh.documents.read(DOCUMENTS).drop("as_of")
    if route is not None:
        rows = rows.where(F.col("route") == route)
    return rows if city is None else rows.where(F.col("city_key") == F.lower(F.lit(city)))
