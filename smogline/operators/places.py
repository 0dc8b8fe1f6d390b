"""Where readings belong: spellings of one city, and the air between stations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators.reports import EARTH_RADIUS_KM, distance_km

SITE = ["data_source", "station_id"]
# Stations just outside a city's search box still count as the city's.
BOX_MARGIN = Decimal("0.1")
# Box edges as exact decimals, so that points on a widened edge are inside.
EDGE_TYPE = "decimal(20,10)"
REACH_KM = 25


def _newest_position(where: Column, *key: str):
    """Aggregation of readings to one row per ``key``: (lat, lon) of the newest
    reading that ``where`` accepts, null without one."""
    at = F.max_by(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), F.when(where, F.col("reading_timestamp")))
    return lambda readings: readings.groupBy(*key).agg(at.alias("at")).select(*key, "at.lat", "at.lon")


def _has_position() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))


def _boxes_around(points: DataFrame, boxes: DataFrame, margin: Decimal) -> DataFrame:
    """Each point (with lat, lon) beside every box that holds it, as ``box``.

    Boxes are listed under the one-degree cells that they touch, so points meet
    only the boxes near them."""
    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(low).cast("int"), F.floor(high).cast("int")))

    edges = {c: F.col(c).cast(EDGE_TYPE) + (margin if c.endswith("max") else -margin) for c in ("lat_min", "lat_max", "lon_min", "lon_max")}
    wide = boxes.select(F.col("city").alias("box"), *[e.alias(c) for c, e in edges.items()]).where("lat_min <= lat_max and lon_min <= lon_max")
    wide = wide.withColumn("y", cells("lat_min", "lat_max")).withColumn("x", cells("lon_min", "lon_max"))
    near = points.withColumns({"y": F.floor("lat").cast("int"), "x": F.floor("lon").cast("int")}).join(wide, ["y", "x"])
    return near.where("lat between lat_min and lat_max and lon between lon_min and lon_max").select(*points.columns, "box")


def unify_city_names(unified: DataFrame, boxes: DataFrame) -> DataFrame:
    """For every city text of the readings, the city that it stands for.

    Texts that differ in case only are one group.  A configured city of the same
    name decides, else the configured city whose surroundings hold most of the
    group's stations, else the group's most frequent text; ties go to the first
    in binary order."""
    readings = unified.withColumn("group", F.lower("city"))
    texts = readings.groupBy("group", "city").agg(F.count(F.lit(1)).alias("n"))
    spelling = texts.groupBy("group").agg(F.min(F.struct(-F.col("n"), "city"))["city"].alias("spelling"))

    sites = _newest_position(_has_position(), "group", *SITE)(readings)
    counted = sites.groupBy("group").agg(F.count(F.lit(1)).alias("sites"))
    held = _boxes_around(sites.where("lat is not null"), boxes, BOX_MARGIN).distinct().groupBy("group", "box").agg(F.count(F.lit(1)).alias("n"))
    place = held.groupBy("group").agg(F.min(F.struct(-F.col("n"), "box"))["box"].alias("place"))
    name = boxes.groupBy(F.lower("city").alias("group")).agg(F.min("city").alias("name"))

    groups = spelling.join(counted, "group").join(place, "group", "left").join(name, "group", "left")
    rule = F.when(F.col("name").isNotNull(), "name").when(F.col("place").isNotNull(), "place").otherwise("spelling")
    return texts.select("group", "city").join(groups, "group").select(
        "city", F.coalesce("name", "place", "spelling").alias("city_name"), rule.alias("matched_by"), "sites"
    )


def map_points(boxes: DataFrame) -> DataFrame:
    """Every whole tenth of a degree inside any box, edges included: (latitude, longitude)."""
    def tenths(axis: str) -> tuple[Column, Column]:
        low, high = (F.col(f"{axis}_{end}").cast(EDGE_TYPE) * 10 for end in ("min", "max"))
        return F.ceil(low).cast("int"), F.floor(high).cast("int")

    (south, north), (west, east) = tenths("lat"), tenths("lon")
    # A narrow box may lie between two tenths.
    rows = boxes.where((south <= north) & (west <= east)).select(F.explode(F.sequence(south, north)).alias("y"), west.alias("west"), east.alias("east"))
    points = rows.select("y", F.explode(F.sequence("west", "east")).alias("x")).distinct()
    return points.select((F.col("y") / 10).cast("decimal(3,1)").alias("latitude"), (F.col("x") / 10).cast("decimal(4,1)").alias("longitude"))


def _in_cube(points: DataFrame, lat: str, lon: str, reach: int) -> DataFrame:
    """Each point under its cubic cell (x, y, z), ``REACH_KM`` wide on the globe, and
    under the cells up to ``reach`` away.  Neither date line nor poles are special."""
    side = REACH_KM / EARTH_RADIUS_KM
    a, b = F.radians(F.col(lat).cast("double")), F.radians(F.col(lon).cast("double"))
    out = points
    for name, value in {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}.items():
        cell = F.floor(value / side)
        out = out.withColumn(name, F.explode(F.sequence(cell - reach, cell + reach)) if reach else cell)
    return out


def air_map(unified: DataFrame, boxes: DataFrame) -> DataFrame:
    """Daily AQI at every map point: the mean of the stations within ``REACH_KM``,
    weighted by the inverse square of their distance (1 km at least).

    Points meet the stations near them once; only then do the days come in."""
    on_globe = _has_position() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    sites = _newest_position(on_globe, *SITE)(unified).where("lat is not null")
    cell = ["x", "y", "z"]
    pairs = _in_cube(map_points(boxes), "latitude", "longitude", 0).join(_in_cube(sites, "lat", "lon", 1), cell)
    km = distance_km(*[F.col(c).cast("double") for c in ("latitude", "longitude", "lat", "lon")])
    near = pairs.withColumn("km", km).where(F.col("km") <= REACH_KM).select(
        "latitude", "longitude", *SITE, (1 / F.pow(F.greatest("km", F.lit(1.0)), F.lit(2))).alias("weight")
    )
    daily = unified.groupBy(*SITE, "reading_date").agg(F.avg("aqi").alias("aqi"))
    return near.join(daily, SITE).groupBy("latitude", "longitude", "reading_date").agg(
        (F.sum(F.col("weight") * F.col("aqi")) / F.sum("weight")).alias("aqi"), F.count(F.lit(1)).alias("sites")
    )
