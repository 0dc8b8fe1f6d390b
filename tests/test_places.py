"""City names and the air map on small rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from smogline.operators import places
from smogline.schemas import CITY_BOUNDS
from tests.helpers import readings


def at(lat, lon, **more):
    return {"aqi": 50, "lat": Decimal(lat), "lon": Decimal(lon), **more}


def test_each_spelling_finds_its_city(spark):
    boxes = spark.createDataFrame([("Oldport", 10.0, 20.0, 10.5, 20.5), ("Abbey", 10.0, 20.0, 10.5, 20.5), ("Far", 40.0, 40.0, 41.0, 41.0)], "city string, lat_min double, lon_min double, lat_max double, lon_max double")
    boxes = boxes.select(*CITY_BOUNDS.fieldNames())
    seen = readings(spark, [
        at("0", "0", city="OLDPORT"),
        at("10.6", "20.6", city="Oldport City", station_id=2), at("10.600001", "20", city="oldport city", station_id=3), at("40", "40", city="Oldport City", station_id=4, hour=1),
        at("40.5", "40.5", city="Oldport City", station_id=4, hour=0), at("10.1", "20.1", city="Oldport City", station_id=5),
        at("70", "70", city="nowhere"), at("70", "70", city="Nowhere", hour=1), at("70", "70", city="Nowhere", hour=2),
    ])
    found = {tuple(r) for r in places.unify_city_names(seen, boxes).collect()}
    assert found == {
        ("OLDPORT", "Oldport", "name", 1),
        ("Oldport City", "Abbey", "place", 4), ("oldport city", "Abbey", "place", 4),  # two boxes hold as many
        ("nowhere", "Nowhere", "spelling", 1), ("Nowhere", "Nowhere", "spelling", 1),
    }


def test_near_stations_weigh_more(spark):
    boxes = spark.createDataFrame([("Line", -0.05, 179.95, 0.05, 180.0), ("Narrow", 5.01, 5.01, 5.09, 5.09)], "city string, lat_min double, lon_min double, lat_max double, lon_max double")
    day = dt.date(2026, 10, 1)
    seen = readings(spark, [
        at("0.1", "180", aqi=10, station_id=1), at("0.1", "180", aqi=30, station_id=1, hour=1),  # 11.1 km away
        at("0", "-179.8", aqi=100, station_id=2), at("0", "-179.7", aqi=500, station_id=3),  # 22.2 and 33.4 km, beyond the date line
        at("0.001", "180", aqi=70, station_id=4, day=dt.date(2026, 10, 2)),  # counts as 1 km
    ])
    found = {r.reading_date: r for r in places.air_map(seen, boxes).collect()}
    assert {(float(r.latitude), float(r.longitude)) for r in found.values()} == {(0.0, 180.0)}
    assert found[day].sites == 2 and found[day].aqi == pytest.approx((20 * 4 + 100) / 5)
    assert (found[dt.date(2026, 10, 2)].aqi, found[dt.date(2026, 10, 2)].sites) == (70, 1)
