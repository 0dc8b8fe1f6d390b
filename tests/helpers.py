import datetime as dt
from decimal import Decimal

UNIFIED_SCHEMA = (
    "reading_id bigint, city string, station_name string, station_id int, aqi int, dominant_pollutant string, "
    "pm25 decimal(10,2), pm10 decimal(10,2), no2 decimal(10,2), o3 decimal(10,2), co decimal(10,4), so2 decimal(10,2), "
    "temperature decimal(6,2), humidity decimal(6,2), latitude decimal(9,6), longitude decimal(9,6), "
    "reading_timestamp timestamp, reading_date date, reading_hour int, data_source string, inserted_at timestamp"
)


def readings(spark, rows):
    """Unified readings from dicts holding only the fields a test cares about."""
    out = []
    for i, r in enumerate(rows):
        day = r.get("day", dt.date(2026, 10, 1))
        ts = dt.datetime.combine(day, dt.time(r.get("hour", 0)))
        out.append((
            r.get("id", i), r.get("city", "Testville"), None, r.get("station_id", 1), r["aqi"],
            r.get("pollutant", "pm25"), r.get("pm25"), None, None, None, None, None, None, None,
            r.get("lat"), r.get("lon"), ts, day, ts.hour, r.get("source", "waqi"), ts,
        ))
    return spark.createDataFrame(out, UNIFIED_SCHEMA)


def daily_series(spark, values, city="Testville", start=dt.date(2026, 10, 1)):
    """One reading per day with the given AQI values, so the daily mean is the value."""
    return readings(spark, [{"city": city, "aqi": v, "day": start + dt.timedelta(days=i)} for i, v in enumerate(values)])


def dec(s):
    return Decimal(s)


def col_values(df, name, order="reading_date"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


__all__ = ["readings", "daily_series", "dec", "col_values"]
