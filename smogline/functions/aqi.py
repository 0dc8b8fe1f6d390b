"""Air-quality rules: PM2.5 to AQI, health categories, inferred dominant
pollutant and anomaly grades, each as one ``CASE`` expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA PM2.5 breakpoints: (selection test bound, inclusive?, c_lo, c_hi, a_lo, a_hi).
# A segment is chosen by testing the unrounded concentration against the
# midpoint between the published segment edges; the interpolation itself
# uses the unrounded concentration.
PM25_SEGMENTS = [
    (12.05, False, 0.0, 12.0, 0.0, 50.0),
    (35.45, False, 12.1, 35.4, 51.0, 100.0),
    (55.45, False, 35.5, 55.4, 101.0, 150.0),
    (150.45, True, 55.5, 150.4, 151.0, 200.0),
    (250.45, True, 150.5, 250.4, 201.0, 300.0),
    (350.45, True, 250.5, 350.4, 301.0, 400.0),
    (500.45, True, 350.5, 500.4, 401.0, 500.0),
]
AQI_CEILING = 500

# Health categories by inclusive upper bound on the mean AQI.
AQI_CATEGORY_BOUNDS = [
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
]
# The same labels by inclusive upper bound on the PM2.5 concentration.
PM25_CATEGORY_BOUNDS = [
    (12.0, "Good"),
    (35.4, "Moderate"),
    (55.4, "Unhealthy for Sensitive Groups"),
    (150.4, "Unhealthy"),
    (250.4, "Very Unhealthy"),
]
TOP_CATEGORY = "Hazardous"
HEALTH_CATEGORIES = [label for _, label in AQI_CATEGORY_BOUNDS] + [TOP_CATEGORY]

# Dominant pollutant of a second-provider reading: first threshold met wins.
DOMINANT_POLLUTANT_THRESHOLDS = [
    ("pm25", 35.5),
    ("pm10", 55),
    ("no2", 100),
    ("o3", 100),
    ("so2", 75),
    ("co", 9),
]
DEFAULT_DOMINANT_POLLUTANT = "pm25"

# Anomaly grades by inclusive lower bound on the rounded z-score.
SEVERITY_BOUNDS = [(4.0, "Critical"), (3.0, "High"), (2.5, "Medium")]
SEVERITIES = ["Critical", "High", "Medium", "Low"]


def pm25_to_aqi(pm25: Column) -> Column:
    """AQI (int) from a PM2.5 concentration in double arithmetic, rounded to
    the nearest integer with halves to even; null for null or negative input,
    500 above the last segment."""
    x = pm25.cast("double")
    expr = F.lit(AQI_CEILING)
    for bound, inclusive, c_lo, c_hi, a_lo, a_hi in reversed(PM25_SEGMENTS):
        test = (x <= F.lit(bound)) if inclusive else (x < F.lit(bound))
        value = (F.lit(a_hi) - F.lit(a_lo)) / (F.lit(c_hi) - F.lit(c_lo)) * (x - F.lit(c_lo)) + F.lit(a_lo)
        expr = F.when(test, F.bround(value, 0).cast("int")).otherwise(expr)
    return F.when(x.isNull() | (x < 0), F.lit(None).cast("int")).otherwise(expr)


def _category(value: Column, bounds, null_label) -> Column:
    expr = F.lit(TOP_CATEGORY)
    for upper, label in reversed(bounds):
        expr = F.when(value <= F.lit(upper), F.lit(label)).otherwise(expr)
    return F.when(value.isNull(), F.lit(null_label)).otherwise(expr)


def aqi_category(avg_aqi: Column) -> Column:
    """Six health categories on the mean AQI; a null mean is Hazardous."""
    return _category(avg_aqi, AQI_CATEGORY_BOUNDS, TOP_CATEGORY)


def pm25_category(pm25: Column) -> Column:
    """Six health categories on a PM2.5 concentration; null stays null."""
    return _category(pm25, PM25_CATEGORY_BOUNDS, None)


def infer_dominant_pollutant(cols: dict) -> Column:
    """First pollutant over its threshold, by fixed priority; else pm25."""
    expr = F.lit(DEFAULT_DOMINANT_POLLUTANT)
    for name, threshold in reversed(DOMINANT_POLLUTANT_THRESHOLDS):
        expr = F.when(F.coalesce(cols[name] >= F.lit(threshold), F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def risk_score(avg_aqi: Column) -> Column:
    """Mean AQI as a percentage of 300, one place, capped at 100."""
    return F.least(F.lit(100).cast("decimal(4,1)"), F.round(avg_aqi / F.lit(3), 1)).cast("decimal(4,1)")


def severity(z_score: Column) -> Column:
    expr = F.lit(None).cast("string")
    for lower, label in reversed(SEVERITY_BOUNDS):
        expr = F.when(z_score >= F.lit(lower), F.lit(label)).otherwise(expr)
    return expr
