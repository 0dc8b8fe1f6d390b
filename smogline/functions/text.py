"""Text rules: falsy keys, AQI text, ISO-8601 instants, display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and digits, with surrounding white space.
AQI_TEXT_PATTERN = r"^\s*(-?[0-9]+)\s*$"
# AQI text that lists an active station: digits after any leading minus signs.
ACTIVE_AQI_PATTERN = r"^-*[0-9]+\z"
# ISO-8601 date and time, optional fraction and offset (none means UTC).
ISO_INSTANT_PATTERN = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$"
)
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_falsy(col: Column, numeric: bool = False) -> Column:
    """Null, the empty string, or the number 0: what a truthiness test rejects."""
    if numeric:
        return col.isNull() | (col == F.lit(0))
    return col.isNull() | (col == F.lit(""))


def aqi_text_is_valid(aqi: Column) -> Column:
    """Null or integer text is storable; anything else is rejected."""
    return aqi.isNull() | (aqi.rlike(AQI_TEXT_PATTERN) & parse_aqi_text(aqi).isNotNull())


def parse_aqi_text(aqi: Column) -> Column:
    return F.regexp_extract(aqi, AQI_TEXT_PATTERN, 1).try_cast("int")


def parse_instant(text: Column) -> Column:
    """UTC instant of ISO-8601 text with its offset; null when unreadable.
    Requires a UTC session time zone for text without an offset."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Calendar date of YYYY-MM-DD text; null when invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def age_label(minutes: Column) -> Column:
    """Whole minutes since a reading as a display label."""
    return (
        F.when(minutes < 2, F.lit("Just now"))
        .when(minutes < 60, F.format_string("%d min ago", minutes))
        .otherwise(F.format_string("%dh ago", F.floor(minutes / 60).cast("bigint")))
    )
