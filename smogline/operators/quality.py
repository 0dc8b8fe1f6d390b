"""Data-quality checks.  Every check yields rows of
(check, table, column, observed, passed); callers decide whether a failure
warns or stops the run.  Each table is scanned once per check family with
one aggregation, never row by row on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions.aqi import HEALTH_CATEGORIES, SEVERITIES

CHECK_COLUMNS = ["check", "table", "column", "observed", "passed"]

# Columns declared not null, per published relation.
NOT_NULL_COLUMNS = {
    "waqi_readings": ["id", "city", "station_id", "reading_time"],
    "openaq_readings": ["id", "city", "location_id", "reading_time"],
    "stg_waqi__readings": ["reading_id", "city", "station_id", "aqi", "reading_timestamp"],
    "fct_aqi_health_risk": ["city", "reading_date", "avg_aqi"],
    "fct_anomaly_events": ["city", "reading_date", "z_score"],
}
# Columns declared unique.
UNIQUE_COLUMNS = [
    ("waqi_readings", "id"),
    ("openaq_readings", "id"),
    ("stg_waqi__readings", "reading_id"),
]
# Columns restricted to a list of accepted values.
ACCEPTED_VALUES = [
    ("fct_aqi_health_risk", "aqi_category", HEALTH_CATEGORIES),
    ("fct_anomaly_events", "severity", SEVERITIES),
]


def _rows(df: DataFrame, check: str, table: str, observed: dict[str, Column], passed_when_zero: bool = True) -> DataFrame:
    """One aggregation over ``df``, unpivoted to one row per column."""
    counts = df.agg(*[c.cast("bigint").alias(name) for name, c in observed.items()])
    long = counts.unpivot([], list(observed), "column", "observed")
    passed = (F.col("observed") == 0) if passed_when_zero else (F.col("observed") > 0)
    return long.select(F.lit(check).alias("check"), F.lit(table).alias("table"), "column", "observed", passed.alias("passed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHECK_COLUMNS)


def validate_readings(raw: DataFrame, table: str, aqi_column: str, as_of: str, fresh_hours: int,
                      aqi_expected: Column | None = None) -> DataFrame:
    """Null AQI count (of rows that should have one, if that is given), readings
    more than an hour in the future, and rows inserted within the freshness window
    (which must be more than zero)."""
    now = F.lit(as_of).cast("timestamp")
    counts = raw.agg(
        F.count_if(F.col(aqi_column).isNull() & (F.lit(True) if aqi_expected is None else aqi_expected)).alias("no_null_aqi"),
        F.count_if(F.col("reading_time") > now + F.expr("INTERVAL 1 HOUR")).alias("no_future_timestamps"),
        F.count_if(F.col("inserted_at") > now - F.expr(f"INTERVAL {fresh_hours} HOURS")).alias("recent_data_exists"),
    )
    columns = {"no_null_aqi": aqi_column, "no_future_timestamps": "reading_time", "recent_data_exists": "inserted_at"}
    long = counts.unpivot([], list(columns), "check", "observed")
    column = F.create_map(*[F.lit(x) for kv in columns.items() for x in kv])[F.col("check")]
    passed = F.when(F.col("check") == "recent_data_exists", F.col("observed") > 0).otherwise(F.col("observed") == 0)
    return long.select("check", F.lit(table).alias("table"), column.alias("column"), F.col("observed").cast("bigint").alias("observed"), passed.alias("passed"))


def validate_waqi(raw_waqi: DataFrame, as_of: str) -> DataFrame:
    return validate_readings(raw_waqi, "waqi_readings", "aqi", as_of, fresh_hours=2)


def validate_openaq(raw_openaq: DataFrame, as_of: str, aqi_expected: Column | None = None) -> DataFrame:
    return validate_readings(raw_openaq, "openaq_readings", "aqi_computed", as_of, 7, aqi_expected)


def check_not_null(relations: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the declared not-null columns, one scan per relation."""
    parts = [
        _rows(relations[table], "not_null", table, {c: F.count_if(F.col(c).isNull()) for c in cols})
        for table, cols in NOT_NULL_COLUMNS.items()
    ]
    return _union(parts)


def check_unique(relations: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null values that occur more than once."""
    parts = []
    for table, col in UNIQUE_COLUMNS:
        repeated = (
            relations[table].filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)
        )
        parts.append(_rows(repeated, "unique", table, {col: F.count(F.lit(1))}))
    return _union(parts)


def check_accepted_values(relations: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null values outside the accepted list (exact match)."""
    parts = []
    for table, col, accepted in ACCEPTED_VALUES:
        outside = relations[table].filter(F.col(col).isNotNull() & ~F.col(col).isin(*accepted)).select(col).distinct()
        parts.append(_rows(outside, "accepted_values", table, {col: F.count(F.lit(1))}))
    return _union(parts)


def report_check(check: str, table: str, column: str, rows: DataFrame) -> DataFrame:
    """A report as a check row: its row count, passing when empty."""
    return _rows(rows, check, table, {column: F.count(F.lit(1))})


def row_counts(raw_waqi: DataFrame) -> DataFrame:
    """Stored rows per exact city text, plus a total row with city null."""
    return raw_waqi.rollup("city").agg(F.count(F.lit(1)).alias("row_count"))
