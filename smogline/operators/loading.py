"""From landed batch rows to stored raw tables.

Batches overlap (later polls repeat unchanged stations), replay whole
segments, and arrive late.  Rows carry an ``arrival_seq``, which replaces the
list order a single-process loader would rely on: the earliest arrival of a
key wins, and a key already stored is never replaced.  Because the result is
a function of the stored table and the batch only, loading the same batch
twice, or any arrival-ordered split in sequence, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.functions import aqi as aqi_rules
from smogline.functions import numeric, text
from smogline.schemas import OPENAQ_READINGS, WAQI_FORECASTS, WAQI_READINGS

WAQI_KEY = ["station_id", "reading_time"]
OPENAQ_KEY = ["location_id", "reading_time"]
FORECAST_KEY = ["city", "forecast_day", "pollutant"]

REQUIRED_KEYS = {
    "waqi": [("station_id", True), ("reading_time", False)],
    "openaq": [("location_id", True), ("reading_time", False)],
    "forecast": [("city", False), ("forecast_day", False), ("pollutant", False)],
}


def missing_required_key(source: str) -> Column:
    """True when any required key of the source is null, '' or 0."""
    cond = F.lit(False)
    for name, numeric_key in REQUIRED_KEYS[source]:
        cond = cond | text.is_falsy(F.col(name), numeric_key)
    return cond


def keep_required(batch: DataFrame, source: str) -> DataFrame:
    """Batch rows whose required keys are all truthy; white space is not trimmed."""
    return batch.filter(~missing_required_key(source))


def required_key_report(batches: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Kept (source, arrival_seq) pairs, one per distinct arrival, and the
    number of distinct arrivals dropped per source."""
    kept, dropped = None, None
    for source, batch in batches.items():
        flagged = batch.select(F.lit(source).alias("source"), "arrival_seq", missing_required_key(source).alias("_drop"))
        k = flagged.filter(~F.col("_drop")).select("source", "arrival_seq")
        d = flagged.filter(F.col("_drop")).groupBy("source").agg(F.countDistinct("arrival_seq").alias("dropped"))
        kept = k if kept is None else kept.unionByName(k)
        dropped = d if dropped is None else dropped.unionByName(d)
    return kept.dropDuplicates(["source", "arrival_seq"]), dropped


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp")


# Stored measurements and coordinates: column -> type.
WAQI_VALUES, OPENAQ_VALUES, FORECAST_VALUES = (
    {f.name: f.dataType.simpleString() for f in schema.fields if isinstance(f.dataType, T.DecimalType)}
    for schema in (WAQI_READINGS, OPENAQ_READINGS, WAQI_FORECASTS)
)


def _too_large(values: dict[str, str]) -> Column:
    """Whether any value is a number that its column can't hold."""
    cond = F.lit(False)
    for name, dtype in values.items():
        x = F.col(name)
        cond = cond | (x.isNotNull() & ~F.isnan(x) & numeric.to_decimal(x, dtype).isNull())
    return cond


def classify_waqi(batch: DataFrame, time_is_text: bool = True) -> DataFrame:
    """Adds ``_aqi`` (int), ``_time`` (instant) and ``reason`` (null when the
    row conforms; else missing_key, bad_aqi, bad_time or too_large, first match wins)."""
    parsed = text.parse_instant(F.col("reading_time")) if time_is_text else F.col("reading_time")
    reason = (
        F.when(_reading_key_missing("station_id", time_is_text), F.lit("missing_key"))
        .when(~text.aqi_text_is_valid(F.col("aqi")), F.lit("bad_aqi"))
        .when(parsed.isNull(), F.lit("bad_time"))
        .when(_too_large(WAQI_VALUES), F.lit("too_large"))
    )
    return batch.withColumns({"_aqi": text.parse_aqi_text(F.col("aqi")), "_time": parsed, "reason": reason})


def _reading_key_missing(site: str, time_is_text: bool) -> Column:
    return text.is_falsy(F.col(site), True) | (text.is_falsy(F.col("reading_time")) if time_is_text else F.col("reading_time").isNull())


def classify_openaq(batch: DataFrame, time_is_text: bool = True) -> DataFrame:
    """Adds ``_time`` and ``reason`` (null, missing_key, bad_time or too_large)."""
    parsed = text.parse_instant(F.col("reading_time")) if time_is_text else F.col("reading_time")
    reason = (
        F.when(_reading_key_missing("location_id", time_is_text), F.lit("missing_key"))
        .when(parsed.isNull(), F.lit("bad_time"))
        .when(_too_large(OPENAQ_VALUES), F.lit("too_large"))
    )
    return batch.withColumns({"_time": parsed, "reason": reason})


def classify_forecasts(batch: DataFrame) -> DataFrame:
    """Adds ``_day`` (date) and ``reason`` (null, missing_key, bad_day or too_large)."""
    parsed = text.parse_day(F.col("forecast_day"))
    reason = (
        F.when(missing_required_key("forecast"), F.lit("missing_key"))
        .when(parsed.isNull(), F.lit("bad_day"))
        .when(_too_large(FORECAST_VALUES), F.lit("too_large"))
    )
    return batch.withColumns({"_day": parsed, "reason": reason})


def _stored_values(values: dict[str, str]) -> dict[str, Column]:
    """Rounded half away from zero to each column's scale."""
    return {name: numeric.to_decimal(F.col(name), dtype) for name, dtype in values.items()}


def _conformed(classified: DataFrame, schema: T.StructType, columns: dict[str, Column], *more: str) -> DataFrame:
    fields = [columns.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return classified.filter(F.col("reason").isNull()).select(*fields, *more)


def conform_waqi(classified: DataFrame, as_of: str) -> DataFrame:
    """Conforming rows in the raw readings schema: id from arrival_seq, load
    instant stamped; the client's fetch time is dropped."""
    return _conformed(classified, WAQI_READINGS, _stored_values(WAQI_VALUES) | {
        "id": F.col("arrival_seq"), "aqi": F.col("_aqi"), "reading_time": F.col("_time"), "inserted_at": _as_of(as_of),
    })


def waqi_rejects(classified: DataFrame) -> DataFrame:
    """Quarantined rows with their reason, one per distinct arrival."""
    return (
        classified.filter(F.col("reason").isNotNull())
        .select("arrival_seq", "station_id", F.col("aqi").cast("string").alias("aqi"),
                F.col("reading_time").cast("string").alias("reading_time"), "reason")
        .dropDuplicates(["arrival_seq"])
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rows that aren't stored, as they came, with the reason."""
    parsed = [c for c in ("_time", "_day") if c in classified.columns]
    return classified.filter(F.col("reason").isNotNull()).drop(*parsed).dropDuplicates(["arrival_seq"])


def conform_openaq(classified: DataFrame, as_of: str) -> DataFrame:
    """Second-provider rows in the raw schema.  AQI is computed from the
    unrounded PM2.5."""
    return _conformed(classified, OPENAQ_READINGS, _stored_values(OPENAQ_VALUES) | {
        "id": F.col("arrival_seq"), "aqi_computed": aqi_rules.pm25_to_aqi(F.col("pm25")),
        "reading_time": F.col("_time"), "inserted_at": _as_of(as_of),
    })


def first_arrival_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The earliest row of each key.  ``row_number() == 1`` lets Spark cut
    each key to one row per task before the shuffle, so replays and repeated
    polls cost no shuffle volume."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def insert_if_absent(existing: DataFrame | None, batch: DataFrame, key: list[str], order: list[str] = ["id"]) -> DataFrame:
    """The stored table after inserting the batch: stored keys keep their
    row, new keys take their earliest arrival."""
    first = first_arrival_per_key(batch, key, order)
    if existing is None:
        return first
    added = first.join(existing.select(*key), key, "left_anti")
    return existing.unionByName(added)


def added_rows(existing: DataFrame | None, batch: DataFrame, key: list[str], order: list[str] = ["id"]) -> DataFrame:
    """Only the rows an insert-if-absent load appends to the stored table."""
    first = first_arrival_per_key(batch, key, order)
    if existing is None:
        return first
    return first.join(existing.select(*key), key, "left_anti")


def load_waqi(existing: DataFrame | None, batch: DataFrame, as_of: str, time_is_text: bool = True) -> DataFrame:
    """First-provider rows, landed or built from payloads, into the stored readings table."""
    kept = keep_required(batch, "waqi") if time_is_text else batch
    return insert_if_absent(existing, conform_waqi(classify_waqi(kept, time_is_text), as_of), WAQI_KEY)


def load_openaq(existing: DataFrame | None, batch: DataFrame, as_of: str, time_is_text: bool = True) -> DataFrame:
    """Second-provider rows, landed or built from payloads, into the stored readings table."""
    kept = keep_required(batch, "openaq") if time_is_text else batch
    return insert_if_absent(existing, conform_openaq(classify_openaq(kept, time_is_text), as_of), OPENAQ_KEY)


def _forecast_order(batch: int, seq: Column, key: Column, pos: Column) -> Column:
    return F.struct(
        F.lit(batch).alias("batch"),
        seq.cast("bigint").alias("seq"),
        key.cast("string").alias("key"),
        pos.cast("int").alias("pos"),
    )


def conform_forecasts(classified: DataFrame, as_of: str, id_col: Column | None = None,
                      order: tuple[Column, Column, Column] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Forecast rows in the stored schema plus an ``_ord`` arrival-order
    column (batch rows by arrival_seq unless ``order`` refines it) and any
    columns to ``keep``."""
    seq, key, pos = order or (F.col("arrival_seq"), F.lit(""), F.lit(0))
    columns = _stored_values(FORECAST_VALUES) | {
        "id": F.col("arrival_seq") if id_col is None else id_col, "forecast_day": F.col("_day"), "fetched_at": _as_of(as_of),
    }
    ordered = classified.withColumn("_ord", _forecast_order(1, seq, key, pos))
    return _conformed(ordered, WAQI_FORECASTS, columns, "_ord", *(keep or []))


def upsert_forecasts(existing: DataFrame | None, conformed: DataFrame) -> DataFrame:
    """Merge conformed forecast rows into the stored table on (city, day,
    pollutant).  Stored rows count as earlier than every batch row; the last
    row sets avg, min, max and fetched_at, the first keeps id and coordinates."""
    rows = conformed
    if existing is not None:
        old = existing.select(
            *WAQI_FORECASTS.fieldNames(),
            _forecast_order(0, F.lit(0), F.lit(""), F.lit(0)).alias("_ord"),
        )
        rows = old.unionByName(conformed)
    merged = rows.groupBy(*FORECAST_KEY).agg(
        F.min_by(F.struct("id", "latitude", "longitude"), "_ord").alias("_first"),
        F.max_by(F.struct("avg", "min", "max", "fetched_at"), "_ord").alias("_last"),
    )
    return merged.select(
        F.col("_first.id").alias("id"),
        "city",
        "forecast_day",
        "pollutant",
        F.col("_last.avg").alias("avg"),
        F.col("_last.min").alias("min"),
        F.col("_last.max").alias("max"),
        F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"),
        F.col("_last.fetched_at").alias("fetched_at"),
    )


def load_forecasts(existing: DataFrame | None, batch: DataFrame, as_of: str) -> DataFrame:
    """Landed forecast batch rows upserted into the stored forecast table."""
    return upsert_forecasts(existing, conform_forecasts(classify_forecasts(batch), as_of))


# Ids of forecasts from payloads hold the row's place in its payload in this many
# bits.  That is enough: a usable row takes 12 characters or more of a body, and no
# body has more than 2 ** 31.  They are negative, so that landed rows never have them.
PLACE_BITS = 28


def forecast_candidates(candidates: DataFrame, as_of: str) -> DataFrame:
    """Forecast rows unnested from city feeds, conformed, ordered by
    (payload, pollutant, list position)."""
    kept = candidates.filter(~missing_required_key("forecast"))
    place = F.row_number().over(Window.partitionBy("arrival_seq").orderBy("pollutant", "pos"))
    with_id = kept.withColumn("_id", -(F.shiftleft("arrival_seq", PLACE_BITS) + place))
    order = (F.col("arrival_seq"), F.col("pollutant"), F.col("pos"))
    return conform_forecasts(classify_forecasts(with_id), as_of, F.col("_id"), order)


def load_forecast_candidates(existing: DataFrame | None, candidates: DataFrame, as_of: str) -> DataFrame:
    """Forecast rows unnested from city feeds, upserted in arrival order."""
    return upsert_forecasts(existing, forecast_candidates(candidates, as_of))


LOADERS = {
    # source: (classify, key of a stored row, whether the last row of a key is stored)
    "waqi": (classify_waqi, ["station_id", "_time"], False),
    "openaq": (classify_openaq, ["location_id", "_time"], False),
    "forecast": (classify_forecasts, ["city", "_day", "pollutant"], True),
}


def load_audit(batches: dict[str, DataFrame]) -> DataFrame:
    """What became of every landed row, per source and city text: one of replayed
    (a copy of a row that landed before), missing_key, rejected, duplicate (its key
    is stored from another row) and stored.

    Copies are equal, so grouping by all columns that matter counts them before
    anything is shuffled, and no key's rows are ever gathered."""
    counts = []
    for source, batch in batches.items():
        classify, key, last_wins = LOADERS[source]
        matters = list(dict.fromkeys(["arrival_seq", "city", *key, "reason"]))
        arrivals = classify(batch).groupBy(*matters).agg(F.count(F.lit(1)).alias("n"))
        reason = F.coalesce("reason", F.lit(""))
        per_city = arrivals.groupBy("city").agg(
            F.sum("n").alias("landed"),
            F.sum(F.when(reason != "missing_key", F.col("n")).otherwise(0)).alias("attempted"),
            F.sum(F.col("n") - 1).alias("replayed"),
            F.count_if(reason == "missing_key").alias("missing_key"),
            F.count_if(~reason.isin("", "missing_key")).alias("rejected"),
            F.count_if(reason == "").alias("accepted"),
        )
        place = -F.col("arrival_seq") if last_wins else F.col("arrival_seq")
        winners = arrivals.where("reason is null").withColumn("_place", place).groupBy(*[F.col(c).alias(f"_{c}") for c in key])
        stored = winners.agg(F.min_by("city", "_place").alias("city")).groupBy("city").agg(F.count(F.lit(1)).alias("stored"))
        joined = per_city.join(stored, "city", "left").withColumn("stored", F.coalesce("stored", F.lit(0)))
        counts.append(joined.select(
            F.lit(source).alias("source"), "city", "landed", "attempted", "replayed", "missing_key", "rejected",
            (F.col("accepted") - F.col("stored")).alias("duplicate"), "stored",
        ))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
