"""Load landed batch files as they arrive, and keep the marts current.

Each landed table is a file stream.  Every micro-batch goes through the
same loaders as a batch run: key check, conform, insert if absent (or upsert
for forecasts).  No watermark is used, so a reading is accepted however
late it arrives; duplicates are removed against the stored table itself.
The stream checkpoint records which files were consumed.  A micro-batch
replayed after a failure finds the rows it already appended and adds
nothing twice, so a restart loses and repeats nothing.

With ``refresh_marts``, each micro-batch then recomputes the city-days that it
brought readings for, and all rows of the daily table and both marts whose windows
they reach, so late rows change their day and every later baseline.
"""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogline.operators import loading
from smogline.plans.warehouse import Warehouse, load_forecast_batch, load_openaq_batch, load_waqi_batch, refresh_days
from smogline.schemas import FORECAST_BATCH, OPENAQ_BATCH, WAQI_BATCH

SOURCE_SCHEMAS = {"waqi_batches": WAQI_BATCH, "openaq_batches": OPENAQ_BATCH, "forecast_batches": FORECAST_BATCH}

# Micro-batches of different streams run on driver threads; the marts are
# replaced by one at a time.
_MART_LOCK = threading.Lock()


def _instant() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def _readings_writer(wh: Warehouse, source: str, refresh_marts: bool):
    load, classify = {
        "waqi_batches": (load_waqi_batch, loading.classify_waqi),
        "openaq_batches": (load_openaq_batch, loading.classify_openaq),
    }[source]

    def write(batch: DataFrame, batch_id: int) -> None:
        load(wh, batch, _instant())
        if refresh_marts:
            # Every city-day of the micro-batch, not only those with new rows: when a
            # batch runs again after a failure, its rows may be stored already
            # while the marts still lack them.
            accepted = classify(batch).where("reason is null")
            touched = accepted.select(F.trim("city").alias("city"), F.to_date("_time").alias("reading_date"))
            with _MART_LOCK:
                refresh_days(wh, touched)

    return write


def _forecast_writer(wh: Warehouse):
    def write(batch: DataFrame, batch_id: int) -> None:
        load_forecast_batch(wh, batch, _instant())

    return write


def start_ingest(
    spark: SparkSession,
    wh: Warehouse,
    sources: dict[str, str],
    checkpoint_root: str,
    refresh_marts: bool = False,
    available_now: bool = True,
    max_files_per_trigger: int = 1_000,
) -> list[StreamingQuery]:
    """Start one stream per landed table in ``sources`` (name -> folder of
    arriving parquet files).  ``available_now`` processes what has arrived
    and stops, which suits a scheduler; otherwise the streams keep running."""
    queries = []
    for name, folder in sources.items():
        stream = (
            spark.readStream.schema(SOURCE_SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder)
        )
        writer = _forecast_writer(wh) if name == "forecast_batches" else _readings_writer(wh, name, refresh_marts)
        w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", os.path.join(checkpoint_root, name))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.queryName(f"ingest_{name}").start())
    return queries


def run_available(spark: SparkSession, wh: Warehouse, sources: dict[str, str], checkpoint_root: str,
                  refresh_marts: bool = False) -> None:
    """Process everything that has arrived, one source after another, then stop."""
    for name, folder in sources.items():
        for q in start_ingest(spark, wh, {name: folder}, checkpoint_root, refresh_marts):
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
