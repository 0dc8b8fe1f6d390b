"""Alerts the moment a station's air turns unhealthy, from readings as they arrive.

A station keeps two values between micro-batches: time and AQI of its newest
reading.  An older reading that arrives late changes nothing, so an alert is
never withdrawn.  State, progress and output are committed together by the
stream's checkpoint and the file sink: a restart neither loses nor repeats an
alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

UNHEALTHY_ABOVE = 150
SITE = ["data_source", "station_id"]
ALERT = "data_source string, station_id int, reading_timestamp timestamp, city string, aqi int, previous_aqi int"


def turning_points(readings: pd.DataFrame, newest: tuple | None, threshold: int) -> tuple[pd.DataFrame, tuple]:
    """Alerts among the readings of one station, given (time, AQI) of its newest
    reading before them, and the newest one after them."""
    rows = readings.sort_values("reading_id", kind="stable")
    before = rows["reading_timestamp"].cummax().shift()
    if newest is not None:
        before = before.fillna(newest[0]).clip(lower=newest[0])
    rows = rows[before.isna() | (rows["reading_timestamp"] > before)]
    if rows.empty:
        return rows.assign(previous_aqi=pd.Series(dtype="Int32")), newest
    previous = rows["aqi"].astype("Int32").shift()
    if newest is not None:
        previous.iloc[0] = newest[1]
    worse = (rows["aqi"] > threshold) & (previous.isna() | (previous <= threshold).fillna(False))
    last = rows.iloc[-1]
    return rows.assign(previous_aqi=previous)[worse], (last["reading_timestamp"], int(last["aqi"]))


def unhealthy_alerts(readings: DataFrame, threshold: int = UNHEALTHY_ABOVE) -> DataFrame:
    """A stream of unified readings to a stream of alerts.  Readings of a provider
    must arrive in the order of ``reading_id``; within a micro-batch they may come
    in any order."""
    columns = [field.split()[0] for field in ALERT.split(", ")]

    def alerts(site: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest = None
        if state.exists:
            micros, aqi = state.get
            newest = pd.Timestamp(micros, unit="us"), aqi
        found, newest = turning_points(pd.concat(parts), newest, threshold)
        state.update((newest[0].value // 1000, newest[1]))
        yield found[columns]

    needed = readings.where("aqi is not null and reading_timestamp is not null").select(
        *SITE, "reading_id", "reading_timestamp", "city", "aqi")
    return needed.groupBy(*SITE).applyInPandasWithState(
        alerts, ALERT, "newest bigint, aqi int", "append", GroupStateTimeout.NoTimeout)


def start_alerts(readings: DataFrame, path: str, checkpoint: str, threshold: int = UNHEALTHY_ABOVE, available_now: bool = True) -> StreamingQuery:
    """Write the alerts of a stream of readings to parquet files under ``path``.
    ``available_now`` handles what has arrived and stops."""
    writer = unhealthy_alerts(readings, threshold).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint).queryName("unhealthy_alerts")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
