"""Tables that readers always see whole: new data lies beside the old, and one
small file switches to it.

A group of tables changes together.  Publishing writes new folders first, then a
file that lists, for each table, which folder holds each partition.  Readers
follow the newest complete list.  A run that stops before its list is written
changes nothing; its folders are never read.  Only the partitions that a run
replaces are written; the list keeps pointing at the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.sources.files import SharedFolder

LISTS = "published"


class PublishConflict(RuntimeError):
    """Another run published since this one read the tables."""


class PublishedTables:
    """Tables under ``root``, each partitioned by a date: the first day of its
    ``period`` ("day" or "month") in the column ``date_column``."""

    def __init__(self, spark: SparkSession, root: str, date_column: str, period: str):
        self.spark, self.root, self.date_column, self.period = spark, root, date_column, period
        self.folder = SharedFolder(spark, root)

    def _newest(self) -> tuple[int, dict]:
        """Number of the last list, complete or not, and what the last complete one says."""
        names = self.folder.names(LISTS)
        for name in reversed(names):
            content = self.folder.read(f"{LISTS}/{name}")
            if content is not None:
                return int(names[-1].split(".")[0]), content
        return (int(names[-1].split(".")[0]) if names else 0), {}

    def period_of(self, date: Column) -> Column:
        return F.trunc(date, "month") if self.period == "month" else F.to_date(date)

    def read(self, name: str, since: dt.date | None = None, only: list[dt.date] | None = None) -> DataFrame | None:
        """A table as last published, or None.  ``since`` leaves out partitions
        that end before that date; ``only`` names dates whose partitions are read."""
        _, tables = self._newest()
        if name not in tables:
            return None
        wanted = F.lit(True)
        if since is not None:
            wanted = F.col(self.period) >= self._start(since)
        if only is not None:
            wanted = wanted & F.col(self.period).isin(sorted({self._start(d) for d in only}))
        return self._rows(name, tables[name], wanted)

    def _rows(self, name: str, table: dict, wanted: Column | None = None) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        by_version: dict[str, list[dt.date]] = {}
        for value, version in table["partitions"].items():
            by_version.setdefault(version, []).append(dt.date.fromisoformat(value))
        if not by_version:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField(self.period, T.DateType())])
        base = f"{self.root}/{name}"
        rows = self.spark.read.schema(stored).option("basePath", base).parquet(*[f"{base}/version={v}" for v in sorted(by_version)])
        current = F.lit(False)
        for version, values in by_version.items():
            current = current | ((F.col("version") == version) & F.col(self.period).isin(values))
        return rows.where(current if wanted is None else current & wanted).select(*schema.fieldNames())

    def folders(self, name: str) -> dict[str, str]:
        """First day of each period -> the folder that holds it now."""
        _, tables = self._newest()
        return {p: f"{self.root}/{name}/version={v}/{self.period}={p}" for p, v in tables[name]["partitions"].items()}

    def _start(self, date: dt.date) -> dt.date:
        return date.replace(day=1) if self.period == "month" else date

    def publish(self, tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]], replaced: list[dt.date] | None = None) -> None:
        """Replace whole tables, or just the partitions of the ``replaced`` dates.

        Each table is a function of those written before it, so that one can be
        computed from another without computing that twice.  New rows may also be
        computed from the tables' present ones."""
        number, before = self._newest()
        version = f"{number + 1:010d}-{uuid.uuid4().hex[:8]}"
        after, written = dict(before), {}
        for name, made_of in tables.items():
            rows = made_of(written)
            folder = f"{name}/version={version}"
            dated = rows.withColumn(self.period, self.period_of(F.col(self.date_column)))
            dated.hint("rebalance", self.period).write.partitionBy(self.period).parquet(f"{self.root}/{folder}")
            schema = rows.schema.jsonValue()
            partitions = {n.split("=", 1)[1]: version for n in self.folder.names(folder)}
            written[name] = self._rows(name, {"schema": schema, "partitions": partitions})
            if replaced is not None and name in before:
                gone = {self._start(d).isoformat() for d in replaced}
                partitions = {k: v for k, v in before[name]["partitions"].items() if k not in gone} | partitions
            after[name] = {"schema": schema, "partitions": partitions}
        self._switch(number + 1, after)

    def _switch(self, number: int, tables: dict) -> None:
        if not self.folder.create(f"{LISTS}/{number:010d}.json", tables):
            raise PublishConflict(f"{self.root}: another run published version {number}")
