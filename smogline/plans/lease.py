"""One active run at a time, agreed on through a shared folder.

A run takes the lease by creating the next numbered file, which only one can do,
and gives it back with a second file.  A run that died keeps nobody out for
longer than its lease lasts.
"""

from __future__ import annotations

import datetime as dt
import logging
from contextlib import contextmanager

from pyspark.sql import SparkSession

from smogline.sources.files import SharedFolder

log = logging.getLogger(__name__)


class RunActive(RuntimeError):
    """Another run holds the lease."""


class Lease:
    def __init__(self, folder: SharedFolder, number: int, until: dt.datetime):
        self.folder, self.number, self.until = folder, number, until

    def check(self) -> None:
        """Fail if another run has taken over, before anything more is published."""
        newest = max(int(n.split(".")[0]) for n in self.folder.names())
        if newest != self.number:
            raise RunActive(f"run {newest} took over from run {self.number}, whose lease ended at {self.until:%Y-%m-%d %H:%M}")


@contextmanager
def single_run(spark: SparkSession, path: str, lasts: dt.timedelta = dt.timedelta(hours=6), now: dt.datetime | None = None):
    """Hold the lease in ``path`` for a ``with`` block; RunActive if another run has it."""
    folder = SharedFolder(spark, path)
    now = now or dt.datetime.now(dt.timezone.utc)
    names = folder.names()
    newest = max((int(n.split(".")[0]) for n in names), default=0)
    if newest and f"{newest:010d}.done" not in names:
        held = folder.read(f"{newest:010d}.run")
        # A run that stopped while it wrote this file did nothing else; one that is still writing notices at its next check.
        if held and dt.datetime.fromisoformat(held["until"]) > now:
            raise RunActive(f"run {newest} is active until {held['until']}")
        log.warning("run %d never ended; its lease is over", newest)
    lease = Lease(folder, newest + 1, now + lasts)
    if not folder.create(f"{lease.number:010d}.run", {"until": lease.until.isoformat()}):
        raise RunActive(f"run {lease.number} started at the same time")
    try:
        yield lease
    finally:
        folder.create(f"{lease.number:010d}.done", {})
