"""Small text files in the folders that all executors share, in whatever store they lie."""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def names(self, name: str = "") -> list[str]:
        """Sorted names in the folder or one below it, markers and hidden files left out."""
        at = self._path(name)
        found = [s.getPath().getName() for s in self._fs.listStatus(at)] if self._fs.exists(at) else []
        return sorted(n for n in found if not n.startswith(("_", ".")))

    def create(self, name: str, content: dict) -> bool:
        """Write a new JSON file; False if there is one of this name already."""
        try:
            out = self._fs.create(self._path(name), False)
        except Py4JJavaError as error:
            if self._fs.exists(self._path(name)):
                return False
            raise error
        try:
            out.write(bytearray(json.dumps(content).encode()))
        finally:
            out.close()
        return True

    def read(self, name: str) -> dict | None:
        """Content of a JSON file; None if whoever wrote it stopped before its end."""
        data = self._fs.open(self._path(name))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(data, "UTF-8")
        finally:
            data.close()
        try:
            return json.loads(text)
        except ValueError:
            return None
