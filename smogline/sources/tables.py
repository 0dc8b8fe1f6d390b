"""Typed reads of landed and stored tables; no type is ever inferred."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.schemas import BATCH_SCHEMAS, RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table (batches, payloads or city boxes) with its fixed schema."""
    return spark.read.schema(BATCH_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class SchemaMismatch(ValueError):
    pass


def read_raw(spark: SparkSession, path: str, name: str, wanted: Column | None = None) -> DataFrame:
    """A stored raw table with its declared schema, or its rows that are
    ``wanted``.  Files whose column types differ from the declaration fail the
    read instead of being coerced."""
    declared = RAW_SCHEMAS[name]
    found = spark.read.parquet(path)
    found_types = {f.name: f.dataType for f in found.schema.fields}
    wrong = [f.name for f in declared.fields if f.name in found_types and found_types[f.name] != f.dataType]
    missing = [f.name for f in declared.fields if f.name not in found_types]
    if wrong or missing:
        raise SchemaMismatch(f"{name} at {path}: wrong types {wrong}, missing {missing}")
    return (found if wanted is None else found.where(wanted)).select(*declared.fieldNames())


def scan_raw(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, id) for every stored row of the three raw tables."""
    parts = [df.select(F.lit(name).alias("table"), F.col("id")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
