"""Dealing a corpus into shuffled shards in two passes.

The first pass scatters rows by seeded hashes into buckets that fit in memory;
the second shuffles each bucket (Fisher-Yates) and writes it.  A shard is a run
of buckets, so its order is as random as that of a shard shuffled whole.

A row's shard depends on its key and the number of shards alone: it is the one
for which the row's hash is highest.  One more shard therefore takes rows from
all others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, n_shards: int, seed: int = 0) -> Column:
    hashes = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda k: F.struct(F.xxhash64(k, F.lit(seed), key).alias("hash"), k.alias("shard")))
    return F.array_max(hashes)["shard"]


def scatter(rows: DataFrame, key: str, n_bytes: Column, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(shard, bucket, row) with ``row`` a struct of all columns.

    The bucket comes from where a row lies in the input, so repeated keys and
    equal rows spread like any others.  Read the input from files: their order
    is the same when a lost task runs again."""
    total = rows.agg(F.sum(n_bytes)).first()[0] or 0
    per_shard = 1 + int(total / n_shards / bucket_bytes)
    place = F.xxhash64(F.lit(seed + 1), F.spark_partition_id(), F.monotonically_increasing_id())
    dealt = rows.select(
        shard_of(F.col(f"`{key}`"), n_shards, seed).alias("shard"),
        F.pmod(place, F.lit(per_shard)).cast("int").alias("bucket"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    )
    return dealt.repartition(n_shards * per_shard, "shard", "bucket")


def write_shards(rows: DataFrame, path: str, key: str, n_bytes: Column, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the rows to ``path``/shard=k, as (bucket, place, row) with ``place``
    the row's position in its shuffled bucket."""
    buckets = scatter(rows, key, n_bytes, n_shards, seed, bucket_bytes).groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows"))
    shuffled = buckets.select("shard", "bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row"))
    shuffled.write.partitionBy("shard").parquet(path)


def read_shards(spark, path: str, schema) -> DataFrame:
    """(shard, slot, row): slots count through a shard's buckets without gaps."""
    written = spark.read.schema(f"bucket int, place int, row {schema.simpleString()}, shard int").parquet(path)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    # One row for each bucket of BUCKET_BYTES.
    return written.join(F.broadcast(begins), ["shard", "bucket"]).select("shard", (F.col("begin") + F.col("place")).alias("slot"), "row")
