"""Shards hold every row once, in gapless shuffled slots, and grow by moving rows to the new one only."""

from collections import Counter

from pyspark.sql import functions as F

from smogline.llm import sharding


def test_shards(spark, tmp_path):
    rows = [(k, f"text {k}", k) for k in range(3000)] + [(7, "same", 1)] * 500 + [(None, None, None), (5, "", 2)]
    folder = str(tmp_path / "rows")
    spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4).write.parquet(folder)
    docs, n_bytes = spark.read.parquet(folder), F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    for name, bucket_bytes in (("one", 1 << 20), ("many", 1 << 9)):
        path = str(tmp_path / name)
        sharding.write_shards(docs, path, "doc_id", n_bytes, 6, seed=3, bucket_bytes=bucket_bytes)
        got = sharding.read_shards(spark, path, docs.schema).collect()
        assert Counter(tuple(x.row) for x in got) == Counter(rows)
        slots = {}
        for x in got:
            slots.setdefault(x.shard, []).append(x.slot)
        assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
        order = [x.row.doc_id for x in sorted(got, key=lambda x: x.slot) if x.shard == 0 and x.row.text != "same"]
        assert order != sorted(order, key=lambda k: k or 0)
    both = docs.select(sharding.shard_of(F.col("doc_id"), 6).alias("a"), sharding.shard_of(F.col("doc_id"), 7).alias("b")).collect()
    assert all(x.b in (x.a, 6) for x in both) and 300 < sum(x.b == 6 for x in both) < 1200
    path = str(tmp_path / "none")
    sharding.write_shards(docs.limit(0), path, "doc_id", n_bytes, 6)
    assert sharding.read_shards(spark, path, docs.schema).collect() == []
