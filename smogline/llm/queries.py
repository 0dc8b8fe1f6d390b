"""Corpus jobs over a folder of tables: each reads its whole table, applies one
operator and returns one row per document, page or match."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import bpe, clustering, decontamination, html_text, language, quality, repeated_text, sharding, simhash, token_counts, warc
from smogline.llm.common import only, read_table, tokenizer_file
from smogline.session import shared_workspace


def count_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context window."""
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.n_tokens(F.col("text"), model_file or tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests stand for both."""
    vocabulary = vocabulary or tokenizer_file("word_bpe_49k.json")
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text")
    encoded = docs.select("doc_id", bpe.encoded(F.col("text"), vocabulary).alias("encoded"))
    return encoded.select(
        "doc_id",
        F.size("encoded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("encoded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("encoded.text", 256).alias("decoded_sha256"),
    )


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text")
    return simhash.near_copy_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from two thirds of the labelled ones."""
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text", lang="lang")
    model = language.learn(docs.where(~language.held_out(F.col("doc_id"))).select("text", "lang"))
    return docs.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), language.language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of each: one row per match."""
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text")
    items = only(read_table(spark, tables_dir, "benchmark"), item_id="item_id", text="text")
    held = docs.select("doc_id", F.explode(decontamination.held_items(F.col("text"), items)).alias("held"))
    return held.select("doc_id", "held.item_id", "held.containment")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every page, without the page's furniture."""
    pages = only(read_table(spark, tables_dir, "pages"), page_id="page_id", url="url", html="html")
    found = pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and tell what each record holds."""
    pages = only(read_table(spark, tables_dir, "pages"), page_id="page_id", url="url", html="html")
    folder = shared_workspace(spark, "archives")
    warc.write_archives(warc.plan_records(pages), folder)
    return warc.read_archives(spark, folder).select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(warc.payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 24, seed: int = 17) -> DataFrame:
    """Write all documents to shuffled shards, read them back, and tell where each one is."""
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text")
    folder = shared_workspace(spark, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    sharding.write_shards(docs, folder, "doc_id", size, n_shards, seed)
    placed = sharding.read_shards(spark, folder, docs.schema).select("shard", "slot", "row.*")
    return placed.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), n_shards + 1, seed).alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping."""
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )


def cut_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage that occurs more than once in the corpus, and tell what is left of each document."""
    docs = only(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text")
    return repeated_text.without_repeats(docs).select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str, n_components: int = 64, scale: float = 256,
                       n_clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Cluster of every embedding, how far it lies from the centroid, and how
    tight its cluster and all clusters are.  The first centroids are the
    embeddings whose seeded ids have the smallest digests."""
    rows = only(read_table(spark, tables_dir, "embeddings"), vec_id="vec_id", embedding="embedding")
    vectors = rows.select("vec_id", clustering.whole_numbers(F.col("embedding"), scale, n_components).alias("x")).where("x is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = vectors.orderBy(drawn.asc_nulls_last(), "x").limit(n_clusters).select("x")
    found, centroids = clustering.cluster(vectors, start, rounds)
    # One row for each cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance")).collect()
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    clusters = spark.createDataFrame([(k, n, sum(s for _, s in sums), digests[k]) for k, n in sums],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
