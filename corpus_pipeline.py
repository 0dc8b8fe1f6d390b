"""From raw documents to token ids: the stages that clean a training corpus.

Each stage takes all documents that the one before it kept and returns a table
with the same columns; the last returns encoded documents.  Tables of documents
have doc_id, text, lang, source and n_chars, and may have more columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import bpe, decontamination, language, repeated_text, simhash
from smogline.llm.common import only, read_table, stored, text_session, tokenizer_file


def readable_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a letter.  One without a language gets the
    predicted one; it stays null if no document teaches any language."""
    text_session(spark)
    known = only(docs, text="text", lang="lang", doc_id="doc_id").where(~language.held_out(F.col("doc_id")))
    model = language.learn(known.select("text", "lang"))
    predicted = language.language(F.col("text"), model)["lang"]
    lang = F.coalesce("lang", F.when(predicted != language.UNKNOWN, predicted))
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", lang)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; rows without
    an id come last, and a digest of the whole row decides between equal ids.
    Of equal rows, one stays."""
    text_session(spark)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("key", F.sha2(F.to_json("row"), 256))
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), "key")
    groups = simhash.near_copy_groups(rows.select(place.alias("doc_id"), F.col("row.text").alias("text")))
    copies = groups.where("doc_id.key <> component_id.key").select("doc_id.key").distinct()
    return rows.dropDuplicates(["key"]).join(copies, "key", "left_anti").select("row.*")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the passages that another place in the corpus holds too."""
    text_session(spark)
    cut = repeated_text.without_repeats(docs).select("row", repeated_text.as_text(F.col("kept")).alias("kept"))
    cut = cut.withColumn("kept", F.when(F.col("row")["text"].isNotNull(), F.col("kept")))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark.  Items of fewer words than a
    shingle are everyday phrases; documents that use them stay."""
    items = only(read_table(spark, tables_dir, "benchmark"), item_id="item_id", text="text")
    return docs.where(F.size(decontamination.held_items(F.col("text"), items, min_words=decontamination.SHINGLE_WORDS)) == 0)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    text_session(spark)
    found = docs.select("doc_id", "lang", "source", bpe.encoded(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("encoded"))
    return found.select("doc_id", "lang", "source", "encoded.ids", F.size("encoded.ids").cast("long").alias("n_tokens"), F.col("encoded.text").alias("decoded"))


STAGES = [
    ("language", readable_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", no_repeated_passages),
    ("benchmark items", no_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is stored before the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
