"""Held-out accuracy, and the defined results of odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from smogline.llm import language, queries
from smogline.llm.common import text_session


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = queries.identify_languages(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    right = found.join(docs, "doc_id").where("held_out and n > 100").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[1] > 200 and right[0] > 0.98, right


@pytest.fixture(scope="module")
def model(spark):
    text_session(spark)
    rows = [("the cat and the dog " * 3 + str(i), "en") for i in range(9)] + [("der Hund und die Katze " * 3 + str(i), "de") for i in range(9)]
    rows += [("le chat et le chien " * 3 + str(i), "fr") for i in range(9)] + [("zzz qqq xxx " * 4 + str(i), "xx") for i in range(9)] + [(None, "en"), ("no language", None)]
    return language.learn(spark.createDataFrame(rows, "text string, lang string"))


def test_odd_rows(spark, model):
    texts = [None, "", "123 !?", "²", "the dog", "die Katze und der Hund", "le chien et le chat", "qqq zzz", "the dog and the cat " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    rows = docs.select("k", language.language(F.col("text"), model).alias("x")).orderBy("k").select("x.*").collect()
    assert [r.lang for r in rows] == ["und", "und", "und", "und", "en", "de", "fr", "xx", "en"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    empty = language.learn(spark.createDataFrame([], "text string, lang string"))
    row = spark.createDataFrame([("text",)], "text string").select(language.language(F.col("text"), empty).alias("x")).first()
    assert row.x.lang == "und"
    one = language.learn(spark.createDataFrame([("some text", "en")], "text string, lang string"))
    row = spark.createDataFrame([("text",)], "text string").select(language.language(F.col("text"), one).alias("x")).first()
    assert row.x.lang == "en"
