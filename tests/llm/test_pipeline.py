"""Each stage on rows made up for the test, and all of them in a row."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from smogline.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, ids int"


@pytest.fixture(scope="module")
def say():
    r = random.Random(14)
    return lambda n: " ".join("".join(r.choice("abcdefghijklm") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, say, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    item, passage, copied = say(40), say(80), say(300)
    texts = [say(100) for _ in range(8)] + [copied, copied, copied + " end", item + " " + say(90), f"{say(60)} {passage} {say(60)}", f"{say(50)} {passage} {say(40)}"]
    rows = [(k, t, "en", "s", len(t), "x", 1) for k, t in enumerate(texts)]
    rows += [(50, None, None, None, None, None, None), (51, "", "en", "s", 0, "x", 1), (52, "12 !", "en", "s", 4, "x", 1), (None, say(30), None, None, 5, None, None), rows[0]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for k, (name, stage) in enumerate(pipeline.STAGES):
        before = docs
        docs = stored(stage(spark, docs, folder), "stage")
        ids[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: -1 if i is None else i)
        assert k == len(pipeline.STAGES) - 1 or docs.columns == before.columns
        if name == "repeated passages":
            cut = {r.doc_id: r for r in docs.collect()}
            assert all(len(cut[k].text) == cut[k].n_chars for k in (0, 12, 13))
            assert 100 < cut[13].n_chars < 620 and cut[8].n_chars > 1000
    assert ids["language"] == [None, 0, *range(14)]
    assert ids["near copies"] == [None, *[k for k in range(14) if k not in (9, 10)]]
    assert ids["repeated passages"] == ids["near copies"]
    assert ids["benchmark items"] == ids["encoding"] == [k for k in ids["near copies"] if k != 11]


def test_documents_without_any_language_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.readable_language(spark, docs, folder).collect()
    assert len(kept) == 16 and {r.lang for r in kept} == {None}


def test_missing_language_is_predicted(spark, folder):
    texts = {"en": "the cat and the dog ", "fr": "le chat et le chien "}
    rows = [(k, texts[lang] * 3 + str(k), lang, "s", 1, "x", 1) for lang in texts for k in range(12)]
    rows += [(100 + k, text * 2, None, "s", 1, "x", 1) for k, text in enumerate(texts.values())] + [(200, texts["fr"], "en", "s", 1, "x", 1)]
    kept = pipeline.readable_language(spark, spark.createDataFrame(rows, SCHEMA), folder).where("doc_id >= 100").collect()
    assert {r.doc_id: r.lang for r in kept} == {100: "en", 101: "fr", 200: "en"}


def test_near_copies_with_repeated_or_missing_ids(spark, folder, say):
    copied, other, within, nameless = (say(300) for _ in range(4))
    texts = [(1, copied), (2, copied + " end"), (2, other), (3, within), (3, within + " end"), (None, nameless), (None, nameless + " end"), (None, copied), (2, other)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t), None, 1) for k, t in texts], SCHEMA)
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in pipeline.one_of_near_copies(spark, docs, folder).collect()]
    assert sorted(kept, key=str) == sorted([(1, copied), (2, other), (3, within), (None, nameless)], key=str)


def test_run_and_no_documents(spark, folder, tmp_path):
    assert pipeline.run(spark, folder).count() == 12
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
