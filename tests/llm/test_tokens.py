"""Token counts and encodings equal the libraries' own over whole texts,
whatever the sizes of chunks, leaves and windows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from smogline.llm import bpe, token_counts
from smogline.llm.common import text_session

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
MODEL, VOCABULARY = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "word_bpe_49k.json")

ODD = [None, "", " ", "\n", "\n\n a", "a  b   c\n d ", "<s> </s> <|endoftext|>x<|startoftext|>", "wörld's ÉCOLE 12,5% 😀👩‍👩‍👧",
       "áé ́x", "tab\there\r\nnext nbsp line\x85nel\x1cfs", "don't 'tis it'stest", "▁▁ ▁a b▁", "日本語の文章です" * 9, "\x00\x01"]


def long_texts():
    r = random.Random(5)
    letters = ["ab", "the quick brown fox ", "abcdefghijklmnop", "été日本語😀 x", "0123456789", "a'sdt'll", "  \n\nx"]
    return ["".join(r.choice(s) for _ in range(n)) for s in letters for n in (60, 700, 3000)] + ["a" * 5000, " " * 900, "😀" * 700]


def test_counts_equal_the_library():
    small = token_counts.PieceCounter(MODEL, huge_chars=64, chunk_chars=48, overlap_chars=4)
    usual = token_counts.PieceCounter(MODEL)
    for text in ODD + long_texts():
        want = len(usual.model.encode(text or "", num_threads=1))
        assert small.count([text]) == [want] == usual.count([text]), repr(text)[:80]


def test_ids_and_decoded_text_equal_the_library():
    small, usual = bpe.WordCodec(VOCABULARY, leaf_chars=24, window_chars=2), bpe.WordCodec(VOCABULARY)
    for text in ODD + long_texts():
        want = usual.tokenizer.encode(text or "", add_special_tokens=False).ids
        for codec in (small, usual):
            assert codec.encode([text])[0].tolist() == want, repr(text)[:80]


def test_columns(spark):
    text_session(spark)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD + ODD)], "id long, text string")
    ids = docs.select("id", "text", token_counts.n_tokens(F.col("text"), MODEL).alias("n"), bpe.encoded(F.col("text"), VOCABULARY).alias("encoded"))
    found = ids.select("id", "text", "n", "encoded.ids", F.col("encoded.text").alias("decoded"), F.size("encoded.ids").alias("size"))
    assert found._jdf.queryExecution().executedPlan().toString().count("encode(") <= 2  # once in its node's arguments, once in its name
    rows = found.withColumn("again", bpe.decoded_text(F.col("ids"), VOCABULARY)).collect()
    codec, counter = bpe.WordCodec(VOCABULARY), token_counts.PieceCounter(MODEL)
    assert len(rows) == 2 * len(ODD)
    for r in rows:
        assert r.ids == codec.tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == codec.tokenizer.decode(r.ids, skip_special_tokens=False)
        assert r.again == r.decoded
        assert r.n == len(counter.model.encode(r.text or ""))
    assert ids.limit(0).collect() == []
