"""What is removed, against a plain count of all strings."""

import random
from collections import Counter

from pyspark.sql import functions as F

from smogline.llm.common import text_session
from smogline.llm.repeated_text import SPAN, repeated_starts, without_repeats


def plain(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - SPAN + 1):
            if count[d[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = b"\x01" * SPAN
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), runs))
    return out


def test_against_plain_count(spark):
    text_session(spark)
    r = random.Random(12)
    say = lambda n: "".join(r.choice("abcdefgh é\n") for _ in range(n))
    passages = [say(n) for n in (150, 199, 200, 201, 260, 400, 900)]
    texts = [None, "", "short", "short", "a" * 199, "a" * 250, "ab" * 300, say(3000), passages[4] * 2]
    for _ in range(60):
        parts = []
        for _ in range(r.randint(1, 4)):
            p = r.choice(passages)
            a, b = sorted((r.randint(0, 60), len(p) - r.randint(0, 60)))
            parts += [say(r.randint(0, 300)), r.choice([p, p[a:b]])]
        texts.append("".join(parts))
    whole = say(2000)
    texts += [whole, whole, whole[:900] + "X" + whole[900:], whole[:1500] + say(5) + whole[1506:], say(700_000)]
    texts.append(texts[-1][300_000:300_500])
    texts += [say(40) + passages[5] + say(40) for _ in range(80)]  # a passage with very many edges
    docs = spark.createDataFrame([(k % 7, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string")
    want = Counter((t, *p) for t, p in zip(texts, plain(texts)))
    for crowd in (1_000, 2):  # edges compared by suffix arrays only, and mostly cut again
        got = Counter((x.row.text, bytes(x.kept), x.n_removed, x.n_spans) for x in without_repeats(docs, crowd=crowd).collect())
        assert got == want, [(len(t or ""), n, s) for t, _, n, s in (got - want)][:9]
    assert without_repeats(docs.where(F.lit(False))).collect() == []


def test_starts_in_contexts():
    r = random.Random(13)
    base = bytes(r.choice(b"abcd") for _ in range(330))
    contexts = [base, base[:260] + b"x" + base[261:], b"y" + base[1:], b"z" * 20 + base[20:240] + b"q" * 30, base[100:299]]
    count = Counter(c[i : i + SPAN] for c in contexts for i in range(len(c) - SPAN + 1))
    want = [[i for i in range(len(c) - SPAN + 1) if count[c[i : i + SPAN]] > 1] for c in contexts]
    assert [s.tolist() for s in repeated_starts(contexts)] == want
