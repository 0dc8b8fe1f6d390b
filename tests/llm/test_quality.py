"""Measures against a plain count, and verdicts on documents made up for the test."""

import random

from smogline.llm import quality


def plain(text):
    text = text or ""
    split = lambda t: [w for w in "".join(" " if c in quality.WHITE else c for c in t).split(" ") if w]
    words, lines = split(text), [x for x in text.split("\n") if split(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def test_measures(spark):
    r = random.Random(9)
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "x x x x", "é😀 |b|\n\n é😀 |b|\n#1", "\x1fa\xa0b c\x0bd", "a b c\n" * 40, " lead\n lead"]
    texts += ["".join(r.choice("ab c\n#A!") for _ in range(r.randint(1, 200))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = quality.measures(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain(texts[row.doc_id])
        assert {k: row[k] for k in want} == want, repr(texts[row.doc_id])


def test_verdicts_follow_the_majority_of_evidence(spark):
    r = random.Random(10)
    say = lambda n: " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 9))) for _ in range(n)) + "."
    good = [say(120) + "\n" + say(60) for _ in range(160)]
    bad = [" ".join(w + "***" for w in say(100).split()) for _ in range(12)] + [say(100).upper().replace(" ", "!! ") for _ in range(12)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)] + [(0, good[0]), (None, good[1])], "doc_id int, text string")
    rows = quality.judge(docs).collect()
    assert len(rows) == len(good + bad) + 2
    assert all((x.p_good >= 0.5) == (x.doc_id is None or x.doc_id < len(good)) for x in rows)
    assert quality.judge(docs.limit(0)).collect() == []
