"""Items found in documents against a plain search by sets of shingles."""

import random
import re

from pyspark.sql import functions as F

from smogline.llm.common import text_session
from smogline.llm.decontamination import held_items


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_against_plain_search(spark):
    text_session(spark)
    r = random.Random(8)
    say = lambda n: " ".join(r.choice("abcdefghij") * r.randint(1, 3) + str(r.randint(0, 99)) for _ in range(n))
    items = [(k, say(n)) for k, n in enumerate([5, 6, 7, 9, 12, 20, 33, 64, 150, 700])]
    items += [(50, None), (51, ""), (52, "too few words"), (53, "few words"), (54, "X"), (55, "few words"), (3, items[3][1]), (None, items[4][1]), (60, "Ä Ö ü ß é — x1")]
    texts = [None, "", "x", items[4][1], "ä ö, Ü ß É x1", "Too few, words!", "too few other words", "few words", "so few words too"]
    for n in (0, 30, 3_000, 40_000):
        for _, item in items[:10]:
            words = item.split()
            texts.append(f"{say(n)} {item.upper()}! {say(n)}")
            texts.append(f"{say(n)} {' '.join(words[: len(words) // 2])} {say(n)}")
            if len(words) > 60:  # one word changed
                texts.append(f"{say(n)} {' '.join(words[:30])} changed {' '.join(words[31:])} {say(n)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = docs.select("k", held_items(F.col("text"), benchmark).alias("held")).collect()
    got = {(x.k, h.item_id): round(h.containment, 9) for x in rows for h in x.held}
    want = {}
    for k, text in enumerate(texts):
        held_by_size = [set()] + [shingles(text, size) for size in range(1, 6)]
        for item, own in items:
            size = min(5, len(re.findall(r"[^\W_]+", own or "")))
            own, held = shingles(own, size) if size else set(), held_by_size[size]
            if own and len(own & held) >= 0.8 * len(own):
                want[k, item] = round(len(own & held) / len(own), 9)
    assert len(want) > 50 and got == want
    nothing = docs.select(held_items(F.col("text"), benchmark.limit(0)).alias("held"))
    assert all(x.held == [] for x in nothing.collect())
    long_only = docs.select("k", held_items(F.col("text"), benchmark, min_words=5).alias("held")).collect()
    assert {(x.k, h.item_id) for x in long_only for h in x.held} == {x for x in want if not 52 <= (x[1] or 0) <= 55}
