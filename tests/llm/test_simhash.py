"""Fingerprints, links and groups against plain definitions."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from smogline.llm import simhash
from smogline.llm.common import text_session
from smogline.llm.components import components
from smogline.llm.simhash import fingerprints, near_copy_groups, near_links


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints():
    texts = [None, "", " \n", "One", "A b\tC d e", "ÉCOLE été Straße a b c", "x y z w v u t", "same " * 50]
    r = random.Random(1)
    texts += [" ".join(r.choice("abcdefgh") * r.randint(1, 4) for _ in range(r.randint(1, 300))) for _ in range(60)]
    assert fingerprints(texts).tolist() == [plain_fingerprint(t) for t in texts]


def test_links_join_exactly_the_near_ones(spark):
    r = random.Random(2)
    prints = {0, 2**64 - 1}
    for _ in range(40):
        centre = r.getrandbits(64)
        for _ in range(r.randint(1, 25)):
            prints.add(centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 7))))
    prints = sorted(prints)
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    table = spark.createDataFrame([(signed[p],) for p in prints], "print long")
    found = [(x.a, x.b) for x in near_links(table).collect()]
    want = [(signed[p], signed[q]) for i, p in enumerate(prints) for q in prints[:i] if (p ^ q).bit_count() <= 4]
    nodes = list(signed.values())
    assert plain_groups(found, nodes) == plain_groups(want, nodes)


@pytest.mark.parametrize("pairs", [7, 60, 2_000_000])
def test_chains_in_one_run_stay_whole_in_any_row_order(monkeypatch, pairs):
    monkeypatch.setattr(simhash, "_PAIRS", pairs)
    r = random.Random(5)
    for _ in range(60):
        prints = set()
        for length in (5, 60):
            at = r.getrandbits(64)
            for _ in range(length):
                prints.add(at)
                at ^= sum(1 << b for b in r.sample(range(64), 4))
        prints = r.sample(sorted(prints), len(prints))
        links = simhash._link_runs(np.zeros(len(prints), np.int64), np.array(prints, np.uint64), 4)
        found = zip(links["a"].to_numpy().view(np.uint64).tolist(), links["b"].to_numpy().view(np.uint64).tolist())
        want = [(p, q) for i, p in enumerate(prints) for q in prints[:i] if (p ^ q).bit_count() <= 4]
        assert plain_groups(found, prints) == plain_groups(want, prints)


def test_components(spark):
    r = random.Random(3)
    path = [(i, i + 1) for i in range(40)]
    star = [(1000, 1000 + i) for i in range(1, 60)] + [(1059, 999)]
    loose = [(r.randint(2000, 2300), r.randint(2000, 2300)) for _ in range(150)]
    links = path + star + loose + [(7, 7), (8, 7)]
    got = {x.node: x.root for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain_groups(links, {n for link in links if link[0] != link[1] for n in link})
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_groups_of_documents(spark):
    text_session(spark)
    r = random.Random(4)
    base = [" ".join(str(r.randint(0, 10**6)) for _ in range(400)) for _ in range(5)]
    rows = [(10 * k + j, t if j < 2 else t + " tail") for k, t in enumerate(base) for j in range(3)]
    rows += [(900, None), (901, ""), (902, " \t"), (None, base[0]), (5, "one two"), (5, "one two")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, print string")
    got = near_copy_groups(docs.select("doc_id", "text")).collect()
    assert len(got) == len(rows)
    groups = {g.doc_id: g.component_id for g in got}
    assert all(groups[10 * k + j] == 10 * k for k in range(5) for j in range(3))
    assert groups[900] == groups[901] == groups[902] == 900 and groups[None] == 0 and groups[5] == 5
    assert near_copy_groups(docs.select("doc_id", "text").where(F.lit(False))).collect() == []
