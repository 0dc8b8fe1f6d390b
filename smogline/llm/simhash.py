"""Near copies by SimHash: fingerprints of whole texts, and the groups that
fingerprints a few bits apart form.

Equal fingerprints count once.  Fingerprints at most ``BITS`` apart agree in
some three of seven blocks of their 64 bits, so only those that share three
blocks are compared.  A table of each one's distances to reference fingerprints
(pivots) discards most: two fingerprints are at least as far apart as their
distances to any pivot differ.  What is left is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.common import frugal, return_memory, stored
from smogline.llm.components import components

SHINGLE_WORDS = 4
BITS = 4
_EDGES = [0, 10, 19, 28, 37, 46, 55, 64]
_BLOCKS = [((1 << (b - a)) - 1) << a for a, b in zip(_EDGES, _EDGES[1:])]
_PIVOTS = np.random.default_rng(64).integers(0, 2**64, 12, dtype=np.uint64)
# Pairs compared at once; bounds a worker's memory, not the work.
_PAIRS = 2_000_000


def fingerprints(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; zero for a text without words."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    sizes = []
    for text in texts:
        words = (text or "").encode().lower().split()  # on bytes: only A-Z, only ASCII white space
        joined, ends = b" ".join(words), []
        at = -1
        for w in words:
            at += len(w) + 1
            ends.append(at)
        if len(words) <= shingle_words:
            spans = [(0, len(joined))] if words else []
        else:
            spans = zip([0, *[e + 1 for e in ends[:-shingle_words]]], ends[shingle_words - 1 :])
        before = len(hashes)
        hashes += [xxh64_intdigest(joined[a:b], 42) for a, b in spans]
        sizes.append(len(hashes) - before)
    out, end = np.zeros(len(texts), np.uint64), 0
    hashes_le = np.array(hashes, dtype="<u8")
    for k, n in enumerate(sizes):
        if n:
            begin, end = end, end + n
            ones = np.zeros(64, np.int64)
            for part in range(begin, end, 65_536):
                bits = np.unpackbits(hashes_le[part : min(part + 65_536, end)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.int64)
            out[k] = np.packbits(2 * ones > n, bitorder="little").view("<u8")[0]
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint's 64 bits as a long."""

    @F.arrow_udf("long")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprints(texts.to_pylist(), shingle_words).view(np.int64))
        return_memory()

    return found(text)


def near(a: np.ndarray, b: np.ndarray, to_pivots: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Which of the pairs (a, b) of indices are at most ``bits`` apart."""
    at = np.arange(len(a))
    for distances in to_pivots:
        at = at[np.abs(distances[a[at]] - distances[b[at]]) <= bits]
    return at[np.bitwise_count(prints[a[at]] ^ prints[b[at]]) <= bits]


def _roots(label: np.ndarray) -> np.ndarray:
    """Where each row's label leads to in the end."""
    while (label[label] != label).any():
        label = label[label]
    return label


def _link_runs(keys: np.ndarray, prints: np.ndarray, bits: int) -> pd.DataFrame:
    """Within each run of equal keys, link what is near.  A run's links lead to
    the smallest index of each local group, so they never outnumber its rows."""
    n = len(keys)
    to_pivots = np.bitwise_count(prints[None, :] ^ _PIVOTS[:, None]).astype(np.int8)
    ends = np.searchsorted(keys, keys, side="right")
    later = ends - np.arange(n) - 1  # partners after each row
    label = np.arange(n)
    upto = np.concatenate([[0], np.cumsum(later)])
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(upto, upto[begin] + _PAIRS, side="right")) - 1)
        count = later[begin:end]
        a = np.repeat(np.arange(begin, end), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(upto[begin:end] - upto[begin], count)
        linked = near(a, b, to_pivots, prints, bits)
        a, b = a[linked], b[linked]
        while len(a):
            # Labels are roots here, and only roots get a new label: any other
            # row's label is all that ties it to its group.
            one, other = label[a], label[b]
            np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
            label = _roots(label)
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
        begin = end
    moved = np.flatnonzero(label != np.arange(n))
    return pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[label[moved]].view(np.int64)})


def near_links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints (column ``print``, distinct) at
    most ``bits`` apart, directly or through others."""
    if not 0 <= bits <= 4:
        raise ValueError("three of seven blocks find pairs up to 4 bits apart")
    keys = [
        F.lit(k << 57).bitwiseXOR(F.xxhash64(*[F.col("print").bitwiseAND(F.lit(_signed(_BLOCKS[b]))) for b in chosen]))
        for k, chosen in enumerate(combinations(range(7), 3))
    ]
    dealt = prints.select(F.explode(F.array(*keys)).alias("key"), "print").repartition("key").sortWithinPartitions("key")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_keys, open_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([open_keys, batch["key"].to_numpy()])
            values = np.concatenate([open_prints, batch["print"].to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            whole = int(np.searchsorted(keys, keys[-1]))  # the last run may go on
            if whole > 20_000:
                yield _link_runs(keys[:whole], values[:whole], bits)
                keys, values = keys[whole:], values[whole:]
            open_keys, open_prints = keys, values
        if len(open_keys):
            yield _link_runs(open_keys, open_prints, bits)

    return dealt.mapInPandas(frugal(link), "a long, b long").distinct()


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = BITS) -> DataFrame:
    """(doc_id, print, component_id) for each row of docs (doc_id, text): its
    fingerprint and the smallest doc_id that links lead to, its own included.
    Texts without words share the fingerprint zero.  A row without an id gets a
    fingerprint and joins a group, but never names one."""
    found = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    distinct = found.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(distinct.select("print"), bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = rooted.select("print", "root").join(named, "root").select("print", "component_id")
    return found.join(by_print, "print").select("doc_id", "print", "component_id")
