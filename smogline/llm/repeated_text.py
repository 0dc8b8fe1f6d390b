"""Removing text that a corpus holds more than once: every byte in a string of
``SPAN`` bytes that also starts anywhere else.

A suffix array of the whole corpus doesn't fit in a task, so a screen picks what
needs one.  Every string of SPAN bytes has an anchor, the substring of ``GRAM``
bytes with the lowest hash; equal strings have equal anchors at the same place.
Neighbouring strings with one anchor make a segment.  Segments are compared where
their anchors meet: equal ones are repeats as a whole, and segments whose anchor
no other has are not.  What is left, segments at the edges of repeated passages,
is sorted by suffix arrays; strings that are equal lie side by side in them.
An anchor with more edges than one suffix array takes, as a passage has that
thousands of texts quote, is cut again with longer anchors, which fewer edges share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.common import frugal, return_memory, stored
from smogline.llm.suffix_array import suffix_array

SPAN = 200
GRAM = 50
# Anchors of the segments into which crowded edges are cut again.  Those of the last
# are whole strings, so that segments are either equal or have nothing in common.
LONGER_GRAMS = {GRAM: 150, 150: 190, 190: SPAN}
# Edges are screened once more, by anchors almost as long as the strings: the
# longer they are, the fewer edges are left for suffix arrays.
FINE_GRAM = 199
# The most edges of one anchor that are compared by one suffix array.
CROWD = 1_000

_BLOCK = 1 << 18  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(23)
_BYTES = _RANDOM.integers(0, 2**64, (2, 256), dtype=np.uint64)
_SEGMENT = ["doc", "begin", "last", "anchor", "content"]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 2 * SPAN + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _anchored(data: np.ndarray, owner: np.ndarray, gram: int) -> tuple:
    """Segments of one block: (begin, last, anchor, content) with the first and
    last start of the segment's strings, and hashes of the anchor and of the
    bytes that the strings cover.  Strings within one owner only."""
    n = len(data)
    at, covered = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(t[data] * _UP[:n])]) for t in _BYTES)
    low = _mixed((at[gram:] - at[:-gram]) * _DOWN[: n + 1 - gram])
    anchors, where = low, np.arange(len(low), dtype=np.int32)
    size, width = 1, SPAN - gram + 1
    while size < width:  # the lowest of 2, 4, 8 ... neighbours, the first of equals
        step = min(size, width - size)
        later = low[step:] < low[:-step]
        low = np.where(later, low[step:], low[:-step])
        where = np.where(later, where[step:], where[:-step])
        size += step
    start = np.flatnonzero(owner[: n - SPAN + 1] == owner[SPAN - 1 :])
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    where = where[start]
    first = np.flatnonzero(np.concatenate([[True], (where[1:] != where[:-1]) | (start[1:] != start[:-1] + 1)]))
    begin, last = start[first], start[np.append(first[1:], len(start)) - 1]
    content = _mixed((covered[last + SPAN] - covered[begin]) * _DOWN[begin] ^ (where[first] - begin).astype(np.uint64))
    return begin, last, anchors[where[first]], content


def segments(texts: list[bytes], gram: int = GRAM) -> Iterator[pd.DataFrame]:
    """The segments of the texts, with ``doc`` the text's index.  Blocks of long
    texts overlap, so that each string lies whole in one of them."""
    parts, owners, offsets, room = [], [], [], _BLOCK

    def hashed() -> pd.DataFrame:
        sizes = [len(p) for p in parts]
        owner = np.repeat(np.arange(len(parts)), sizes)
        begin, last, anchor, content = _anchored(np.frombuffer(b"".join(parts), np.uint8), owner, gram)
        part = owner[begin]
        shift = np.array(offsets)[part] - np.cumsum([0, *sizes[:-1]])[part]
        return pd.DataFrame({"doc": np.array(owners)[part], "begin": begin + shift, "last": last + shift, "anchor": anchor.view(np.int64), "content": content.view(np.int64)})

    for k, text in enumerate(texts):
        at = 0
        while len(text) - at >= SPAN:
            part = text[at : at + max(room, SPAN)]
            parts.append(part)
            owners.append(k)
            offsets.append(at)
            at += len(part) - SPAN + 1
            room -= len(part)
            if room < SPAN:
                yield hashed()
                parts, owners, offsets, room = [], [], [], _BLOCK
    if parts:
        yield hashed()


def repeated_starts(contexts: list[bytes]) -> list[np.ndarray]:
    """For each context, the starts of its strings of SPAN bytes that another place in the contexts holds too."""
    found = pd.concat(segments(contexts, FINE_GRAM), ignore_index=True) if contexts else pd.DataFrame(columns=_SEGMENT)
    same = found.groupby(["anchor", "content"])["doc"].transform("size")
    alike = found.groupby("anchor")["doc"].transform("size")
    starts: list[list[int]] = [[] for _ in contexts]
    for doc, begin, last in found.loc[same > 1, ["doc", "begin", "last"]].itertuples(index=False):
        starts[doc].extend(range(begin, last + 1))
    edges = found[alike > same]
    edges = edges.assign(once=same[edges.index] == 1).drop_duplicates(["anchor", "content"])
    text, source, where = bytearray(), [], []
    for doc, begin, last in edges[["doc", "begin", "last"]].itertuples(index=False):
        part = contexts[doc][begin : last + SPAN]
        text += part
        source += [doc] * len(part)
        where += [begin + i if i <= last - begin else -1 for i in range(len(part))]
    joined, before = bytes(text), -1
    for at in suffix_array(joined):
        if where[at] < 0:
            continue
        if before >= 0 and joined[before : before + SPAN] == joined[at : at + SPAN]:
            for k in (before, at):
                starts[source[k]].append(where[k])
        before = at
    return [np.unique(np.array(s, np.int64)) for s in starts]


# Which row a piece of text is from, and where in its text it begins.
_KEY = ["key", "text_key", "offset"]
_KEY_TYPES = ", ".join(f"{c} long" for c in _KEY)


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """Each row as a struct, with its text as bytes and two hashes that find it again."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    data = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    return docs.select(whole.alias("row"), data.alias("data")).withColumns({"key": F.xxhash64(F.col("row")), "text_key": F.xxhash64(F.lit(1), "data"), "offset": F.lit(0).cast("long")})


def repeated_ranges(texts: DataFrame, crowd: int = CROWD, gram: int = GRAM) -> DataFrame:
    """(key, text_key, begin, end) of byte ranges that repeat, from pieces of texts
    (key, text_key, offset, data) of which no two hold the same place's string."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in segments(batch["data"].tolist(), gram):
                for name in _KEY:
                    found[name] = batch[name].to_numpy()[found["doc"]]
                yield found[[*_KEY, *_SEGMENT[1:]]]

    found = texts.select(*_KEY, "data").mapInPandas(frugal(cut), f"{_KEY_TYPES}, begin long, last long, anchor long, content long")
    alike, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    found = found.withColumn("n", F.count("*").over(same)).withColumn("edge", F.min("content").over(alike) != F.max("content").over(alike))
    found = stored(found.where("n > 1 or edge").select(*_KEY, "begin", "last", "anchor", (F.col("n") > 1).alias("repeated"), "edge", "content"), "segments")

    # An edge is compared with the edges that share its anchor; of equal ones, one will do.
    one = found.where("edge").groupBy("anchor", "content").agg(F.min(F.struct(*_KEY, "begin", "last", "repeated")).alias("one"))
    crowded = one.groupBy("anchor").count().where(F.col("count") > crowd)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        for data in batches:
            yield pa.array([pack(d) for d in data.to_pylist()], pa.binary())
        return_memory()

    small = texts.select(*_KEY, packed("data").alias("data"))

    def shown(edges: DataFrame) -> DataFrame:
        """The bytes of each edge: all its strings, one starting after the other."""

        def show(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import zstandard

            unpack = zstandard.ZstdDecompressor().decompress
            for batch in batches:
                rows = []
                for *key, data, asked in batch.itertuples(index=False):
                    data = unpack(data)
                    rows += [(*key, a["begin"], a["anchor"], a["repeated"], data[a["begin"] : a["last"] + SPAN]) for a in asked]
                yield pd.DataFrame(rows, columns=[*_KEY, "begin", "anchor", "repeated", "context"])

        asked = edges.select("anchor", "one.*").groupBy(*_KEY).agg(F.collect_list(F.struct("anchor", "begin", "last", "repeated")).alias("asked"))
        contexts = small.join(asked.hint("shuffle_hash"), _KEY)
        contexts = contexts.mapInPandas(frugal(show), f"{_KEY_TYPES}, begin long, anchor long, repeated boolean, context binary")
        return contexts.dropDuplicates([*_KEY, "begin", "anchor"])  # equal rows have the same bytes; one of them shows the context

    contexts = shown(one.join(crowded, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                last = batch["anchor"].iloc[-1]
                closed = batch["anchor"] != last  # the last anchor may go on
                if closed.any() and sum(map(len, waiting)) + len(batch) > 4_000:
                    yield _ranges(pd.concat([*waiting, batch[closed]]))
                    waiting, batch = [], batch[~closed]
                waiting.append(batch)
        if waiting:
            yield _ranges(pd.concat(waiting))

    edges = contexts.mapInPandas(frugal(compare), f"{_KEY_TYPES}, begin long, end long")
    ranges = found.where("repeated").select(*_KEY, "begin", (F.col("last") + SPAN).alias("end")).union(edges)
    at = F.col("offset")
    ranges = ranges.select("key", "text_key", (at + F.col("begin")).alias("begin"), (at + F.col("end")).alias("end"))
    if crowded.isEmpty():
        return ranges
    again = shown(one.join(crowded, "anchor", "left_semi"))
    again = again.select("key", "text_key", (at + F.col("begin")).alias("offset"), F.col("context").alias("data"))
    return ranges.union(repeated_ranges(stored(again, "edges"), crowd, LONGER_GRAMS[gram]))


def _ranges(contexts: pd.DataFrame) -> pd.DataFrame:
    rows = []
    known = contexts["repeated"].to_numpy()  # as a whole, but others may hold a part of them
    for row, done, starts in zip(contexts[[*_KEY, "begin"]].itertuples(index=False), known, repeated_starts(contexts["context"].tolist())):
        if done or not len(starts):
            continue
        breaks = np.flatnonzero(np.diff(starts) > SPAN)
        for a, b in zip(starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]):
            rows.append((*row[:-1], row[-1] + a, row[-1] + b + SPAN))
    return pd.DataFrame(rows, columns=[*_KEY, "begin", "end"]).astype("int64")


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def without_repeats(docs: DataFrame, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """(row, kept, n_removed, n_spans) for each row of docs: the row as it was,
    the bytes left of its text, how many were removed and in how many runs.

    Equal rows repeat one another.  A text shorter than SPAN bytes, an empty or
    a null one is left as it is (null as no bytes)."""
    keyed = _keyed(docs, text)
    whole = _KEY[:2]
    ranges = repeated_ranges(keyed, crowd).groupBy(*whole).agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))

    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(data: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(data.to_pylist(), ranges.to_pylist()):
            spans = merged([(r["begin"], r["end"]) for r in found or []])
            ends = [0, *[e for _, e in spans]]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*[b for b, _ in spans], len(text)]))
            rows.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": len(spans)})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return keyed.join(ranges.hint("shuffle_hash"), whole, "left").select("row", cut("data", "ranges").alias("cut")).select("row", "cut.*")


def as_text(kept: Column) -> Column:
    """Kept bytes as a string, without the parts of characters that a cut may have left."""

    @F.arrow_udf("string")
    def decoded(data: pa.Array) -> pa.Array:
        return pa.array([None if d is None else d.decode("utf-8", "ignore") for d in data.to_pylist()], pa.string())

    return decoded(kept)
