"""Finds short benchmark items inside long documents.

A long document resembles no short item as a whole, so it is searched by
windows.  Items are partitioned by size (number of shingles, by powers of two);
for each partition the windows are at most four times as long as its items, so
an item that a window holds shares a fifth of the window's shingles or more.
Window and item are compared by their MinHash values: one equal value makes a
candidate.  A candidate counts if the document holds at least ``CONTAINMENT``
of the item's distinct shingles.

Words are runs of letters and digits, in lower case.  An item of fewer words
than a shingle is one shingle as a whole: a document holds it or does not.  An
item without a word is never found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 64
# Items are sent to the executors in blocks of about so many bytes of text.
BLOCK_BYTES = 16 << 20

_PORTION = 1 << 18  # characters hashed at once
_CELLS = 1 << 20  # shingles times hash functions at once
_SPACE = re.compile(r"\s")
_SIGNS = re.compile(r"[^\w\x00-\x7f]+")  # dashes, quotes and spaces beyond ASCII
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_MIX = _RANDOM.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_ORDERS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _portions(text: str) -> Iterator[str]:
    begin = 0
    while begin < len(text):
        gap = _SPACE.search(text, begin + _PORTION)
        end = gap.start() if gap else len(text)
        yield text[begin:end]
        begin = end


class _Words:
    """64-bit hashes of words and shingles, over whole arrays at once."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def words(self, text: str) -> np.ndarray:
        text = text if text.isascii() else _SIGNS.sub(" ", text)
        data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_WORD_BYTES) + b" ", np.uint8)
        if len(data) > len(self.up):
            self.up = _powers(int(_ODD), len(data) + 1)
            self.down = _powers(pow(int(_ODD), -1, 2**64), len(data) + 1)
        inside = data != 32
        change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begin, end = change[::2], change[1::2]
        total = np.cumsum(_BYTE[data] * self.up[: len(data)])
        word = (total[end - 1] - total[begin - 1]) * self.down[begin]
        return (word ^ word >> np.uint64(29)) * _ODD

    def all_words(self, text: str | None) -> np.ndarray:
        parts = [self.words(p) for p in _portions(text or "")]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _shingles(word: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for every ``size`` words in a row."""
    n = max(0, len(word) - size + 1)
    found = np.zeros(n, np.uint64)
    for k in range(size):
        found = (found ^ word[k : k + n]) * _MIX[k]
        found ^= found >> np.uint64(31)
    return found


def _least(shingles: np.ndarray, begins: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """The MinHash values of each run of shingles: one column for each hash function.
    Half of a shingle's bits do; what they confuse is told apart afterwards."""
    return np.minimum.reduceat((shingles >> np.uint64(32)).astype(np.uint32)[:, None] * mix, begins, axis=0)


def _pairwise(values: np.ndarray, step: int) -> np.ndarray:
    """The lesser of each row and the one ``step`` after it, where there is one."""
    out = values.copy()
    np.minimum(out[:-step], values[step:], out=out[:-step])
    return out


class ItemSearch:
    """The items of one block, partitioned by size."""

    def __init__(self, items: list[tuple], containment: float = CONTAINMENT, min_words: int = 1):
        self.containment = containment
        self.hashing = _Words()
        words = [self.hashing.all_words(text) for _, text in items]
        self.items = [(item, np.unique(_shingles(w))) for (item, _), w in zip(items, words)]
        # Items of fewer words than a shingle: their one hash and position, by number of words.
        self.short = {}
        for size in range(max(1, min_words), SHINGLE_WORDS):
            members = [m for m, w in enumerate(words) if len(w) == size]
            if members:
                self.short[size] = np.concatenate([_shingles(words[m], size) for m in members]), np.array(members)
        self.partitions: dict[int, tuple] = {}
        sizes = np.array([len(s) for _, s in self.items])
        for power in sorted({int(n).bit_length() - 1 for n in sizes if n}):
            members = np.flatnonzero((sizes >= 1 << power) & (sizes < 2 << power))
            joined = np.concatenate([self.items[m][1] for m in members])
            begins = np.cumsum([0, *sizes[members][:-1]])
            values = _least(joined, begins, _ORDERS)
            order = np.argsort(values, axis=0, kind="stable")
            seen = np.zeros((1 << 16, HASHES), bool)
            seen[values & np.uint32(0xFFFF), np.arange(HASHES)] = True
            self.partitions[power] = np.take_along_axis(values, order, 0), members[order], seen

    def find(self, text: str | None) -> list[tuple]:
        """(item, containment) for each item that the text holds, short ones first,
        then by position in the block."""
        words = self.hashing.all_words(text)
        whole = [members[np.isin(known, _shingles(words, size))] for size, (known, members) in self.short.items()]
        return [(self.items[m][0], 1.0) for found in whole for m in found] + self._find_long(_shingles(words))

    def _find_long(self, shingles: np.ndarray) -> list[tuple]:
        if not len(shingles) or not self.partitions:
            return []
        candidates: set[int] = set()
        smallest = min(self.partitions)
        # Hash once, over the shortest blocks; longer windows are minima of minima.
        begins = np.arange(0, len(shingles), 1 << smallest)
        at_once = max(1, _CELLS // len(shingles))
        for first in range(0, HASHES, at_once):
            least, size = _least(shingles, begins, _ORDERS[first : first + at_once]), smallest
            for power, (values, members, seen) in self.partitions.items():
                for _ in range(size, power):
                    least = _pairwise(least, 1)[::2]
                size = power
                window = _pairwise(_pairwise(least, 1), 2)[::2]
                column = np.arange(first, first + window.shape[1])
                for row, k in zip(*np.nonzero(seen[window & np.uint32(0xFFFF), column])):
                    known, value = values[:, first + k], window[row, k]
                    begin, end = np.searchsorted(known, value), np.searchsorted(known, value, side="right")
                    candidates.update(members[begin:end, first + k].tolist())
        if not candidates:
            return []
        held = np.unique(shingles)
        out = []
        for m in sorted(candidates):
            item, own = self.items[m]
            share = np.count_nonzero(held[np.minimum(np.searchsorted(held, own), len(held) - 1)] == own) / len(own)
            if share >= self.containment:
                out.append((item, share))
        return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The distinct items (item_id, text) in blocks of bounded size."""
    items = benchmark.where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // BLOCK_BYTES
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()]


def held_items(text: Column, benchmark: DataFrame, containment: float = CONTAINMENT, min_words: int = 1) -> Column:
    """array(struct(item_id, containment)) of the benchmark items (item_id,
    text) that each text holds; empty for a null text.  Items of fewer than
    ``min_words`` words (at most ``SHINGLE_WORDS``) are left out."""

    def search(items: list[tuple]) -> Column:
        holder: list[ItemSearch] = []

        @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
        def found(texts: pa.Array) -> pa.Array:
            if not holder:
                holder.append(ItemSearch(items, containment, min_words))
            rows = [[{"item_id": i, "containment": c} for i, c in holder[0].find(t)] for t in texts.to_pylist()]
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

        return found(text)

    return F.concat(*[search(block) for block in _blocks(benchmark)])
