"""Byte-pair encoding and decoding of texts of any length, exactly as the
tokenizer file says.

White space separates words for this kind of tokenizer, so each distinct word
is encoded once per task.  Text that nothing splits (a word of thousands of
characters) is encoded by halves: the halves of a text are encoded side by
side, then a window around their join is encoded and grown until it shares a
token with either half; the text's encoding is the left half up to the first
shared token, the window between them and the right half from the second.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from smogline.llm.common import common_token, return_memory

LEAF_CHARS = 4_096
WINDOW_CHARS = 32
WORDS_AT_ONCE = 500
# Words and encodings of this many texts are in memory at once, besides the remembered words.
TEXTS_AT_ONCE = 50
# Memory for the distinct words that a task has seen; beyond it, it forgets them and goes on.
WORD_MEMORY_BYTES = 48 << 20
# What a remembered word takes besides its text: its entry, number and ids.
_ENTRY_BYTES = 150


class WordCodec:
    def __init__(self, tokenizer_file: str, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf, self.window = leaf_chars, window_chars
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], type=pa.string())
        self.forget()

    def forget(self) -> None:
        """Word k has the ids flat[begins[k] : begins[k + 1]]."""
        self.number: dict[str, int] = {}
        self.used = 0
        self.begins, self.flat = np.zeros(1, np.int64), np.zeros(0, np.int32)

    # Encoding

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin in it."""
        words = [(t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        new = {w for found in words for w in found}.difference(self.number)
        if self.used and self.used + _memory(new) > WORD_MEMORY_BYTES:
            self.forget()
            new = {w for found in words for w in found}
        self.used += _memory(new)
        self._learn(sorted(new))
        at = np.fromiter((k for found in words for k in map(self.number.__getitem__, found)), np.int64)
        lengths = self.begins[at + 1] - self.begins[at]
        ends = np.cumsum(lengths)
        ids = self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[at] - ends + lengths, lengths)]
        after = np.cumsum([len(found) for found in words])
        return ids, np.concatenate([[0], ends[after - 1]]) if len(texts) else np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.  Short ones are encoded many at a time,
        with spaces between them, and their tokens dealt out by position."""
        short = [w for w in words if w and len(w) <= self.leaf]
        flat, lengths = [], []
        groups = [short[k : k + WORDS_AT_ONCE] for k in range(0, len(short), WORDS_AT_ONCE)]
        for group, e in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)) + 1)
            begins = np.fromiter((o[0] for o in e.offsets), np.int64, len(e.ids))
            flat.append(np.array(e.ids, np.int32))
            lengths.append(np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(group)))
        others = [w for w in words if not w or len(w) > self.leaf]
        for w in others:
            flat.append(self.encode_by_halves(w)[0].astype(np.int32) if w else np.zeros(0, np.int32))
            lengths.append([len(flat[-1])])
        if words:
            self.number.update(zip([*short, *others], range(len(self.number), len(self.number) + len(words))))
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(np.concatenate(lengths))])
            self.flat = np.concatenate([self.flat, *flat])

    def encode_by_halves(self, text: str) -> tuple:
        """(ids, starts, ends) of a text without a place to split."""
        n = 1 << max(0, (len(text) - 1) // self.leaf).bit_length()
        cuts = [len(text) * k // n for k in range(n + 1)]
        nodes = self._encode_spans(text, list(zip(cuts, cuts[1:])))
        while len(nodes) > 1:
            nodes = [self._join(text, *pair) for pair in zip(nodes[::2], nodes[1::2])]
        return nodes[0][2]

    def _encode_spans(self, text: str, spans: list[tuple[int, int]]) -> list[tuple]:
        """(begin, end, tokens) of each span; the tokenizer encodes them in parallel."""
        found = self.tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
        out = []
        for (a, b), e in zip(spans, found):
            offsets = np.array(e.offsets, np.int64).reshape(-1, 2) + a
            out.append((a, b, (np.array(e.ids, np.int64), offsets[:, 0], offsets[:, 1])))
        return out

    def _join(self, text: str, left: tuple, right: tuple) -> tuple:
        begin, middle, end = left[0], left[1], right[1]
        reach = self.window
        while True:
            a, b = max(begin, middle - reach), min(end, middle + reach)
            window = self._encode_spans(text, [(a, b)])[0][2]
            # A window that reaches a side's outer end needs no agreement there.
            before = (-1, -1) if a == begin else common_token(left[2], window, a, middle)
            after = (len(window[0]), len(right[2][0])) if b == end else common_token(window, right[2], middle, b)
            if before and after and before[1] < after[0]:
                parts = zip(left[2], window, right[2])
                return begin, end, tuple(np.concatenate([x[: before[0] + 1], w[before[1] + 1 : after[0]], y[after[1] :]])
                                         for x, w, y in parts)
            reach *= 2

    # Decoding

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The file names no decoder, so a decoded text is its tokens with one space between them."""
        first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
        tokens = self.tokens.take(ids.values.slice(first, last - first))
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens), " ")


def _memory(words: set[str]) -> int:
    return sum(map(sys.getsizeof, words)) + len(words) * _ENTRY_BYTES


@lru_cache(maxsize=4)
def _codec(tokenizer_file: str) -> WordCodec:
    return WordCodec(tokenizer_file)


def encoded(text: Column, tokenizer_file: str) -> Column:
    """For a text column, a struct of its ``ids`` (array<int>) and the ``text``
    that they decode to, special tokens included.  A null text has no ids.

    Both come from one call, as Spark would encode once more for every column that
    is derived from ids."""

    def few(codec: WordCodec, texts: pa.Array) -> pa.Array:
        ids, begins = codec.encode(texts.to_pylist())
        ids = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))
        return pa.StructArray.from_arrays([ids, codec.decode(ids).cast(pa.string())], ["ids", "text"])

    def found(codec: WordCodec, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([few(codec, texts.slice(k, TEXTS_AT_ONCE)) for k in range(0, len(texts) or 1, TEXTS_AT_ONCE)])

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task has one core; more threads would each keep memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The codec lives as long as the task: idle workers would keep one each.
        yield from found(WordCodec(tokenizer_file), batches)
        return_memory()

    return encode(text)


def decoded_text(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of ids, special tokens included."""

    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        return _codec(tokenizer_file).decode(batch)

    return decoded(ids)
