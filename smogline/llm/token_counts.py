"""Exact token counts of texts of any length under a sentencepiece model.

Texts are counted by units that no vocabulary piece crosses (a word with the
spaces before it, a line break), each distinct unit once per worker.  A huge
text, or a huge unit, is encoded in overlapping chunks with byte offsets.  Two
neighbouring chunks are spliced at a token that both produced in their overlap;
if they share none, the overlap is widened until they do.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from smogline.llm.common import common_token

# Texts longer than this many characters are encoded in chunks.
HUGE_CHARS = 65_536
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Distinct units that a worker remembers; beyond it, it forgets and goes on.
REMEMBERED_UNITS = 400_000

_UNIT = re.compile(r"\n| *[^ \n]+| +")
_SPACE = "▁"


class PieceCounter:
    def __init__(self, model_file: str, huge_chars: int = HUGE_CHARS, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.huge, self.chunk, self.overlap = huge_chars, chunk_chars, overlap_chars
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.n_bytes = np.array([1 if self.model.is_byte(i) else len(p.replace(_SPACE, " ").encode())
                                 for i, p in enumerate(pieces)], dtype=np.int64)
        # Units are exact only if no piece goes on past a space or a line break.
        self.has_units = not any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in pieces)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        texts = [t and t.replace(_SPACE, " ") for t in texts]  # the model takes one for the other
        units = [self._units(t) for t in texts]
        new = {u for found in units for u in found}.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_UNITS:
            self.known.clear()
            new = {u for found in units for u in found}
        self._learn(sorted(new))
        known = self.known
        return [sum(map(known.__getitem__, found)) if found else self.count_in_chunks(t or "")
                for t, found in zip(texts, units)]

    def _units(self, text: str | None) -> list[str]:
        if not text or len(text) > self.huge or not self.has_units:
            return []
        return _UNIT.findall(" " + text)  # the model puts one space before every text

    def _learn(self, units: list[str]) -> None:
        # The model's own leading space stands for a unit's first one.  A unit
        # after a line break has none: encode it behind a break and take both off.
        asked = [u[1:] if u[0] == " " else "\n" + u for u in units]
        for unit, text, ids in zip(units, asked, self.model.encode(asked, num_threads=1)):
            if unit == " ":
                self.known[unit] = 1
            elif len(text) > self.huge:
                self.known[unit] = self.count_in_chunks(text) - (0 if unit[0] == " " else 2)
            else:
                self.known[unit] = len(ids) - (0 if unit[0] == " " else 2)

    def _encode(self, text: str, start: int) -> tuple:
        """Ids with the byte span of each; ``start``: the text's own byte offset."""
        ids = np.array(self.model.encode(text, num_threads=1), dtype=np.int64)
        ends = np.cumsum(self.n_bytes[ids]) - 1 + start  # less the space put before
        return ids, ends - self.n_bytes[ids], ends

    def count_in_chunks(self, text: str) -> int:
        chunks: list[dict] = []
        for end in range(self.chunk, len(text) + self.chunk, self.chunk):
            self._add(chunks, text, max(0, end - self.chunk - self.overlap), min(end, len(text)))
        return sum(c["last"] - c["first"] for c in chunks)

    def _add(self, chunks: list[dict], text: str, begin: int, end: int) -> None:
        """Encode text[begin:end] and splice it to the chunks before it.  Where
        the overlap shares no token, begin earlier; an earlier chunk that is
        covered as a whole is replaced."""
        step = self.overlap
        while True:
            before = chunks[-1] if chunks else {"begin": 0, "byte": 0}
            byte = before["byte"] + len(text[before["begin"] : begin].encode())
            tokens = self._encode(text[begin:end], byte)
            first = 0
            if chunks:
                ids, starts, ends = before["tokens"]
                low = max(byte, int(starts[before["first"]])) if before["first"] < len(ids) else byte
                shared = common_token(before["tokens"], tokens, low, int(ends[-1]))
                if shared is None:
                    begin, step = begin - step, step * 2
                    if begin <= before["begin"]:
                        begin = before["begin"]
                        chunks.pop()
                    continue
                before["last"], first = shared[0] + 1, shared[1] + 1
            chunks.append({"begin": begin, "byte": byte, "tokens": tokens, "first": first, "last": len(tokens[0])})
            return


@lru_cache(maxsize=4)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def n_tokens(text: Column, model_file: str) -> Column:
    """Tokens of a text column, as a long; a null text has none.  Special
    strings are ordinary text; nothing is added, truncated or padded."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(model_file).count(texts.to_pylist()), type=pa.int64())

    return counted(text)
