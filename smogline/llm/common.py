"""What the corpus operators share: table access, stored intermediate
results, and agreement between two token streams of the same text."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.session import prepare_session, shared_workspace

# Rows handed to a Python worker at once.  Texts may hold megabytes each, so
# batches stay far below the 2 GB that one Arrow column can hold.
ROWS_PER_BATCH = 500


def text_session(spark: SparkSession) -> SparkSession:
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it
    back, so that a lost executor never repeats the work before it."""
    path = shared_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(df: DataFrame, **columns: str) -> DataFrame:
    """The named columns under new names; whatever else the table holds, even
    columns called like an operator's own, is left out."""
    return df.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def return_memory() -> None:
    """Python workers outlive their tasks.  What a task has freed goes back to the
    system here, where the C library can do so, instead of staying with the worker."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same work over a task's batches, with its memory returned in the end."""

    def task(batches: Iterator) -> Iterator:
        yield from work(batches)
        return_memory()

    return task


def in_pieces(texts: list[str], chars: int = 1 << 19) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in portions of about ``chars`` characters, longer ones cut into
    several pieces; each portion with the index of the text that a piece is from."""
    owners: list[int] = []
    pieces: list[str] = []
    room = chars
    for k, text in enumerate(texts):
        for begin in range(0, max(1, len(text)), chars):
            piece = text[begin : begin + chars]
            owners.append(k)
            pieces.append(piece)
            room -= len(piece)
            if room <= 0:
                yield owners, pieces
                owners, pieces, room = [], [], chars
    if owners:
        yield owners, pieces


def common_token(left: tuple, right: tuple, low: int, high: int) -> tuple[int, int] | None:
    """A token that two encodings of overlapping text share, with the same id,
    start and end, within positions ``low`` to ``high``: its index in each.

    Each side is (ids, starts, ends).  Byte-pair encodings are decided between
    neighbouring tokens: a sequence is the encoding of its text if every two
    neighbours are.  So the left encoding up to a shared token, followed by the
    right one after it, is the encoding of the joined text.  Of several shared
    tokens the one nearest the middle is taken, away from both cuts.
    """
    (ids_a, from_a, to_a), (ids_b, from_b, to_b) = left, right
    a = np.flatnonzero((from_a >= low) & (to_a <= high) & (to_a > from_a))
    b = np.flatnonzero((from_b >= low) & (to_b <= high) & (to_b > from_b))
    # Tokens that are parts of one character have equal spans; they can't be told apart.
    a = a[_single(from_a, a)]
    b = b[_single(from_b, b)]
    starts, ia, ib = np.intersect1d(from_a[a], from_b[b], assume_unique=True, return_indices=True)
    a, b = a[ia], b[ib]
    same = (ids_a[a] == ids_b[b]) & (to_a[a] == to_b[b])
    if not same.any():
        return None
    a, b, starts = a[same], b[same], starts[same]
    best = int(np.argmin(np.abs(starts - (low + high) // 2)))
    return int(a[best]), int(b[best])


def _single(starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    before = starts[np.maximum(at - 1, 0)] != starts[at]
    after = starts[np.minimum(at + 1, len(starts) - 1)] != starts[at]
    return (before | (at == 0)) & (after | (at == len(starts) - 1))
