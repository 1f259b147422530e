"""Helpers that the corpus operations share: column names, join sizes, Arrow text buffers."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
CHUNK_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
"""Returns freed memory to the system; only some C libraries have it."""


def limit_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Let Arrow batches to Python hold ``size`` bytes at most, so that long texts do not fill a task's memory.

    This sets ``spark.sql.execution.arrow.maxBytesPerBatch`` on the session, unless it is lower.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(spark.conf.get(name).removesuffix("b")) <= size:
        spark.conf.set(name, size)


def release_memory() -> None:
    """Give back memory that Arrow and the C library hold for reuse; a Python worker outlives its jobs and would keep it."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_row(df: DataFrame, *replaced: str) -> Column:
    """A struct of all columns of ``df`` but those named in ``replaced``, in any letter case."""
    names = {c.lower() for c in replaced}
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns if c.lower() not in names])


def broadcast_if_small(stored: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows fit ``limit`` bytes.

    Beyond the limit the table comes back as it is, and the join shuffles.
    ``stored`` should be checkpointed, so that counting does not compute it anew.
    """
    return F.broadcast(stored) if stored.count() * row_bytes <= limit else stored


def held_out(id_column: str, folds: int) -> Column:
    """Whether a row is kept from training: the checksum of its id leaves 1 when divided by ``folds``; a null id is not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 1, F.lit(False))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column in one array, and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column at text borders into runs of about ``size`` bytes: first row, end row, bytes, offsets.

    A text longer than ``size`` comes whole, in a run of its own.
    """
    data, offsets = text_buffer(texts)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
