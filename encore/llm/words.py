"""Words of a text: runs of anything but ASCII white space, found and hashed in Arrow batches.

``bytes.lower`` changes A-Z only, and the blanks are the six of ASCII (space and
U+0009 to U+000D), so no regular expression is needed.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_package_on_workers

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits (the finaliser of the splitmix64 generator)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 16


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, inverse))


def _slices(text: bytes) -> Iterator[bytes]:
    """The text in slices that end at a space, of about 64 KB unless one word is longer."""
    start = 0
    while len(text) - start > _SLICE:
        cut = text.rfind(b" ", start + 1, start + _SLICE)
        cut = cut if cut > 0 else text.find(b" ", start + _SLICE)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def word_hashes(text: bytes, lower: bool = True) -> np.ndarray:
    """64-bit hashes of the words of one UTF-8 text in text order, A-Z lower-cased unless ``lower`` is off.

    A word's hash is a polynomial in its bytes, taken for all words of a slice
    at once as differences of one running sum.
    """
    parts = []
    for part in _slices(text):
        data = np.frombuffer(b" " + (part.lower() if lower else part) + b" ", np.uint8)
        size = max(len(data), _SLICE + 2)
        power, inverse = _powers(1 << (size - 1).bit_length())
        sums = np.cumsum(_BYTE[data] * power[: len(data)])
        blanks = np.flatnonzero(_BLANK[data])
        word = np.diff(blanks) > 1
        before, last = blanks[:-1][word], blanks[1:][word] - 1
        parts.append(mixed((sums[last] - sums[before]) * inverse[before]))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; for short arrays faster than ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit key for each run of ``n`` consecutive words, in text order."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    keys = hashes[:count].copy()
    for k in range(1, n):
        keys = mixed(keys) + hashes[k : k + count]
    return mixed(keys)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: what is worked out for all texts of a batch has to fit in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_memory() -> None:
    """Give unused memory back at the end of a task: Spark keeps its Python workers, and each would hold its peak."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU C library only
    if trim:
        trim(0)


def map_texts(
    docs: DataFrame,
    keep: list[str],
    schema: str,
    rows: Callable[[Iterable[bytes]], dict[str, list | np.ndarray]],
    text: str = "text",
) -> DataFrame:
    """``keep`` columns of ``docs`` plus the columns that ``rows`` derives from the texts.

    ``rows`` receives the UTF-8 bytes of a batch (a null text as ``b""``) and
    returns one value per text and column of ``schema``.  A text that is kept is
    sent once.
    """
    ensure_package_on_workers(docs.sparkSession)
    kept = docs.select(*keep) if text in keep else docs.select(*keep, F.col(text).alias("_text"))
    at = keep.index(text) if text in keep else len(keep)
    out = docs.select(*keep).schema
    added = docs.sparkSession.createDataFrame([], schema).schema
    for field in added:
        out = out.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = rows(batch.column(at).cast(pa.binary()).fill_null(b"").to_pylist())
            columns = [batch.column(c) for c in keep] + [pa.array(made[f.name]) for f in added]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *added.names])
        free_memory()

    return kept.mapInArrow(run, out)
