"""Helpers for Arrow batches of texts: bounded chunks, words and word hashes as arrays."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 8 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _release_memory() -> None:
    """Give the system back what earlier work no longer uses."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(run: BatchFunction) -> BatchFunction:
    """``run`` for the batches of a task, after which its Python worker, which lives on beside later stages, is small again."""

    @wraps(run)
    def to_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _release_memory()

    return to_the_end


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding at most ``limit`` bytes of text each; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row, and where each text starts (one more entry than texts); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return held, starts - starts[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _IS_SPACE[data]


def words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every word of the texts (runs of bytes other than ASCII white space), and where each text's words start."""
    solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    first[heads] = solid[heads]
    begins = np.flatnonzero(first)
    kept = data[solid]
    offsets = np.append((np.cumsum(solid) - 1)[begins], len(kept)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return found, np.searchsorted(begins, starts)


def hash_each(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and where each text's words start."""
    data, starts = utf8(texts)
    found, at = words(_LOWER[data] if lower else data, starts)
    coded = found.dictionary_encode()
    own = hash_each(coded.dictionary)
    return own[coded.indices.to_numpy()] if len(own) else own, at


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = z ^ (z >> np.uint64(27))
    z = z * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring words; shorter by width - 1 than the words."""
    n = len(hashes) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return out
