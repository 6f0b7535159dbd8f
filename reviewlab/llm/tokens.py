"""Fast word hashing over a whole column batch.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; ASCII letters compare without case. The
hashes are computed with array operations over the concatenated UTF-8 bytes
of many documents, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4_000_000

_rng = np.random.Generator(np.random.PCG64(20_240_607))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _rng.integers(1, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**64, 65_536, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of documents of about ``chunk_bytes``.

    Yields (first row, end row, bytes, offsets of the documents in these
    bytes). A longer document forms a run of its own. Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def in_small_batches(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``chunk_bytes`` of ``text``, so that work on a batch fits in memory."""
    for batch in batches:
        for row, end, _, _ in text_chunks(batch.column("text"), chunk_bytes):
            yield batch.slice(row, end - row)


def run_hashes(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash for each run of values; runs lie end to end and start at ``begins``."""
    lengths = np.diff(np.append(begins, len(values)))
    place = np.arange(len(values)) - np.repeat(begins, lengths)
    return mix(np.add.reduceat(values * _PLACE[place & 0xFFFF], begins) + lengths.astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in text order, and the number of words of each document."""
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_at = offsets[:-1][offsets[:-1] < len(data)]
    first[starts_at] = inside[starts_at]
    starts = np.flatnonzero(first)
    per_doc = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), per_doc
    at = np.flatnonzero(inside)
    return run_hashes(_BYTE[data[at]], np.searchsorted(at, starts)), per_doc


def shingle_sets(words: np.ndarray, per_doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each document as sorted hashes, and their number per document.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    n_docs = len(per_doc)
    ends = np.cumsum(per_doc)
    begins = ends - per_doc
    shingles = np.maximum(per_doc - size + 1, np.minimum(per_doc, 1))
    doc = np.repeat(np.arange(n_docs), shingles)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + begins[doc]
    padded = np.append(words, np.zeros(size, np.uint64))
    code = np.zeros(len(doc), np.uint64)
    for k in range(size):
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < ends[doc], padded[at + k], np.uint64(k)))
    order = np.lexsort((code, doc))
    code, doc = code[order], doc[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
    return code[new], np.bincount(doc[new], minlength=n_docs)
