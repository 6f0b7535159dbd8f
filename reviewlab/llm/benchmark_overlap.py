"""Finding benchmark passages in documents, also slightly edited ones.

Texts are compared as lower-case letters and digits with single spaces
between words. A benchmark item is cut into overlapping segments, so that a
document is found by a substantial part of an item: any passage of 124
characters, or about five sixths of an item shorter than 150. A document contains
a segment if some region is within the edit budget: at most one edit for
every 20 characters.

The q-gram lemma makes the search exact. A segment of m characters with at
most k edits shares at least ``m + 1 - q - k * q`` of its q-grams with the
region, and all of them lie on neighbouring diagonals (position in the
document minus position in the segment). So shared q-grams are counted per
segment in overlapping bands of diagonals, only bands that reach the bound
are kept, and these are verified by an edit-distance alignment within the band.

Items too short for that have to occur unchanged: those of 12 to 23 characters
anywhere, shorter ones as the whole of a document, since a few letters prove
nothing within a longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.llm.tokens import mix
from reviewlab.session import ship_package
from reviewlab.sources.tables import read_table

GRAM = 12
SEGMENT_CHARS = 100
#: Segments of short items are two thirds of the item, but not so short that common phrases match.
LEAST_SEGMENT_CHARS = 50
EDITS_PER_CHARS = 20
BLOCK_CHARS = 1_000_000
CHUNK_CHARS = 2_000_000

#: Powers 1, 2 and 4 of one odd number, modulo 2**64.
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in (1, 2, 4)]
_plain = [chr(i) for i in range(0x590)]
_FOLD = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in _plain], np.uint32)
_WORDY = np.array([c.isalnum() for c in _plain])


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The compared characters of a text and the position of each in it. NUL stays, as a separator."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = codes < len(_FOLD)
    table = np.where(low, codes, 0)
    wordy = np.where(low, _WORDY[table], True)
    out = np.where(low, _FOLD[table], codes)
    out = np.where(wordy | (codes == 0), out, 32).astype(np.uint32)
    keep = out != 32
    keep[1:] |= keep[:-1]
    at = np.flatnonzero(keep)
    return out[at], at


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash for each run of ``GRAM`` characters, built by doubling."""
    one = mix(codes.astype(np.uint64) + np.uint64(1))
    two = one[:-1] * _FACTORS[0] + one[1:]
    four = two[:-2] * _FACTORS[1] + two[2:]
    return (four[:-8] * _FACTORS[2] + four[4:-4]) * _FACTORS[2] + four[8:]


class Segments:
    """The q-grams of a block of benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item, self.codes, grams, owner, place = [], [], [], [], []
        self.whole: dict[bytes, list[int]] = {}
        for item_id, text in items:
            codes = folded(text or "")[0]
            codes = codes[: len(codes) - (len(codes) > 0 and codes[-1] == 32)]
            if 0 < len(codes) < GRAM:
                self.whole.setdefault(codes.tobytes(), []).append(item_id)
            length = min(SEGMENT_CHARS, max(LEAST_SEGMENT_CHARS, len(codes) * 2 // 3))
            last = max(0, len(codes) - length)
            for begin in sorted({*range(0, last, length // 4), last}):
                part = codes[begin : begin + length]
                if len(part) < GRAM:
                    continue
                own = _grams(part)
                grams.append(own)
                owner.append(np.full(len(own), len(self.codes)))
                place.append(np.arange(len(own)))
                self.item.append(item_id)
                self.codes.append(part)
        if not self.codes:
            return
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], np.concatenate(owner)[order], np.concatenate(place)[order]
        size = np.array([len(c) for c in self.codes])
        self.edits = np.minimum(size // EDITS_PER_CHARS, (size - GRAM) // GRAM)
        self.least = size + 1 - GRAM - self.edits * GRAM
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams >> np.uint64(42)] = True

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(segment, first diagonal) of every band that reaches the bound."""
        grams = _grams(codes)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        times = high - low
        at = np.repeat(at, times)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        segment = self.owner[entry]
        width = self.edits[segment] + 1
        diagonal = at - self.place[entry] + SEGMENT_CHARS
        band = diagonal // width
        # Bands overlap by half, so any run of ``width`` diagonals lies within one of them.
        keys = np.concatenate([segment, segment]) << 40 | np.concatenate([band, band - 1])
        keys, counts = np.unique(keys, return_counts=True)
        segment, band = keys >> 40, keys & ((1 << 40) - 1)
        reached = counts >= self.least[segment]
        segment, band = segment[reached], band[reached]
        return segment, band * (self.edits[segment] + 1) - SEGMENT_CHARS


def banded_alignment(pattern: np.ndarray, text: np.ndarray, begin: int, width: int, limit: int) -> tuple[int, int, int] | None:
    """The cheapest place of ``pattern`` in ``text``: (edits, start, end), or None beyond ``limit``.

    Only alignments that start and stay on the diagonals ``begin`` to ``begin + width`` count.
    """
    for at in range(max(0, begin), begin + width + 1):
        if np.array_equal(text[at : at + len(pattern)], pattern):
            return 0, at, at + len(pattern)
    far = limit + 1
    padded = np.concatenate([text[max(0, begin) : begin + width + len(pattern)], np.zeros(1, np.uint32)])
    shift = np.arange(width + 1)
    cost = np.where((begin + shift >= 0) & (begin + shift <= len(text)), 0, far)
    start = begin + shift
    for i, letter in enumerate(pattern):
        position = begin + shift + i
        inside = (position >= 0) & (position < len(text))
        same = inside & (padded[np.clip(position - max(0, begin), 0, len(padded) - 1)] == letter)
        new = np.where(inside, cost + ~same, far)
        new_start = start.copy()
        dropped = np.append(cost[1:] + 1, far)
        better = dropped < new
        new[better], new_start[better] = dropped[better], np.append(start[1:], 0)[better]
        run = np.minimum.accumulate(new - shift)
        source = np.maximum.accumulate(np.where(new - shift == run, shift, 0))
        # Inserted characters must not run past the end of the text.
        cost, start = np.where(position < len(text), np.minimum(run + shift, far), far), new_start[source]
        if cost.min() > limit:
            return None
    best = int(cost.argmin())
    return int(cost[best]), int(start[best]), int(begin + best + len(pattern))


def _match_batches(batches: Iterator[pa.RecordBatch], segments: Segments) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
        row = 0
        while row < len(texts):
            first, size = row, 0
            while row < len(texts) and (row == first or size < CHUNK_CHARS):
                size += len(texts[row] or "")
                row += 1
            yield _matches(ids[first:row], [t or "" for t in texts[first:row]], segments)


def _matches(ids: list[int], texts: list[str], segments: Segments) -> pa.RecordBatch:
    hits: dict[tuple[int, int], tuple[int, int, int]] = {}
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes, at = folded("\0".join(texts))
    doc_starts = np.searchsorted(at, begins)
    if len(codes) >= GRAM and segments.codes:
        for segment, diagonal in zip(*segments.regions(codes), strict=True):
            pattern, edits = segments.codes[segment], int(segments.edits[segment])
            middle = min(max(diagonal + edits + len(pattern) // 2, 0), len(codes) - 1)
            doc = int(np.searchsorted(doc_starts, middle, "right")) - 1
            text = codes[doc_starts[doc] : doc_starts[doc + 1]]
            hit = banded_alignment(pattern, text, int(diagonal - doc_starts[doc]), 2 * edits + 1, edits)
            if hit is None:
                continue
            cost, start, end = hit
            offset = at[doc_starts[doc] : doc_starts[doc + 1]]
            place = int(offset[start] - begins[doc]), int(offset[end - 1] - begins[doc]) + 1
            best = hits.get((doc, segment))
            hits[doc, segment] = (min(cost, best[0]), min(place[0], best[1]), max(place[1], best[2])) if best else (cost, *place)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for doc in np.flatnonzero(np.diff(doc_starts) < GRAM + 3) if segments.whole else ():
        inside = np.arange(doc_starts[doc], doc_starts[doc + 1])
        inside = inside[(codes[inside] != 32) & (codes[inside] != 0)]
        if len(inside):
            first, last = inside[0], inside[-1]
            for item in segments.whole.get(codes[first : last + 1].tobytes(), ()):
                found[doc, item] = 0, int(at[first] - begins[doc]), int(at[last] - begins[doc]) + 1
    for (doc, segment), (cost, start, end) in hits.items():
        key = doc, segments.item[segment]
        best = found.get(key, (cost, start, end))
        found[key] = max(cost, best[0]), min(start, best[1]), max(end, best[2])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([ids[doc] for doc, _ in found], pa.int64()),
            pa.array([item for _, item in found], pa.int64()),
            *(pa.array([v[k] for v in found.values()], pa.int64()) for k in range(3)),
        ],
        ["doc_id", "item_id", "edits", "start", "end"],
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: (doc_id, item_id, edits, start, end).

    ``start`` and ``end`` are the outermost characters of the matching
    regions in the document, ``edits`` the most edits that any of the matching
    segments needs. Null and empty texts match nothing. Repeated documents are
    each reported, and very long ones are searched as a whole. The benchmark
    is sent to the tasks in blocks of about a million characters, with one
    pass over the documents for each.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_CHARS))
    schema = "doc_id bigint, item_id bigint, edits bigint, start bigint, end bigint"
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        segments = Segments([tuple(r) for r in own.collect()])
        if segments.codes or segments.whole:
            some = docs.mapInArrow(lambda batches, s=segments: _match_batches(batches, s), schema)
            found = some if found is None else found.union(some)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def benchmark_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return benchmark_matches(
        read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "benchmark", ["item_id", "text"])
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that contain a benchmark item; columns and texts are unchanged.

    Texts are told apart by a hash, so rows without a ``doc_id`` or with a
    repeated one are judged like all others.
    """
    text = F.xxhash64("text")
    leaks = benchmark_matches(docs.select(text.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaking_text")).distinct()
    leaks = written(leaks, "benchmark-leaks")
    return docs.join(leaks, text == leaks["leaking_text"], "left_anti")
