"""Language identification with several centroids per language.

A text is a vector of hashed character trigrams, weighted by TF-IDF and
scaled to length one. Each language has a few centroids, found by clustering
its training vectors by cosine, so a language may cover text of different
kinds. The nearest centroid decides; a text that is far from all of them is
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.tokens import text_chunks
from reviewlab.session import ship_package
from reviewlab.sources.tables import read_table

FEATURES = 1 << 14
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 400
MIN_COSINE = 0.2
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_LOWER[33:65] = 32


@dataclass
class LanguageModel:
    """Inverse document frequencies, centroids (one row each) and the language of every centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def _counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The trigram counts of each document. Digits, punctuation and white space are all one character."""
    letters = _LOWER[data]
    codes = np.zeros(len(letters), np.uint32)
    codes[:-2] = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    codes = (codes * np.uint32(2_654_435_769)) >> np.uint32(18)
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.bincount(codes[begin : max(begin, end - 2)], minlength=FEATURES)


def _vectors(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of damped term frequencies times idf; zero for texts under three bytes."""
    rows = np.stack([np.sqrt(c) for c in _counts(data, offsets)]).astype(np.float32) * idf
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _frequency_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            for counts in _counts(data, offsets):
                seen += counts > 0
                n += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(seen, n))], ["feature", "docs"])


def _vector_batches(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text"), 500_000):
            packed = [v.tobytes() for v in _vectors(data, offsets, idf).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, end - row), pa.array(packed, pa.binary())], ["lang", "vector"])


def spherical_centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Cluster unit vectors by cosine, starting from vectors far from each other."""
    picked = [0]
    while len(picked) < min(k, len(vectors)):
        picked.append(int((vectors @ vectors[picked].T).max(axis=1).argmin()))
    centers = vectors[picked]
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == j].sum(axis=0) if (nearest == j).any() else centers[j] for j in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def fit_language_model(
    docs: DataFrame, centroids: int = CENTROIDS, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel | None:
    """Learn from the columns text and lang; None where no row has both.

    Document frequencies cover every row. Centroids are fitted on
    about ``sample_per_language`` different whole texts of each language,
    drawn by a hash of the text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    seen = (
        docs.select("text").mapInArrow(_frequency_batches, "feature bigint, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs"))
    )
    found = np.zeros(FEATURES + 1)
    for feature, n in seen.collect():
        found[feature] = n
    if not found[-1]:
        return None
    idf = np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + np.float32(1)
    # Copies count once, so that a language full of them is drawn from like any other.
    sizes = {r["lang"]: r["count"] for r in docs.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    sample = docs.where(drawn < share[F.col("lang")]).select("text", "lang").distinct()
    vectors: dict[str, list[np.ndarray]] = {}
    for lang, vector in sample.mapInArrow(lambda batches: _vector_batches(batches, idf), "lang string, vector binary").collect():
        vectors.setdefault(lang, []).append(np.frombuffer(vector, np.float16))
    languages, centers = [], []
    for lang in sorted(vectors):
        own = spherical_centroids(np.stack(vectors[lang]).astype(np.float32), centroids)
        centers.append(own)
        languages += [lang] * len(own)
    return LanguageModel(idf, np.concatenate(centers), languages) if centers else None


def _predict_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, object)
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text"), 500_000):
            cosine = _vectors(data, offsets, model.idf) @ model.centroids.T
            best = cosine.argmax(axis=1)
            score = np.clip(cosine[np.arange(len(best)), best].astype(float), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(row, end - row) for c in batch.columns[1:]), pa.array(names[best], pa.string()), pa.array(score)],
                [*batch.schema.names[1:], "nearest", "score"],
            )


def identify_language(docs: DataFrame, model: LanguageModel | None, keep: list[str], min_cosine: float = MIN_COSINE) -> DataFrame:
    """The columns ``keep`` of each document with lang_pred, score and rejected.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    everything under a missing model. ``rejected`` marks these and texts
    whose nearest centroid is further away than ``min_cosine`` allows.
    """
    ship_package(docs.sparkSession)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    rows = docs.select(F.col("text").cast("string").alias("text"), lettered.alias("_lettered"), *keep)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    found = rows.mapInArrow(lambda batches: _predict_batches(batches, model), f"{types}, nearest string, score double")
    score = F.when(F.col("_lettered"), F.col("score")).otherwise(F.lit(0.0))
    return found.select(
        *keep, F.when(F.col("_lettered"), F.col("nearest")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"), score.alias("score"),
        (score < min_cosine).alias("rejected"),
    )


def document_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = docs.withColumn("held_out", held_out)
    model = fit_language_model(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model, ["doc_id", "held_out"])
