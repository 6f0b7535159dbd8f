"""Finding personal data and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. A word can reveal the same person without being personal data
itself: a nickname or an employer that shows up wherever one address does.
The corpus tells which: with N different texts in all, a term t discloses the
entity e by the share of e's information it carries,

    log(N * both / (with e * with t)) / log(N / with e),

which is 0 for unrelated words and 1 for a word that stands for the entity.
Terms above the removal threshold are cut out of the text, those above the
disclosure threshold are replaced by what they stand for, in every document:
a nickname gives a person away also where the address is missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.llm.tokens import in_small_batches, word_hashes
from reviewlab.session import ship_package
from reviewlab.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
CONTEXT_WORDS = 10
MIN_PASSAGES = 3
DISCLOSES = 0.5
REMOVED = 0.8
MARKS = 1 << 24
#: Up to this many revealing terms, some 50 MB, are sent to the tasks. More are joined to the texts that hold them.
MAX_SENT_TERMS = 500_000

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{4,}")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data by its form; kinds are numbered as in ``KINDS``.

    Matches of a kind are the leftmost ones and don't overlap; one that fails
    its check is dropped without looking for a shorter one.
    """
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            free = match.end()
            found.append((start, 0, free))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _entity(kind: int, value: str) -> str:
    return f"{KINDS[kind]}:{value.lower() if kind < 2 else _digits(value)}"


def _before(text: str, end: int) -> list[str]:
    """The last words before ``end``. The search reaches back until it holds all of them whole."""
    reach = 200
    while True:
        tokens = _TOKEN.findall(text, max(0, end - reach), end)
        if len(tokens) > CONTEXT_WORDS or reach >= end:
            return tokens[-CONTEXT_WORDS:]
        reach *= 4


def _around(text: str, start: int, end: int) -> list[str]:
    """The distinct lower-case words near a span, as they count for disclosure."""
    after = [m[0] for m in islice(_TOKEN.finditer(text, end), CONTEXT_WORDS)]
    return sorted({w.lower() for token in _before(text, start) + after if "@" not in token for w in _WORD.findall(token)})


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_MENTION = pa.struct([("entity", pa.string()), ("terms", pa.list_(pa.string()))])


def _mention_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        mentions = []
        for text in batch.column("text").to_pylist():
            own = base_spans(text or "")
            mentions.append([{"entity": _entity(k, text[s:e]), "terms": _around(text, s, e)} for s, k, e in own])
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(mentions, pa.list_(_MENTION))], ["key", "mentions"])


def _term_codes(terms: pd.Series) -> pd.Series:
    joined = [t.encode() for t in terms]
    data = np.frombuffer(b"".join(joined), np.uint8)
    return pd.Series(word_hashes(data, np.cumsum([0, *map(len, joined)]))[0].view(np.int64))


def _marks(codes: DataFrame) -> np.ndarray:
    """Marks of a fixed number that are set for all of the given 64-bit codes and for few others."""
    places = codes.select(F.pmod(F.col(codes.columns[0]), F.lit(MARKS)).cast("int").alias("place")).distinct().toArrow()["place"].to_numpy()
    marks = np.zeros(MARKS, bool)
    marks[places] = True
    return np.packbits(marks)


def _marked(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & (MARKS - 1)
    return (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def _word_batches(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, repeated: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Which texts hold the words marked in ``wanted``: (key, code, texts).

    With ``repeated``, the marks of keys that may occur again, all other texts
    are only counted, under a null key.
    """
    for batch in in_small_batches(batches):
        # Few different tokens make up a batch, so only these are searched for words.
        tokens = [set((text or "").split()) for text in batch.column("text").to_pylist()]
        words = [(token, w.lower()) for token in set().union(*tokens) for w in _WORD.findall(token)]
        if not words:
            continue
        codes = _term_codes(pd.Series([w for _, w in words])).to_numpy()
        likely: dict[str, list[int]] = {}
        for i in np.flatnonzero(_marked(wanted, codes)):
            likely.setdefault(words[i][0], []).append(int(codes[i]))
        names, held, sizes = set(likely), [], []
        for own in tokens:
            own_codes = {code for token in own & names for code in likely[token]}
            held += own_codes
            sizes.append(len(own_codes))
        keys = np.repeat(batch.column("key").to_numpy(zero_copy_only=False), sizes)
        found = pd.DataFrame({"key": keys, "code": np.array(held, np.int64)}).drop_duplicates()
        again = np.ones(len(found), bool) if repeated is None else _marked(repeated, found["key"].to_numpy())
        counts = found["code"][~again].value_counts()
        pairs = found[again]
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(pairs["key"].to_numpy(), pa.int64()), pa.nulls(len(counts), pa.int64())]),
                pa.array(np.concatenate([pairs["code"].to_numpy(), counts.index.to_numpy()]), pa.int64()),
                pa.array(np.concatenate([np.ones(len(pairs), np.int64), counts.to_numpy()]), pa.int64()),
            ],
            ["key", "code", "texts"],
        )


def disclosing_terms(texts: DataFrame, found: DataFrame, min_passages: int = MIN_PASSAGES, discloses: float = DISCLOSES) -> DataFrame:
    """The terms that reveal an entity: (entity, term, code, disclosure).

    All figures count different texts, told apart by ``key``, so copies
    neither prove nor hide anything. Only pairs seen in at least
    ``min_passages`` different surroundings count.
    """
    mentions = found.select("key", F.explode("mentions").alias("m")).select("key", "m.entity", "m.terms").distinct()
    different = F.count_distinct(F.xxhash64("terms")).alias("surroundings")
    with_entity = mentions.groupBy("entity").agg(F.count_distinct("key").alias("with_entity"), different)
    with_entity = with_entity.where(F.col("surroundings") >= min_passages).drop("surroundings")
    both = (
        mentions.join(with_entity, "entity")
        .select("key", "entity", "with_entity", "terms", F.explode("terms").alias("term"))
        .groupBy("entity", "with_entity", "term")
        .agg(F.count_distinct("key").alias("both"), different)
        .where(F.col("surroundings") >= min_passages)
    )
    both = written(both.withColumn("code", F.pandas_udf(_term_codes, "bigint")("term")), "personal-data-pairs")
    if both.isEmpty():
        return both.select("entity", "term", "code", F.lit(0.0).alias("disclosure"))
    copies = written(texts.groupBy("key").agg(F.count("*").alias("copies")), "personal-data-copies")
    n = copies.count()
    wanted, repeated = _marks(both.select("code")), _marks(copies.where("copies > 1").select("key"))
    counts = texts.mapInArrow(lambda batches: _word_batches(batches, wanted, repeated), "key bigint, code bigint, texts bigint")
    once = F.when(F.col("key").isNull(), F.sum("texts")).otherwise(1).alias("texts")
    with_term = counts.groupBy("key", "code").agg(once).groupBy("code").agg(F.sum("texts").alias("with_term"))
    information = F.log(F.lit(float(n)) / F.col("with_entity"))
    gain = F.log(F.lit(float(n)) * F.col("both") / (F.col("with_entity") * F.greatest("with_term", "both")))
    disclosure = F.when(information > 0, gain / information).otherwise(F.lit(0.0))
    return both.join(with_term, "code").select("entity", "term", "code", disclosure.alias("disclosure")).where(F.col("disclosure") >= discloses)


def _sanitised(text: str, spans: list[tuple[int, int, int]], terms: dict[str, tuple[float, str]]) -> tuple[list[tuple[int, int, int]], str]:
    """All spans, and the text with personal data and disclosing terms replaced."""
    if terms:
        taken = np.zeros(len(text) + 1, bool)
        for start, _, end in spans:
            taken[start:end] = True
        more = [(m.start(), 4, m.end()) for m in _WORD.finditer(text) if m[0].lower() in terms and not taken[m.start() : m.end()].any()]
        spans = sorted(spans + more)
    out, at = [], 0
    for start, kind, end in spans:
        if start < at:
            at = max(at, end)
            continue
        disclosure, reveals = terms[text[start:end].lower()] if kind == 4 else (0.0, "")
        label = f"{reveals} owner" if kind == 4 else KINDS[kind]
        out += [text[at:start], "" if disclosure >= REMOVED else f"[{label}]"]
        at = end
    return spans, "".join([*out, text[at:]])


def _clean_batches(batches: Iterator[pa.RecordBatch], sent: dict[str, tuple[float, str]] | None) -> Iterator[pa.RecordBatch]:
    """Clean each text of the terms in its column ``terms`` or, where given, of all in ``sent``."""
    for batch in in_small_batches(batches):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        if sent is None:
            terms = [{t["term"]: (t["disclosure"], t["reveals"]) for t in own or []} for own in batch.column("terms").to_pylist()]
        else:
            # Few different tokens make up a batch, so only these are looked up.
            tokens = [set(text.split()) for text in texts]
            revealing = {token for token in set().union(*tokens) if any(w.lower() in sent for w in _WORD.findall(token))}
            terms = [{} if own.isdisjoint(revealing) else sent for own in tokens]
        done = [_sanitised(text, base_spans(text), own) for text, own in zip(texts, terms, strict=True)]
        spans = [[{"start": s, "kind": k, "end": e} for s, k, e in own] for own, _ in done]
        clean = pa.array([new for _, new in done], pa.string())
        clean = pc.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), clean)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), clean], ["doc_id", "spans", "clean_text"])


def _with_own_terms(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """Add to each document the revealing terms that it may hold."""
    wanted = _marks(revealing.select("code"))
    # Rows without an id go by their text.
    key = F.coalesce("doc_id", F.xxhash64("text"))
    per_doc = (
        docs.select(key.alias("key"), "text")
        .mapInArrow(lambda batches: _word_batches(batches, wanted), "key bigint, code bigint, texts bigint")
        .select("key", "code")
        .distinct()
        .join(revealing, "code")
        .groupBy(F.col("key").alias("_of"))
        .agg(F.collect_list(F.struct("term", "disclosure", "reveals")).alias("terms"))
    )
    per_doc = written(per_doc, "personal-data-terms")
    return docs.join(per_doc, key == per_doc["_of"], "left").select("doc_id", "text", "terms")


def sanitise(docs: DataFrame, max_sent_terms: int = MAX_SENT_TERMS) -> DataFrame:
    """Per document: (doc_id, spans, clean_text).

    ``spans`` lists (start, kind, end) in code points by start, then kind;
    kinds are numbered as in ``KINDS``, terms last. ``clean_text`` has
    personal data replaced by its kind. Null texts have no spans and stay
    null. Terms are replaced in all documents, with or without their entity.
    Very long texts are searched as a whole, and repeated rows alike.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    types = "key bigint, mentions array<struct<entity string, terms array<string>>>"
    found = written(texts.mapInArrow(_mention_batches, types).where("size(mentions) > 0"), "personal-data-mentions")
    kind = F.substring_index("entity", ":", 1)
    revealing = disclosing_terms(texts, found).groupBy("code", "term").agg(
        F.max("disclosure").alias("disclosure"), F.max_by(kind, F.struct("disclosure", "entity")).alias("reveals")
    )
    revealing = written(revealing, "personal-data-revealing")
    sent = None
    if revealing.count() <= max_sent_terms:
        sent = {r["term"]: (r["disclosure"], r["reveals"]) for r in revealing.select("term", "disclosure", "reveals").toLocalIterator()}
    else:
        docs = _with_own_terms(docs, revealing)
    types = "doc_id bigint, spans array<struct<start int, kind int, end int>>, clean_text string"
    return docs.mapInArrow(lambda batches: _clean_batches(batches, sent), types)


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the spans found by form, and all spans."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    by_form = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [number(kind) for kind in range(len(KINDS))]
    return sanitise(read_table(spark, base, "documents", ["doc_id", "text"])).select(
        "doc_id", *counts[:4], F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4]
    )
