"""Katz backoff language model: learned from a corpus and used to score it.

A text is the product of its tokens' probabilities, each given the tokens
before, up to ``order`` in a row. A run of tokens seen in training has its
discounted share of the occurrences of its history. For other runs the mass
set free by the discounts is dealt out by the model of the next shorter
history, with a weight for each history that makes its probabilities sum to
exactly one; that model backs off in the same way, down to single words.
Counts up to 5 are discounted by Good and Turing's estimate, for each length
on its own; larger ones give up a hundredth of an occurrence, so that
everything can be followed by something new.

Documents are dealt into batches of a few megabytes. A batch sends each
distinct run once, with its count, to the partition of the count table that
its hash belongs to, and gets the corpus count back. So a word or run that
fills a third of the corpus costs one entry per batch. The corpus counts are
stored by batch. Discount sums per history, backoff requests and documents are
then stored as the partitions of one table, from which the backoff weights
follow by aggregation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.llm.tokens import mix, text_chunks, word_hashes
from reviewlab.session import output_dir, ship_package
from reviewlab.sources.tables import read_table

BATCH_BYTES = 8_000_000
ORDER = 2
DISCOUNTED = 5
TAIL_DISCOUNT = 0.01
BASE_ADDED = 0.1
#: The lowest bits of a key tell the length of its run, less one.
_LENGTH = np.uint64(7)
MAX_ORDER = 8
#: The token that closes every text, and the history of its first word.
END, BEGIN = np.uint64(8), np.uint64(16)

_STATS = DISCOUNTED + 3
_REQUEST = "batch bigint, shard bigint, keys binary, counts binary"
_REPLY = "batch bigint, shard bigint, counts binary, stats array<bigint>"
_RESULT = "kind string, key bigint, row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, a double, b double"


def _planes(numbers: np.ndarray) -> bytes:
    """Small numbers byte by byte, lowest bytes first, which compresses well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens with their closing ones, and the number per document."""
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in texts.chunks:
        for _, _, data, offsets in text_chunks(chunk):
            own, per_doc = word_hashes(data, offsets)
            words.append(np.insert(own & ~_LENGTH, np.cumsum(per_doc), END))
            sizes.append(per_doc + 1)
    return np.concatenate(words), np.concatenate(sizes)


def _after_first(values: np.ndarray, size: np.ndarray, first: int | np.uint64) -> np.ndarray:
    """The value of the token before; ``first`` for the first token of each document."""
    before = np.roll(values, 1)
    before[np.cumsum(size) - size] = first
    return before


def _runs(token: np.ndarray, size: np.ndarray, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys of the runs of 1 to ``order`` tokens that end at each token, and of the histories of all but the first."""
    keys, histories = [token], []
    for length in range(1, order):
        histories.append(_after_first(keys[-1], size, BEGIN | np.uint64(length - 1)))
        keys.append(mix(histories[-1] * np.uint64(0x9E3779B97F4A7C15) + token) & ~_LENGTH | np.uint64(length))
    return keys, histories


def _request(table: pa.Table, shards: int, order: int) -> pa.Table:
    """What a batch asks the count table: its distinct keys and their training counts, by partition.

    Keys are sorted and sent as steps from one to the next, whose upper bytes are mostly zero.
    """
    token, size = _tokens(table["text"])
    learn = np.tile(np.repeat(table["learn"].to_numpy(), size), order)
    keys, which = np.unique(np.concatenate(_runs(token, size, order)[0]), return_inverse=True)
    counts = np.bincount(which[learn], minlength=len(keys))
    step = (1 << 64) // shards + 1
    cuts = np.searchsorted(keys, np.array([s * step for s in range(shards)], np.uint64)).tolist() + [len(keys)]
    own = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
    return pa.table(
        {
            "batch": pa.array([table["batch"][0].as_py()] * len(own), pa.int64()),
            "shard": pa.array(own, pa.int64()),
            "keys": pa.array([_planes(np.diff(keys[cuts[s] : cuts[s + 1]], prepend=np.uint64(0))) for s in own], pa.binary()),
            "counts": pa.array([_planes(counts[cuts[s] : cuts[s + 1]]) for s in own], pa.binary()),
        }
    )


def _reply(table: pa.Table, order: int) -> pa.Table:
    """Corpus counts for every batch that asked, doubled, plus one in the batch that speaks for the key.

    ``stats`` holds, for each length of run, the number of keys seen once,
    twice and so on, all keys seen and their occurrences; only the first row
    carries it.
    """
    parts = [np.cumsum(_numbers(k).view(np.uint64)) for k in table["keys"].to_pylist()]
    counts = np.concatenate([_numbers(c) for c in table["counts"].to_pylist()])
    keys, which = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(which, weights=counts, minlength=len(keys)).astype(np.int64)
    speaks = np.zeros(len(counts), np.int64)
    seen = np.flatnonzero(counts)
    speaks[seen[np.unique(which[seen], return_index=True)[1]]] = 1
    answer = np.split(totals[which] * 2 + speaks, np.cumsum([len(p) for p in parts])[:-1])
    stats = []
    for length in range(order):
        own = totals[(keys & _LENGTH) == length]
        few = np.bincount(own[own <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:]
        stats += [*few.tolist(), int((own > 0).sum()), int(own.sum())]
    return pa.table(
        {
            "batch": table["batch"],
            "shard": table["shard"],
            "counts": pa.array([_planes(a) for a in answer], pa.binary()),
            "stats": pa.array([stats] + [[0] * len(stats)] * (len(parts) - 1), pa.list_(pa.int64())),
        }
    )


def discounts(seen: np.ndarray) -> np.ndarray:
    """The share that counts 0 to ``DISCOUNTED`` keep, from how many keys occur once, twice and so on.

    Where the estimate is undefined or outside 0 to 1, a count gives up half an occurrence.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0]
        kept = ((r + 1) * seen[1 : DISCOUNTED + 1] / seen[:DISCOUNTED] / r - tail) / (1 - tail)
    return np.append(0.0, np.where((kept > 0) & (kept < 1), kept, (r - 0.5) / r))


def _discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, counts * kept[np.minimum(counts, DISCOUNTED)], counts - TAIL_DISCOUNT)


def _evaluate(docs: pa.Table, replies: pa.Table, order: int) -> pa.Table:
    """Everything about a batch but the backoff weights, which need all batches.

    Rows of three kinds: ``document`` (a: score so far, b: base score),
    ``context`` (the mass that the followers of a history set free, and what
    the shorter history gives them) and ``backoff`` (how often a document needs a history's
    weight).
    """
    token, size = _tokens(docs["text"])
    runs, histories = _runs(token, size, order)
    keys, example, which = np.unique(np.concatenate(runs), return_index=True, return_inverse=True)
    del runs
    replies = replies.sort_by("shard")
    answer = np.concatenate([_numbers(c) for c in replies["counts"].to_pylist()])
    totals, speaks = answer >> 1, (answer & 1).astype(bool)
    stats = np.array(replies["stats"][0].as_py()).reshape(order, _STATS)
    vocabulary, total = int(stats[0, -2]), int(stats[0, -1])

    n = len(token)
    doc = np.repeat(np.arange(len(size)), size)
    word = count = totals[which[:n]]
    texts = totals[which[size[0] - 1]]
    # One unknown word stands for all; it has the mass that the discounts leave.
    kept = discounts(stats[0])
    freed = np.dot(stats[0, :DISCOUNTED], np.arange(1, DISCOUNTED + 1) * (1 - kept[1:]))
    freed += TAIL_DISCOUNT * (vocabulary - stats[0, :DISCOUNTED].sum())
    share = np.where(word > 0, _discounted(word, kept), freed if total else 1.0) / max(total, 1)
    base = np.log10((word + BASE_ADDED) / (total + BASE_ADDED * (vocabulary + 1)))

    contexts, requests = [], []
    for length, history in enumerate(histories, 1):
        kept, shorter = discounts(stats[length]), share
        context = _after_first(count, size, texts)
        count = totals[which[length * n : (length + 1) * n]]
        share = np.where(count > 0, _discounted(count, kept) / np.maximum(context, 1), shorter)

        # A run seen in training has its own share in the shorter model too, so no weight is needed here.
        at = example[speaks & (keys & _LENGTH == length)] - length * n
        first, group = np.unique(history[at], return_inverse=True)
        lost = count[at] / np.maximum(context[at], 1) - share[at]
        contexts.append((first, np.bincount(group, lost, len(first)), np.bincount(group, shorter[at], len(first))))

        needs = np.flatnonzero((count == 0) & (context > 0))
        needs = needs[np.lexsort((history[needs], doc[needs]))]
        new = np.ones(len(needs), bool)
        new[1:] = (history[needs[1:]] != history[needs[:-1]]) | (doc[needs[1:]] != doc[needs[:-1]])
        times = np.diff(np.append(np.flatnonzero(new), len(needs)))
        requests.append((history[needs[new]], doc[needs[new]], times))

    batch = docs["batch"][0].as_py()
    rows = (batch << 32) + np.arange(len(size))

    def number(values: np.ndarray) -> pa.Array:
        return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))

    def sums(values: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(doc, values, len(size)))

    def part(kind: str, count: int, **columns) -> pa.Table:
        types = {"key": pa.int64(), "row": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(),
                 "n_known": pa.int64(), "a": pa.float64(), "b": pa.float64()}
        return pa.table({"kind": pa.array([kind] * count, pa.string())} | {c: columns.get(c, pa.nulls(count, t)) for c, t in types.items()})

    return pa.concat_tables(
        [
            part("document", len(size), row=number(rows), doc_id=docs["doc_id"].combine_chunks(), held_out=docs["held_out"].combine_chunks(),
                 n_tokens=number(size), n_known=number(np.bincount(doc, word > 0, len(size))), a=sums(np.log10(share)), b=sums(base)),
            *[part("context", len(first), key=number(first), a=pa.array(lost, pa.float64()), b=pa.array(below, pa.float64()))
              for first, lost, below in contexts],
            *[part("backoff", len(key), key=number(key), row=number(rows[own]), a=pa.array(times.astype(float)))
              for key, own, times in requests],
        ]
    )


def katz_scores(docs: DataFrame, held_out: str = "held_out", order: int = ORDER) -> DataFrame:
    """Learn from the documents where ``held_out`` is false and score all of them.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one row for each row of ``docs``. A null text is empty, which
    leaves its closing token. Without any training text all tokens are
    unknown and ``score`` is 0, as the one unknown word takes all the mass. A
    very long text is read whole, in a batch that grows with it. ``order`` is
    the longest run of tokens that is counted, from 1 to 8.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(held_out), F.lit(True)).alias("held_out"), text.alias("text")
    )
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    batches = size // BATCH_BYTES + 1
    placed = docs.withColumns({"learn": ~F.col("held_out"), "batch": F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches))})
    requests = placed.groupBy("batch").applyInArrow(lambda table: _request(table, batches, order), _REQUEST)
    replies = written(requests.groupBy("shard").applyInArrow(lambda table: _reply(table, order), _REPLY), "katz-counts")
    stats = replies.agg(F.array(*[F.coalesce(F.sum(F.col("stats")[i]), F.lit(0)) for i in range(order * _STATS)]).alias("stats")).first()["stats"]
    replies = replies.select("batch", "shard", "counts", F.lit(stats).cast("array<bigint>").alias("stats"))
    path = output_dir(spark, "katz-model")
    results = placed.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(lambda own, counts: _evaluate(own, counts, order), _RESULT)
    results.write.partitionBy("kind").parquet(path)

    stored = spark.read.schema(_RESULT).parquet(path)
    context, backoff = stored.where("kind = 'context'"), stored.where("kind = 'backoff'")
    weights = context.groupBy("key").agg(F.log10(F.sum("a") / (1 - F.sum("b"))).alias("weight"))
    owed = backoff.join(weights, "key").groupBy("row").agg(F.sum(F.col("a") * F.col("weight")).alias("owed"))
    found = stored.where("kind = 'document'").join(owed, "row", "left")
    total = found.select("doc_id", "held_out", "n_tokens", "n_known", "a", "b", "owed")
    train = stored.where("kind = 'document' and not held_out").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n")).first()["n"]
    return total.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train).cast("bigint").alias("train_tokens"), F.col("b").alias("base_score"),
        (F.col("a") + F.coalesce("owed", F.lit(0.0))).alias("score"),
    )


def document_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; one in ten, chosen by its id, is held out of training."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return katz_scores(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0))
