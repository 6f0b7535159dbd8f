"""Near-duplicate documents: MinHash with table keys combined from two small hash collections.

Two documents are linked when their sets of five-word shingles share at least
three quarters of their union. Comparing through ``n x n`` hash tables needs
only ``2n`` key parts per document: every table key is a pair of a part from
the first collection and one from the second. So a link is missed only when
either collection fails completely: with 20 parts of 4 minhashes a link at
exactly 0.75 is missed once in a thousand, and one at 0.8 once in 20,000.

Two documents can share a table only if each of its two parts is shared.
Parts that a single document has are dropped before any pair of parts is
formed, which leaves most documents of a corpus without a single table row.

Candidates are verified on the full shingle sets. First, each document is
compared with the most central one of every table on the diagonal, the one
whose parts most others share, which collapses large groups of copies. Then
the classes found so far are compared through all tables, one document for
each, until that links nothing more. Last come all remaining pairs.

For these, every document knows its centre, the most central document that
it shares a part with, and what it has in common with it, which tells at once
whether the two are similar. Two others with the same centre share at most the
smaller of their common parts and the shingles that both have outside of the
centre. How many of these two similar documents must share follows from their
sizes, so it is enough to look among the rarest ones of each. Documents with
different centres meet in the tables. So no link is left out, and no group is
compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.llm.tokens import mix, shingle_sets, text_chunks, word_hashes
from reviewlab.session import checkpoint_dir, ship_package
from reviewlab.sources.tables import read_table

SHINGLE_WORDS = 5
PARTS = 20
HASHES_PER_PART = 4
SIMILARITY_PERCENT = 75


def _parts(shingles: np.ndarray, counts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Key parts per document with shingles: each a hash of ``HASHES_PER_PART`` minima."""
    begins = (np.cumsum(counts) - counts)[counts > 0]
    parts = np.zeros((len(begins), len(seeds) // HASHES_PER_PART), np.uint64)
    for k, (factor, shift) in enumerate(seeds):
        scrambled = (shingles ^ shift) * factor
        scrambled ^= scrambled >> np.uint64(32)
        column = parts[:, k // HASHES_PER_PART]
        column[:] = mix(column + np.minimum.reduceat(scrambled, begins))
    return parts


def _signature_batches(batches: Iterator[pa.RecordBatch], n_parts: int) -> Iterator[pa.RecordBatch]:
    seeds = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, (2 * n_parts * HASHES_PER_PART, 2), np.uint64)
    seeds[:, 0] |= np.uint64(1)
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text")):
            shingles, counts = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
            filled = counts > 0
            sums = np.zeros((2, len(counts)), np.uint64)
            parts = np.zeros((0, 2 * n_parts), np.uint64)
            if filled.any():
                begins = (np.cumsum(counts) - counts)[filled]
                sums[0, filled] = np.add.reduceat(mix(shingles), begins)
                sums[1, filled] = np.add.reduceat(mix(~shingles), begins)
                parts = _parts(shingles, counts, seeds)
            part_ends = np.append(0, np.cumsum(filled * 2 * n_parts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, end - row),
                    pa.array(counts),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(part_ends), pa.array(parts.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "parts"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text")):
            shingles, counts = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(row, end - row), sets], ["node", "shingles"])


def connected(edges: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Classes of linked nodes: (node, label), where ``label`` is the smallest node reachable.

    ``edges`` has the columns ``a`` and ``b``. Every round takes the smallest
    label among the neighbours and then follows labels once more, so chains
    shorten by more than half; each round continues from a checkpoint.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if labels is not None:
        both = both.union(labels.select(F.col("node").alias("a"), F.col("label").alias("b"))).union(
            labels.select(F.col("label").alias("a"), F.col("node").alias("b"))
        )
    both = both.where("a <> b").distinct().checkpoint()
    now = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        nearest = (
            both.join(now.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("nearest"))
        )
        stepped = now.join(nearest, "node").select("node", F.col("label").alias("was"), F.least("label", "nearest").alias("via"))
        hop = stepped.select(F.col("node").alias("via"), F.col("via").alias("label"))
        after = stepped.join(hop, "via").select("node", "was", F.least("via", "label").alias("label")).checkpoint()
        if after.where("was <> label").isEmpty():
            return after.select("node", "label")
        now = after.select("node", "label")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .where(F.least(F.size("of_a"), F.size("of_b")) * 100 >= F.greatest(F.size("of_a"), F.size("of_b")) * SIMILARITY_PERCENT)
        .withColumn("shared", shared)
        .where(F.col("shared") * 100 >= union * SIMILARITY_PERCENT)
        .select("a", "b")
    )


def _pairs(left: str, right: str) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _reaches(shared: Column, size: Column, other_size: Column) -> Column:
    """Whether sets of these sizes are similar if they have ``shared`` shingles in common."""
    return shared * (100 + SIMILARITY_PERCENT) >= (size + other_size) * SIMILARITY_PERCENT


def _centres(halves: DataFrame, sets: DataFrame) -> DataFrame:
    """Per node its centre: (node, centre, size, common, close, extra).

    ``common`` counts the shared shingles, ``close`` tells whether they make the two similar and ``extra`` lists
    the shingles that the centre doesn't have.
    """
    each = halves.select("node", "weight", F.explode(F.concat("first", "second")).alias("half"))
    lead = each.groupBy("half").agg(F.max(F.struct("weight", "node")).alias("lead"))
    centre = each.join(lead, "half").groupBy("node").agg(F.max("lead").alias("lead")).select("node", F.col("lead.node").alias("centre"))
    of_centre = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("central"))
    rows = centre.join(sets, "node").join(of_centre, "centre").withColumn("extra", F.array_except("shingles", "central"))
    size, common = F.size("shingles"), F.size("shingles") - F.size("extra")
    return rows.select(
        "node", "centre", size.alias("size"), common.alias("common"), _reaches(common, size, F.size("central")).alias("close"), "extra"
    )


def _several() -> Column:
    """Whether a group of rows holds both different classes and different centres."""
    return (F.min("label") < F.max("label")) & (F.min("centre") < F.max("centre"))


def _where_classes_meet(tables: DataFrame) -> DataFrame:
    """The rows of the tables that hold different classes and different centres."""
    spans = tables.groupBy("key").agg(_several().alias("several")).where("several")
    return tables.join(spans.select("key"), "key").checkpoint()


def _open_tables(halves: DataFrame, labels: DataFrame, centres: DataFrame, parts: int) -> DataFrame:
    """The rows (key, node, label, weight, centre) of all tables in which classes with different centres meet."""
    now = halves.join(centres.select("node", "centre"), "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    each = now.select("node", "label", "weight", "centre", F.explode(F.concat("first", "second")).alias("half"))
    mixed = each.groupBy("half").agg(_several().alias("several")).where("several")
    left = each.join(mixed.select("half"), "half").checkpoint()
    first = left.where(F.col("half.place") < parts).withColumnRenamed("half", "p")
    second = left.where(F.col("half.place") >= parts).groupBy("node").agg(F.collect_list("half").alias("others")).distinct()
    tables = first.join(second, "node").select("node", "label", "weight", "centre", F.explode("others").alias("q"), "p")
    return _where_classes_meet(tables.select(F.xxhash64("p", "q").alias("key"), "node", "label", "weight", "centre"))


def _relabelled(tables: DataFrame, labels: DataFrame) -> DataFrame:
    """The tables still open under new labels. Classes only ever merge, so no closed table opens again."""
    new = labels.select("node", F.col("label").alias("new_label"))
    now = tables.join(new, "node", "left").withColumn("label", F.coalesce("new_label", "label"))
    return _where_classes_meet(now.select(*tables.columns))


def _pairs_around_centres(centres: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs of different classes with one centre that can still be similar: (node, other)."""
    own = centres.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    figures = ["node", "label", "size", "common"]
    inside = F.least("common", "other_common")
    outside = F.least(F.col("size") - F.col("common"), F.col("other_size") - F.col("other_common"))

    def reachable(shared: Column) -> Column:
        return _reaches(shared, F.col("size"), F.col("other_size"))

    # Similar documents share at least ``needed`` extras. If the last ``needed - 1`` of each are left out, with the most
    # frequent ones last, they still have one in common. Extras of a single class link nothing and come first.
    extra = own.select("centre", *figures, F.explode("extra").alias("shingle"))
    several = extra.groupBy("centre", "shingle").agg((F.min("label") < F.max("label")).alias("several"), F.count("*").alias("n")).where("several")
    least_size = F.greatest(F.col("least_size"), F.col("size") * SIMILARITY_PERCENT / 100)
    needed = F.ceil((F.col("size") + least_size) * SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT) - F.col("common") - 1e-6)
    of_node = Window.partitionBy("node")
    extra = (
        extra.join(several.drop("several"), ["centre", "shingle"])
        .join(own.groupBy("centre").agg(F.min("size").alias("least_size")), "centre")
        .withColumn("after", F.count("*").over(of_node) - F.row_number().over(of_node.orderBy("n", "shingle")))
        .where(F.col("after") >= F.greatest(needed, F.lit(1)) - 1)
        .select("centre", "shingle", *figures)
    )
    other_extra = extra.select("centre", "shingle", *[F.col(c).alias(f"other_{c}") for c in figures])
    sharing = extra.join(other_extra, ["centre", "shingle"]).where((F.col("label") < F.col("other_label")) & reachable(inside + outside))
    # Without a shared extra, sizes decide who can be similar, and they are far fewer than documents.
    kinds = own.groupBy("centre", "size", "common").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    other_kinds = kinds.select("centre", *[F.col(c).alias(f"other_{c}") for c in ("size", "common", "least", "most")])
    meeting = kinds.join(other_kinds, "centre").where(reachable(inside) & (F.col("least") < F.col("other_most")))
    other = own.select("centre", *[F.col(c).alias(f"other_{c}") for c in figures])
    within = (
        own.join(meeting.drop("least", "most", "other_least", "other_most"), ["centre", "size", "common"])
        .join(other, ["centre", "other_size", "other_common"]).where("label < other_label")
    )
    return sharing.select("node", F.col("other_node").alias("other")).union(within.select("node", F.col("other_node").alias("other")))


def near_duplicate_classes(docs: DataFrame, parts: int = PARTS) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    document carrying it is the one to keep. Null, empty and blank texts have
    no shingles and are linked with nothing. Very long texts are taken whole.
    Rows that repeat a ``doc_id`` are classified by their own texts. A row whose
    ``doc_id`` is null takes its class from the others and is kept only where
    there are none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(
        docs.mapInArrow(
            lambda batches: _signature_batches(batches, parts),
            "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, parts array<bigint>",
        ),
        "near-duplicates-signatures",
    )
    # Documents with equal sets act as one node, named after the smallest of them.
    nodes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.first("parts").alias("parts"))
    )
    nodes = written(nodes, "near-duplicates-nodes")

    part_rows = nodes.select("node", F.posexplode("parts").alias("place", "part"))
    shared = part_rows.groupBy("place", "part").agg(F.count("*").alias("n")).where("n > 1")
    halves = (
        part_rows.join(shared, ["place", "part"])
        .groupBy("node")
        .agg(F.collect_list(F.struct("place", "part")).alias("kept"), F.sum("n").alias("weight"))
        .select(
            "node",
            "weight",
            F.filter("kept", lambda p: p["place"] < parts).alias("first"),
            F.filter("kept", lambda p: p["place"] >= parts).alias("second"),
        )
        .where("size(first) > 0 and size(second) > 0")
    )
    halves = written(halves, "near-duplicates-candidates")
    wanted = docs.withColumnRenamed("doc_id", "node").join(halves.select("node"), "node", "left_semi")
    sets = written(wanted.mapInArrow(_set_batches, "node bigint, shingles array<bigint>").distinct(), "near-duplicates-sets")

    # Step 1: tables on the diagonal, every document against the first one of its table.
    diagonal = halves.select(
        "node",
        "weight",
        F.explode(
            F.expr(
                "filter(transform(first, p -> struct(p.place, p.part, "
                f"get(filter(second, q -> q.place = p.place + {parts}), 0).part as other)), p -> p.other is not null)"
            )
        ).alias("key"),
    )
    leaders = diagonal.groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"), F.count("*").alias("n"))
    pairs = diagonal.join(leaders.where("n > 1"), "key").where("node <> leader").select(*_pairs("node", "leader")).distinct()
    centres = written(_centres(halves, sets), "near-duplicates-centres")
    close = centres.where("close and node <> centre").select(*_pairs("node", "centre"))
    labels = connected(_similar(pairs, sets).union(close))

    # All tables, for documents with different centres: class by class while that finds links, then every pair.
    tables = _open_tables(halves, labels, centres, parts)
    everyone = False
    while not everyone and not tables.isEmpty():
        one_each = tables.groupBy("key", "label").agg(F.max(F.struct("weight", "node")).alias("best"))
        lead = one_each.groupBy("key").agg(F.max(F.struct("best", "label")).alias("lead"))
        pairs = one_each.join(lead, "key").where("label <> lead.label")
        links = _similar(pairs.select(*_pairs("best.node", "lead.best.node")).distinct(), sets).checkpoint()
        everyone = links.isEmpty()
        if everyone:
            other = tables.select("key", F.col("node").alias("other"), F.col("label").alias("other_label"), F.col("centre").alias("other_centre"))
            pairs = tables.join(other, "key").where("label < other_label and centre <> other_centre")
            links = _similar(pairs.select(*_pairs("node", "other")).distinct(), sets).checkpoint()
        if not links.isEmpty():
            labels = connected(links, labels)
        if not everyone:
            tables = _relabelled(tables, labels)
    links = _similar(_pairs_around_centres(centres, labels).select(*_pairs("node", "other")).distinct(), sets).checkpoint()
    if not links.isEmpty():
        labels = connected(links, labels)

    classes = nodes.join(labels, "node", "left").select("set_a", "set_b", F.coalesce("label", "node").alias("component_id"))
    found = signed.drop("parts").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
    )


def near_duplicate_classes_job(spark: SparkSession, base: str) -> DataFrame:
    """Class, shingle count and keep decision of every document."""
    return near_duplicate_classes(read_table(spark, base, "documents", ["doc_id", "text"]))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies of documents that stay; columns and texts are unchanged.

    Every row counts, also without a ``doc_id`` or with a repeated one. Rows that
    are equal in both ``doc_id`` and ``text`` stay or go together.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select("doc_id")
    repeated = written(repeated, "near-duplicates-repeated-ids")
    row = F.col("doc_id").cast("bigint")
    if not repeated.isEmpty():
        # Ids that don't tell rows apart give way to hashes.
        row = F.xxhash64("doc_id", "text")
    gone = near_duplicate_classes(docs.select(row.alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    gone = written(gone, "near-duplicates-copies")
    return docs.join(gone, row == gone["copy_id"], "left_anti")
