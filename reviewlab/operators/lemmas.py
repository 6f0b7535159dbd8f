"""Noun lemmatising against a lexicon, without a per-token library call.

A token's lemma is the lemma of its irregular form if it is one;
otherwise the shortest lexicon entry among the token itself and its suffix
rewrites (``batteries`` -> ``battery``), ties by code point; otherwise the
token itself.

Only tokens derived from a lexicon entry can change, so the whole
form-to-lemma table is generated from the lexicon by inverting the suffix
rules. It is bounded by (rules + 1) x lexicon + irregular rows whatever the
corpus size, which is what makes broadcasting it safe. Tokens are then
exploded with their positions, looked up with a broadcast join and put back
in order per review. When the input is already partitioned by its row key
(as after a per-review dedupe) the regrouping adds no shuffle.

Jobs that only count terms need no regrouping: there tokens can be looked up
in whole Arrow batches and stay in their rows, with nothing to sort.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.text import drop_words
from reviewlab.functions.words import NOUN_SUFFIX_RULES

# Form-to-lemma tables above this many rows are joined without a broadcast hint.
MAX_BROADCAST_LEMMA_ROWS = 5_000_000
#: Larger tables are always joined, not sent to every task.
MAX_SENT_LEMMA_ROWS = 1_000_000


def _rewrite(token, ending: str, replacement: str):
    stem = F.expr(f"substring({token}, 1, length({token}) - {len(ending)})")
    return F.when(F.col(token).endswith(ending), F.concat(stem, F.lit(replacement)))


def lemma_table(lexicon: DataFrame, irregular: DataFrame) -> DataFrame:
    """``(form, lemma)`` for every token whose lemma differs from itself.

    ``lexicon`` has a ``lemma`` column; ``irregular`` has ``form`` and ``lemma``.
    """
    lemmas = lexicon.select(F.col("lemma").alias("entry")).distinct()
    # Forms that can reach an entry through some rule, plus the entries themselves.
    inverse = [F.col("entry")]
    for ending, replacement in NOUN_SUFFIX_RULES:
        if replacement:
            stem = F.expr(f"substring(entry, 1, length(entry) - {len(replacement)})")
            inverse.append(F.when(F.col("entry").endswith(replacement), F.concat(stem, F.lit(ending))))
        else:
            inverse.append(F.concat(F.col("entry"), F.lit(ending)))
    forms = lemmas.select(F.explode(F.array(*inverse)).alias("form")).where(F.col("form").isNotNull()).distinct()
    # Each form's own candidates, kept when they are lexicon entries.
    candidates = [F.col("form")] + [_rewrite("form", e, r) for e, r in NOUN_SUFFIX_RULES]
    cand = forms.select("form", F.explode(F.array(*candidates)).alias("entry")).where(F.col("entry").isNotNull())
    chosen = (
        cand.join(lemmas, "entry")
        .groupBy("form")
        .agg(F.min_by("entry", F.struct(F.length("entry"), F.col("entry"))).alias("lemma"))
    )
    irregular_forms = irregular.select("form", "lemma")
    regular = chosen.join(irregular_forms.select("form"), "form", "left_anti")
    return regular.unionByName(irregular_forms).where(F.col("form") != F.col("lemma"))


def _maybe_broadcast(table: DataFrame) -> DataFrame:
    if table.limit(MAX_BROADCAST_LEMMA_ROWS + 1).count() <= MAX_BROADCAST_LEMMA_ROWS:
        return F.broadcast(table)
    return table


def _lookup(table: pa.Table) -> Callable[[pa.Array], pa.Array]:
    forms, lemmas = (table.column(c).combine_chunks() for c in ("form", "lemma"))

    def look_up(tokens: pa.Array) -> pa.Array:
        words = tokens.flatten()
        found = lemmas.take(pc.index_in(words, forms))
        lengths = pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        return pa.ListArray.from_arrays(ends, pc.coalesce(found, words))

    return look_up


def lemmatize(
    df: DataFrame,
    key: str,
    tokens_col: str,
    lemmas: DataFrame,
    drop: tuple[str, ...] = (),
    out_col: str | None = None,
    regroup: bool = True,
) -> DataFrame:
    """Replace each token of ``tokens_col`` by its lemma, keeping order, repeats and empty rows.

    ``key`` must identify rows. Lemmas equal to a word of ``drop`` are removed
    afterwards. Other columns of ``df`` are carried along. With
    ``regroup=False`` tokens are looked up in their rows by an Arrow step.
    """
    out_col = out_col or tokens_col
    sent = None if regroup else lemmas.select("form", "lemma").limit(MAX_SENT_LEMMA_ROWS + 1).toArrow()
    if sent is not None and sent.num_rows <= MAX_SENT_LEMMA_ROWS:
        look_up = F.arrow_udf(_lookup(sent), "array<string>")
        return df.withColumn(out_col, drop_words(look_up(tokens_col), drop) if drop else look_up(tokens_col))
    table = _maybe_broadcast(lemmas.select(F.col("form").alias("_tok"), F.col("lemma").alias("_lemma")))
    others = [c for c in df.columns if c not in (key, tokens_col)]
    exploded = df.select(key, *others, F.posexplode_outer(tokens_col).alias("_pos", "_tok"))
    looked = exploded.join(table, "_tok", "left").withColumn("_out", F.coalesce("_lemma", "_tok"))
    if drop:
        looked = looked.withColumn(
            "_pos", F.when(F.col("_out").isin(list(drop)), F.lit(None)).otherwise(F.col("_pos"))
        )
    entry = F.when(F.col("_pos").isNotNull(), F.struct(F.col("_pos"), F.col("_out")))
    grouped = looked.groupBy(key).agg(
        *[F.first(c).alias(c) for c in others],
        F.sort_array(F.collect_list(entry)).alias("_entries"),
    )
    return grouped.select(key, *others, F.transform("_entries", lambda e: e["_out"]).alias(out_col))
