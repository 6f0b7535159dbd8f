"""Exact, repeatable sampling, balancing and splitting at any scale.

A global ``row_number`` or an unordered ``limit`` pulls all rows through one
task. Instead every row gets a seeded 64-bit key (see
:mod:`reviewlab.functions.keys`) and the top 16 bits of the key cut the key
space into 65,536 buckets of equal expected size.

*Exact "lowest m keys per group".* One aggregation counts rows per (group,
bucket). A running sum over that small histogram finds, per group, the
bucket holding the m-th key and how many rows of it are needed. Rows in
lower buckets are taken by a filter; only the rows of that one boundary
bucket are ranked by a window, which is 1/65,536 of the group. The
histogram is bounded by groups x 65,536 rows whatever the data size, and
only one cut point per group reaches the Spark driver. Groups are classes
here, so they are few (:data:`MAX_GROUPS` guards this).

*Global positions.* Running offsets of the bucket histogram (65,536 rows,
broadcast) plus a per-bucket ``row_number`` number all rows 0..n-1 without
a single-partition window.

Keys depend on (purpose, seed, id) only, never on file layout or
partitioning, so results repeat exactly and recomputation after a lost
executor gives the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.keys import random_key, uniform

BUCKET_BITS = 16
MAX_GROUPS = 10_000

_K = "_sample_key"
_B = "_sample_bucket"
_N = "_sample_n"
_CUT = "_sample_cut"
_NEED = "_sample_need"
_RANK = "_sample_rank"
_GROUP = "_sample_group"

# Above every bucket: a group without a cut keeps all its rows.
_NO_CUT = 1 << (BUCKET_BITS - 1)
# Below every bucket: a group with quota 0 keeps nothing.
_NOTHING = -(1 << (BUCKET_BITS - 1)) - 1

Quotas = dict[tuple, "int | None"]


def _with_key(df: DataFrame, key: Column) -> DataFrame:
    return df.withColumn(_K, key).withColumn(_B, F.shiftright(F.col(_K), 64 - BUCKET_BITS))


def _group_cols(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_GROUP]


def _match(by: list[str], values: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(by, values):
        cond = cond & F.col(c).eqNullSafe(F.lit(v))
    return cond


def _histogram(keyed: DataFrame, by: list[str]) -> DataFrame:
    return keyed.groupBy(*by, _B).agg(F.count(F.lit(1)).alias(_N)).persist()


def _totals(hist: DataFrame, by: list[str]) -> dict[tuple, int]:
    rows = hist.groupBy(*by).agg(F.sum(_N).alias("n")).limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"exact sampling supports at most {MAX_GROUPS} groups")
    return {tuple(r[c] for c in by): int(r["n"]) for r in rows}


def _cuts(hist: DataFrame, by: list[str], quotas: Quotas, totals: dict[tuple, int]) -> dict[tuple, tuple[int, int]]:
    """Per group with 0 < quota < size: (boundary bucket, rows needed from it)."""
    cuts: dict[tuple, tuple[int, int]] = {}
    partial: dict[tuple, int] = {}
    for g, n in totals.items():
        q = quotas.get(g)
        if q is None or q >= n:
            continue
        if q <= 0:
            cuts[g] = (_NOTHING, 0)
        else:
            partial[g] = int(q)
    if not partial:
        return cuts
    cond = F.lit(False)
    quota = F.lit(None).cast("bigint")
    for g, q in partial.items():
        m = _match(by, g)
        cond = cond | m
        quota = F.when(m, F.lit(q)).otherwise(quota)
    running = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        hist.where(cond)
        .withColumn("_q", quota)
        .withColumn("_cum", F.sum(_N).over(running))
        .where((F.col("_cum") >= F.col("_q")) & (F.col("_cum") - F.col(_N) < F.col("_q")))
        .select(*by, _B, (F.col("_q") - F.col("_cum") + F.col(_N)).alias("need"))
        .collect()
    )
    for r in found:
        cuts[tuple(r[c] for c in by)] = (int(r[_B]), int(r["need"]))
    return cuts


def mark_lowest_keys(
    df: DataFrame,
    key: Column,
    by: Sequence[str],
    quota_for: Callable[[dict[tuple, int]], Quotas],
    tiebreak: Sequence[str] = ("review_id",),
    flag: str = "chosen",
) -> DataFrame:
    """Add boolean ``flag``: true for the ``quota`` rows of each group with the smallest keys.

    ``quota_for`` receives the group sizes and returns a quota per group;
    a missing or ``None`` quota marks the whole group. Ties between equal
    keys are broken by ``tiebreak``.
    """
    gcols = _group_cols(by)
    base = df if by else df.withColumn(_GROUP, F.lit(0))
    keyed = _with_key(base, key)
    hist = _histogram(keyed, gcols)
    try:
        totals = _totals(hist, gcols)
        quotas = quota_for(totals if by else {(): totals.get((0,), 0)})
        if not by:
            quotas = {(0,): quotas.get(())}
        cuts = _cuts(hist, gcols, quotas, totals)
    finally:
        hist.unpersist()
    if not cuts:
        # Every group is taken whole: no ranking pass at all.
        return df.withColumn(flag, F.lit(True))

    cut = F.lit(_NO_CUT)
    need = F.lit(0)
    for g, (b, k) in cuts.items():
        m = _match(gcols, g)
        cut = F.when(m, F.lit(b)).otherwise(cut)
        need = F.when(m, F.lit(k)).otherwise(need)
    marked = keyed.withColumn(_CUT, cut).withColumn(_NEED, need)

    clear = marked.where(F.col(_B) != F.col(_CUT)).withColumn(flag, F.col(_B) < F.col(_CUT))
    order = Window.partitionBy(*gcols).orderBy(F.col(_K), *[F.col(c) for c in tiebreak])
    boundary = (
        marked.where(F.col(_B) == F.col(_CUT))
        .withColumn(_RANK, F.row_number().over(order))
        .withColumn(flag, F.col(_RANK) <= F.col(_NEED))
        .drop(_RANK)
    )
    helpers = [_K, _B, _CUT, _NEED] + ([] if by else [_GROUP])
    return clear.unionByName(boundary).drop(*helpers)


def take_lowest_keys(
    df: DataFrame,
    key: Column,
    by: Sequence[str],
    quota_for: Callable[[dict[tuple, int]], Quotas],
    tiebreak: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Keep exactly the rows :func:`mark_lowest_keys` marks."""
    flag = "_sample_chosen"
    return mark_lowest_keys(df, key, by, quota_for, tiebreak, flag).where(F.col(flag)).drop(flag)


def limit_rows(df: DataFrame, n: int, seed: int = 0, id_col: str = "review_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, chosen at random but repeatably for ``seed``."""
    return take_lowest_keys(df, random_key(seed, "limit", id_col), [], lambda t: {(): n}, [id_col])


def balance_classes(
    df: DataFrame,
    anchor: float,
    seed: int = 0,
    label_col: str = "label",
    id_col: str = "review_id",
) -> DataFrame:
    """Keep every row of class ``anchor`` and at most that many rows of every other class.

    Balancing only caps: a class smaller than the anchor keeps all its rows
    and no row is repeated.
    """

    def quotas(totals: dict[tuple, int]) -> Quotas:
        anchor_n = totals.get((float(anchor),), 0)
        return {g: (None if g == (float(anchor),) else min(n, anchor_n)) for g, n in totals.items()}

    return take_lowest_keys(df, random_key(seed, "balance", id_col), [label_col], quotas, [id_col])


def balance_three_class(df: DataFrame, seed: int = 0, label_col: str = "label") -> DataFrame:
    """All neutral rows (1.0); positive and negative capped at the neutral count."""
    return balance_classes(df, 1.0, seed, label_col)


def balance_binary(df: DataFrame, seed: int = 0, label_col: str = "label") -> DataFrame:
    """All negative-or-neutral rows (0.0); positives capped at that count."""
    return balance_classes(df, 0.0, seed, label_col)


class ShortClassError(ValueError):
    """A class has fewer rows than an exact sample asks for."""


def stratified_sample(
    df: DataFrame,
    total: int = 90_000,
    seed: int = 0,
    class_col: str = "sentiment",
    classes: Sequence[int] = (-1, 0, 1),
    id_col: str = "review_id",
) -> DataFrame:
    """Exactly ``floor(total / len(classes))`` rows of each class, without replacement.

    Raises :class:`ShortClassError`, naming the class, when a class is too small.
    """
    per_class = total // len(classes)

    def quotas(totals: dict[tuple, int]) -> Quotas:
        for c in classes:
            have = totals.get((c,), 0)
            if have < max(per_class, 1):
                raise ShortClassError(
                    f"{class_col} class {c} has {have} rows, fewer than the {max(per_class, 1)} requested"
                )
        wanted = {(c,) for c in classes}
        return {g: (per_class if g in wanted else 0) for g in totals}

    return take_lowest_keys(df, random_key(seed, "sample", id_col), [class_col], quotas, [id_col])


def class_sizes(df: DataFrame, class_col: str) -> dict:
    """Rows per class, as a small dictionary on the Spark driver (classes are few)."""
    rows = df.groupBy(class_col).count().limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} classes in {class_col}")
    return {r[class_col]: int(r["count"]) for r in rows}


def largest_feasible_total(df: DataFrame, cap: int, class_col: str = "sentiment", classes: Sequence[int] = (-1, 0, 1)) -> int:
    """The largest sample total up to ``cap`` that every class can fill."""
    sizes = class_sizes(df, class_col)
    smallest = min(sizes.get(c, 0) for c in classes)
    return min(cap, smallest * len(classes))


def shuffle_rows(df: DataFrame, seed: int = 0, id_col: str = "review_id", idx_col: str = "idx") -> DataFrame:
    """A random permutation: ``idx_col`` numbers the rows 0..n-1 in seeded key order."""
    keyed = _with_key(df, random_key(seed, "shuffle", id_col))
    hist = keyed.groupBy(_B).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select(_B, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(_B).orderBy(F.col(_K), F.col(id_col))
    return (
        keyed.join(F.broadcast(offsets), _B)
        .withColumn(idx_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop(_K, _B, "_offset")
    )


def split_random(
    df: DataFrame,
    train: float = 0.7,
    seed: int = 100123,
    id_col: str = "review_id",
    split_col: str = "split",
) -> DataFrame:
    """Each row goes to 'train' with chance ``train``, independently; sizes are approximate."""
    u = uniform(seed, "split", id_col)
    return df.withColumn(split_col, F.when(u < F.lit(float(train)), "train").otherwise("test"))


def split_exact(
    df: DataFrame,
    test: float = 0.2,
    seed: int = 42,
    id_col: str = "review_id",
    split_col: str = "split",
) -> DataFrame:
    """Exactly ``ceil(test * n)`` rows marked 'test', chosen at random; not stratified."""
    flag = "_split_test"

    def quotas(totals: dict[tuple, int]) -> Quotas:
        n = totals.get((), 0)
        return {(): math.ceil(round(test * n, 9))}

    marked = mark_lowest_keys(df, random_key(seed, "split", id_col), [], quotas, [id_col], flag)
    return marked.withColumn(split_col, F.when(F.col(flag), "test").otherwise("train")).drop(flag)


def approx_balance_sample(
    df: DataFrame,
    target: int | None = None,
    seed: int = 0,
    label_col: str = "label",
    anchor: float = 1.0,
    id_col: str = "review_id",
) -> DataFrame:
    """Keep each row of class c independently with chance min(1, target / count_c).

    One pass over the data after a class count; sizes are only approximate.
    ``target`` defaults to the size of class ``anchor``.
    """
    sizes = class_sizes(df, label_col)
    t = sizes.get(float(anchor), 0) if target is None else target
    rate = F.lit(0.0)
    for c, n in sizes.items():
        if c is None or n == 0:
            continue
        rate = F.when(F.col(label_col) == F.lit(c), F.lit(min(1.0, t / n))).otherwise(rate)
    return df.where(uniform(seed, "approx-balance", id_col) < rate)
