"""The working sets every job starts from, read from a folder of tables.

``cleaned`` is the cluster job's review set: distinct (rating, text) pairs
of valid reviews, each with its smallest id. ``notebook`` is the notebook
job's set: verified reviews with a rating and a text, once per review.
Both are expressed lazily; jobs that reuse them persist them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.functions.words import STOP_WORDS
from reviewlab.operators import prepare
from reviewlab.sources.tables import product_reviews

# SQL for the cleaned review set, shared by the reference SQL of many jobs.
CLEANED_CTE = """cleaned AS (
    SELECT min(review_id) AS review_id, overall, reviewText
    FROM product_reviews
    WHERE overall IN (1, 2, 3, 4, 5) AND reviewText IS NOT NULL
    GROUP BY overall, reviewText
)"""

THREE_CLASS_SQL = "CAST(CASE WHEN overall >= 4 THEN 2 WHEN overall = 3 THEN 1 WHEN overall < 3 THEN 0 END AS DOUBLE)"
BINARY_SQL = "CAST(CASE WHEN overall >= 4 THEN 1 WHEN overall <= 3 THEN 0 END AS DOUBLE)"
SENTIMENT_SQL = (
    "CAST(CASE WHEN overall IS NULL THEN NULL WHEN overall = 3 THEN 0 "
    "WHEN overall >= 0 AND overall < 3 THEN -1 ELSE 1 END AS INTEGER)"
)

# The notebook's rows: verified, rated, with text, one row per review id.
NOTEBOOK_CTE = f"""notebook AS (
    SELECT DISTINCT review_id, overall, reviewText, {SENTIMENT_SQL} AS sentiment
    FROM product_reviews
    WHERE verified AND overall IS NOT NULL AND reviewText IS NOT NULL
)"""


def token_list_sql(text: str) -> str:
    """SQL (DuckDB dialect) for the cluster token list of ``text``: word runs minus stop words."""
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return f"list_filter(regexp_extract_all(lower({text}), '[a-z0-9_]+'), lambda t: NOT list_contains([{stop}], t))"


def cleaned_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (rating, text) pairs of valid reviews: ``review_id, overall, reviewText``."""
    return prepare.dedupe_reviews(product_reviews(spark, base, ["review_id", "overall", "reviewText"]))


def labelled_reviews(spark: SparkSession, base: str, num_classes: int = 3, neutral: str = "merge") -> DataFrame:
    """The cleaned set with the cluster label for a two- or three-class run.

    For two classes, three-star reviews join the negative class
    (``neutral='merge'``, the cluster job's rule) or are left out
    (``neutral='drop'``).
    """
    cleaned = cleaned_reviews(spark, base)
    if num_classes == 2 and neutral == "drop":
        cleaned = cleaned.where(cleaned["overall"] != 3.0)
    elif neutral not in ("merge", "drop"):
        raise ValueError("neutral must be 'merge' or 'drop'")
    return prepare.with_class_label(cleaned, num_classes)


def notebook_rows(spark: SparkSession, base: str) -> DataFrame:
    """``review_id, overall, reviewText, sentiment`` for the notebook jobs."""
    raw = product_reviews(spark, base, ["review_id", "overall", "reviewText", "verified"])
    return prepare.with_signed_sentiment(prepare.notebook_documents(raw).drop("verified"))


def reviews_once(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """``columns`` of product_reviews with each review id once."""
    cols = columns if "review_id" in columns else ["review_id", *columns]
    return prepare.once_per_review(product_reviews(spark, base, cols))


_MASK = 4294967295


def _rotl_sql(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_MASK}"


def _mix_sql(k: str) -> str:
    return (f"list_transform([(({k})::HUGEINT * 3432918353) & {_MASK}], "
            f"lambda a: (({_rotl_sql('a', 15)})::HUGEINT * 461845907) & {_MASK})[1]")


def hashed_bucket_sql(t: str, num_features: int = 20000, seed: int = 42) -> str:
    """SQL (DuckDB dialect) for the hash bucket of an ASCII token ``t``.

    Standard MurmurHash3 x86 32-bit of the token's bytes with seed 42, read
    as signed and reduced to a non-negative remainder: the bucket Spark's
    ``HashingTF`` uses. Written out because DuckDB has no such function.
    """
    blocks = (f"list_transform(range(0, length({t}) // 4), lambda i: "
              f"ord(substr({t}, i * 4 + 1, 1))::HUGEINT | (ord(substr({t}, i * 4 + 2, 1))::HUGEINT << 8) | "
              f"(ord(substr({t}, i * 4 + 3, 1))::HUGEINT << 16) | (ord(substr({t}, i * 4 + 4, 1))::HUGEINT << 24))")
    mixed = f"list_transform({blocks}, lambda k: {_mix_sql('k')})"
    body = (f"list_reduce(list_concat([{seed}::HUGEINT], {mixed}), "
            f"lambda h, k: ((({_rotl_sql('xor(h, k)', 13)})::HUGEINT * 5 + 3864292196) & {_MASK}))")
    tail = (f"list_reduce(list_concat([0::HUGEINT], list_transform(range(0, length({t}) % 4), lambda j: "
            f"ord(substr({t}, (length({t}) // 4) * 4 + j + 1, 1))::HUGEINT << (8 * j))), lambda a, b: a | b)")
    with_tail = f"CASE WHEN length({t}) % 4 > 0 THEN xor({body}, {_mix_sql(tail)}) ELSE {body} END"
    final = (f"list_transform([xor({with_tail}, length({t}))], lambda h1: "
             f"list_transform([((xor(h1, h1 >> 16))::HUGEINT * 2246822507) & {_MASK}], lambda h2: "
             f"list_transform([((xor(h2, h2 >> 13))::HUGEINT * 3266489909) & {_MASK}], lambda h3: "
             f"xor(h3, h3 >> 16))[1])[1])[1]")
    signed = f"list_transform([{final}], lambda u: CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)[1]"
    return f"CAST((({signed}) % {num_features} + {num_features}) % {num_features} AS INTEGER)"


def bigrams_sql(tokens: str) -> str:
    """SQL (DuckDB dialect) for adjacent token pairs joined by a space."""
    return (f"CASE WHEN len({tokens}) >= 2 THEN list_transform(range(1, len({tokens})), "
            f"lambda i: {tokens}[i] || ' ' || {tokens}[i + 1]) ELSE CAST([] AS VARCHAR[]) END")


# Hashed counts of the cleaned reviews' token lists, unigrams and bigrams.
HASHED_COUNTS_CTE = f"""{CLEANED_CTE},
docs AS (SELECT review_id, overall, {token_list_sql("reviewText")} AS tokens FROM cleaned),
n_docs AS (SELECT count(*) AS n FROM cleaned),
uni_tokens AS (SELECT review_id, unnest(tokens) AS t FROM docs),
uni AS (SELECT review_id, {hashed_bucket_sql("t")} AS idx, CAST(count(*) AS DOUBLE) AS value
        FROM uni_tokens GROUP BY 1, 2),
bi_tokens AS (SELECT review_id, unnest({bigrams_sql("tokens")}) AS t FROM docs),
bi AS (SELECT review_id, 20000 + {hashed_bucket_sql("t")} AS idx, CAST(count(*) AS DOUBLE) AS value
       FROM bi_tokens GROUP BY 1, 2)"""
