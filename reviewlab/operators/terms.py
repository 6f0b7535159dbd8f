"""Terms and phrases that mark one group of reviews: by how often its reviews have them, or by a model's weights.

Every review counts a term once, however often it repeats it. Counts are
exact and combine map-side; the last step keeps the best few of each group
before rows move to the group's task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.text import ngrams, remove_stopwords, word_tokens
from reviewlab.operators.features import vector_entries


def best_ranked(rows: DataFrame, group: str, score: str, name: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the largest ``score``, ties by ``name``, ranked from 1."""
    order = Window.partitionBy(group).orderBy(F.desc(score), F.col(name))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def class_phrases(labelled: DataFrame, classes: Sequence[float], lengths: Sequence[int] = (2, 3), k: int = 50) -> DataFrame:
    """The ``k`` phrases per class whose share of its reviews exceeds that of every other class most.

    ``labelled`` has ``label`` and ``reviewText``. A phrase is a run of
    adjacent words, stop words included, since 'would not' and 'would have'
    differ in nothing else.
    """
    reviews = dict.fromkeys(classes, 0) | {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    words = labelled.select("label", word_tokens("reviewText").alias("words"))
    phrases = F.array_distinct(F.concat(*[ngrams("words", n) for n in lengths]))
    n_with = {c: F.count_if(F.col("label") == c).alias(f"n{i}") for i, c in enumerate(classes)}
    counts = words.select("label", F.explode(phrases).alias("phrase")).groupBy("phrase").agg(*n_with.values())
    share = {c: F.col(f"n{i}") / F.lit(float(max(reviews[c], 1))) for i, c in enumerate(classes)}
    per_class = []
    for i, c in enumerate(classes):
        others = F.array_max(F.array(F.lit(0.0), *[share[o] for o in classes if o != c]))
        per_class.append(
            F.struct(
                F.lit(c).alias("label"), F.col(f"n{i}").alias("n"), share[c].alias("share"),
                F.round(share[c] - others, 9).alias("lead"),
            )
        )
    # A phrase can lead in one class only, so the filter leaves at most one row for each.
    leading = counts.select("phrase", F.explode(F.filter(F.array(*per_class), lambda s: s["lead"] > 0)).alias("c"))
    top = best_ranked(leading.select("phrase", "c.*"), "label", "lead", "phrase", k)
    return top.select("label", "rank", "phrase", "n", "share", "lead")


def group_terms(reviews: DataFrame, group: str = "asin", min_reviews: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` terms per group that its reviews contain more often than the reviews of all other groups.

    ``reviews`` has ``group`` and ``reviewText``. Groups with fewer than
    ``min_reviews`` reviews are not listed but count among the others.
    """
    sizes = reviews.groupBy(group).agg(F.count("*").alias("n_group"))
    n_all = reviews.count()
    terms = F.array_distinct(remove_stopwords(word_tokens("reviewText")))
    counts = reviews.select(group, F.explode(terms).alias("term")).groupBy(group, "term").agg(F.count("*").alias("n"))
    totals = counts.groupBy("term").agg(F.sum("n").alias("n_total"))
    others = F.lit(n_all) - F.col("n_group")
    joined = counts.join(sizes.where(F.col("n_group") >= min_reviews), group).join(totals, "term").select(
        group, "term", "n", "n_group", (F.col("n") / F.col("n_group")).alias("share"),
        F.when(others > 0, (F.col("n_total") - F.col("n")) / others).otherwise(0.0).alias("other_share"),
    )
    scored = joined.withColumn("excess", F.round(F.col("share") - F.col("other_share"), 9))
    return best_ranked(scored.where("excess > 0"), group, "excess", "term", k)


def bucket_terms(term_counts: DataFrame, num_features: int) -> DataFrame:
    """What stands behind each hashed feature: ``idx, term, n_terms, term_share``.

    ``term_counts`` has ``term`` and ``score``. A bucket is named after its
    most frequent term, ties by term; ``term_share`` is that term's part of
    all occurrences, and more than one term means a collision.
    """
    hashing = HashingTF(numFeatures=num_features, inputCol="terms", outputCol="tf")
    hashed = vector_entries(hashing.transform(term_counts.withColumn("terms", F.array("term"))), "tf", ["term", "score"])
    buckets = hashed.groupBy("idx").agg(
        F.min(F.struct((-F.col("score")).alias("minus"), "term")).alias("top"),
        F.count("*").alias("n_terms"),
        F.sum("score").alias("total"),
    )
    return buckets.select("idx", "top.term", "n_terms", (-F.col("top.minus") / F.col("total")).alias("term_share"))


def driving_terms(model: PipelineModel, term_counts: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` hashed features per class with the largest weight in a saved logistic regression, by name.

    ``model`` must end in hashed single words without feature selection, so
    that a coefficient's position is its bucket. Buckets without terms are
    left out.
    """
    hashing = next(stage for stage in model.stages if isinstance(stage, HashingTF))
    coefficients = model.stages[-1].coefficientMatrix.toArray()
    if coefficients.shape[1] != hashing.getNumFeatures():
        raise ValueError("the model's features are not its hash buckets")
    cells = pd.DataFrame(
        [(i, float(label), float(w)) for label, row in enumerate(coefficients) for i, w in enumerate(row)],
        columns=["idx", "label", "weight"],
    )
    weights = term_counts.sparkSession.createDataFrame(cells, "idx int, label double, weight double")
    named = weights.join(bucket_terms(term_counts, hashing.getNumFeatures()), "idx")
    return best_ranked(named, "label", "weight", "idx", k).select(
        "label", "rank", "idx", "term", "n_terms", "term_share", "weight"
    )
