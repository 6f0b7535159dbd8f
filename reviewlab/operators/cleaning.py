"""The notebook's text cleaner and bag of words, as DataFrame transformations.

Order: fold to ASCII, split at spaces, strip punctuation, drop stop words,
lemmatise nouns, drop the domain words common to all classes, then append
hyphen-joined bigrams.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from reviewlab.functions.text import append_ngrams, pre_lemma_tokens
from reviewlab.functions.words import DOMAIN_WORDS, STOP_WORDS
from reviewlab.operators.lemmas import lemmatize


def clean_text(
    docs: DataFrame,
    lemmas: DataFrame,
    key: str = "review_id",
    text_col: str = "reviewText",
    out_col: str = "tokens",
    stop_words: Iterable[str] = STOP_WORDS,
    domain_words: Iterable[str] = DOMAIN_WORDS,
    fold: bool = True,
    regroup: bool = True,
) -> DataFrame:
    """Add ``out_col``: the fully cleaned tokens of ``text_col``; other columns are kept.

    ``lemmas`` is a form-to-lemma table from :func:`reviewlab.operators.lemmas.lemma_table`.
    Pass ``fold=False`` when ``text_col`` is already ASCII-folded. Folding
    before a per-review dedupe lets the regrouping after lemmatising reuse
    the dedupe's partitioning (a Python UDF step hides it from the planner).
    """
    pre = docs.withColumn(out_col, pre_lemma_tokens(text_col, stop_words, fold))
    return lemmatize(pre, key, out_col, lemmas, drop=tuple(domain_words), regroup=regroup)


def bag_of_words(
    docs: DataFrame,
    lemmas: DataFrame,
    n: int = 2,
    key: str = "review_id",
    text_col: str = "reviewText",
    out_col: str = "bow_tokens",
    domain_words: Iterable[str] = DOMAIN_WORDS,
    fold: bool = True,
    regroup: bool = True,
) -> DataFrame:
    """Add ``out_col``: cleaned tokens followed by their hyphen-joined n-grams."""
    cleaned = clean_text(docs, lemmas, key, text_col, "_clean", domain_words=domain_words, fold=fold, regroup=regroup)
    return cleaned.withColumn(out_col, append_ngrams("_clean", n)).drop("_clean")


def with_lemmas(
    docs: DataFrame, lemmas: DataFrame, key: str = "review_id", text_col: str = "reviewText",
    out_col: str = "tokens", fold: bool = True, regroup: bool = True,
) -> DataFrame:
    """Cleaned tokens up to lemmatising, domain words still present."""
    return clean_text(docs, lemmas, key, text_col, out_col, domain_words=(), fold=fold, regroup=regroup)


def pre_lemma(docs: DataFrame, text_col: str = "reviewText", out_col: str = "tokens") -> DataFrame:
    return docs.withColumn(out_col, pre_lemma_tokens(text_col))

