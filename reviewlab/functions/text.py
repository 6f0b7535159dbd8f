"""Column expressions for tokenising and cleaning review text.

Everything except :func:`ascii_fold` is a built-in Spark SQL expression, so
it runs inside the JVM and keeps the plan in whole-stage code generation
where Spark allows. Each expression also exists as SQL text so that the
same definition can be stored inside a saved ``pyspark.ml`` pipeline
(``SQLTransformer``) and reused by streaming jobs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions.words import PUNCTUATION, STOP_WORDS, STRIP_CHARACTERS
from reviewlab.session import ship_package

# Maximal runs of ASCII letters, digits and '_' in lower-cased text. Java's
# \w is ASCII-only, so accented letters split words: "café" gives "caf".
WORD_PATTERN = "[a-z0-9_]+"
# The vectoriser's own token rule: runs of two or more word characters.
LONG_WORD_PATTERN = "[A-Za-z0-9_]{2,}"


def _sql_list(words: Iterable[str]) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def word_tokens_sql(text: str) -> str:
    """SQL for the cluster tokeniser: lower-case, then runs of word characters."""
    return f"regexp_extract_all(lower({text}), '{WORD_PATTERN}', 0)"


def drop_words_sql(tokens: str, words: Iterable[str]) -> str:
    """SQL that removes every token equal to one of ``words``, keeping order and repeats."""
    return f"filter({tokens}, t -> NOT t IN ({_sql_list(words)}))"


def filtered_tokens_sql(text: str, stop_words: Iterable[str] = STOP_WORDS) -> str:
    """SQL for the cluster token list: tokenise, then drop stop words."""
    return drop_words_sql(word_tokens_sql(text), stop_words)


def word_tokens(text: Column | str) -> Column:
    """Lower-case ``text`` and return its maximal runs of ASCII letters, digits and '_'."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), F.lit(0))


def drop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Remove tokens equal to any of ``words``; order and repeats of the rest are kept."""
    word_list = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(word_list))


def remove_stopwords(tokens: Column | str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    return drop_words(tokens, stop_words)


NEGATIONS = ("no", "nor", "not", "don", "aren", "couldn", "didn", "doesn", "hadn", "hasn", "haven", "isn",
             "mightn", "mustn", "needn", "shan", "shouldn", "wasn", "weren", "won", "wouldn")


def stop_words_keeping(keep: Iterable[str] = NEGATIONS, stop_words: Iterable[str] = STOP_WORDS) -> tuple[str, ...]:
    """The stop list without the words of ``keep``, for example to keep negations as features."""
    kept = set(keep)
    return tuple(w for w in stop_words if w not in kept)


def filtered_tokens(text: Column | str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """The cluster token list of a text: :func:`word_tokens` minus stop words."""
    return remove_stopwords(word_tokens(text), stop_words)


def _fold(value: str) -> str:
    if value.isascii():
        return value
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _ascii_fold_batch(text: pd.Series) -> pd.Series:
    return text.map(_fold, na_action="ignore")


def ascii_fold(text: Column | str) -> Column:
    """NFKD-normalise and delete every code point above 127.

    Spark has no Unicode normalisation function, so this is the one Arrow
    batch UDF of the library. ASCII texts pass through untouched.
    """
    ship_package()
    return _ascii_fold_batch(_col(text))


def space_tokens(folded: Column | str) -> Column:
    """Lower-case, turn newlines into spaces and cut at every single space.

    Empty pieces are kept: two spaces give an empty token. Tabs and carriage
    returns stay inside tokens.
    """
    return F.split(F.translate(F.lower(_col(folded)), "\n", " "), " ", -1)


def strip_punctuation(tokens: Column | str) -> Column:
    """Delete apostrophes, drop pure-punctuation tokens, delete symbols and digits, drop empties."""
    no_apostrophe = F.transform(_col(tokens), lambda t: F.regexp_replace(t, "'", ""))
    not_punctuation = F.filter(no_apostrophe, lambda t: ~F.lit(PUNCTUATION).contains(t))
    stripped = F.transform(not_punctuation, lambda t: F.regexp_replace(t, STRIP_CHARACTERS, ""))
    return F.filter(stripped, lambda t: F.length(t) > 0)


def pre_lemma_tokens(text: Column | str, stop_words: Iterable[str] = STOP_WORDS, fold: bool = True) -> Column:
    """The notebook cleaner up to lemmatising: fold, split at spaces, strip punctuation, drop stop words.

    Pass ``fold=False`` when ``text`` already went through :func:`ascii_fold`.
    """
    folded = ascii_fold(_col(text)) if fold else _col(text)
    return remove_stopwords(strip_punctuation(space_tokens(folded)), stop_words)


def ngrams(tokens: Column | str, n: int = 2, sep: str = " ") -> Column:
    """Each run of ``n`` adjacent tokens joined by ``sep``; empty when there are fewer than ``n``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    toks = _col(tokens)
    if n == 1:
        return toks
    # n shifted copies zipped together: element i holds tokens i .. i+n-1.
    # The token array is evaluated n times, not once per element.
    width = F.size(toks) - F.lit(n - 1)
    shifted = [F.slice(toks, F.lit(k + 1), width).alias(str(k)) for k in range(n)]
    grams = F.transform(
        F.arrays_zip(*shifted),
        lambda s: F.concat_ws(sep, *[s[str(k)] for k in range(n)]),
    )
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))


def append_ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Tokens followed by their hyphen-joined n-grams of order ``n``; ``n = 1`` changes nothing."""
    if n == 1:
        return _col(tokens)
    return F.concat(_col(tokens), ngrams(tokens, n, "-"))


def retokenize_words(tokens: Column | str) -> Column:
    """Join tokens with spaces and keep runs of two or more word characters.

    This is how a scikit-learn style vectoriser re-reads a staged token list:
    hyphenated bigrams fall apart into their words and one-letter words vanish.
    """
    return F.regexp_extract_all(F.array_join(_col(tokens), " "), F.lit(LONG_WORD_PATTERN), F.lit(0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
