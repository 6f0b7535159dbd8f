"""Line-first cleaning: bad lines go before documents are judged.

Each line is tested on its own: menus and tables cut up by separators, lines
sprinkled with symbols, shouted lines and web-page boilerplate fail. Its
neighbours tell the rest: fragments without closing punctuation fail among
properly punctuated lines, and so do runs of short ones, which are menus and
link lists with one entry per line. Failing lines are removed. A document is rejected when that costs it too much of its text,
when fewer than 50 words were there to begin with, or when more than half of
its words sit in repeated three-word phrases.

Everything is a column expression on the document's own row, so the job is a
single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_REMOVED_PERCENT = 50
MIN_ENTRIES = 3
ENTRY_WORDS = 8
WRAPPED_ENTRY_WORDS = 4
UNSPACED_ENTRY_CHARS = 10

FILLED = r"[^\x20\x09-\x0D]"
#: The end of a line that closes a sentence or part of one, quotes and brackets included.
CLOSED = r"""[.!?:;,\u2026\u3002\uFF01\uFF1F\uFF1A\uFF1B\uFF0C\u3001\u061F\u060C\u06D4\u0964]["'*_)\]}\p{Pf}\p{Pi}\p{Pe}]*[\x20\x09-\x0D]*$"""
#: A sentence that ends before the line does.
SENTENCE_END = r"""\p{L}{2}["')\]\p{Pf}]*[.!?\u2026]["')\]\p{Pf}]*[\x20\x09]|[\u3002\uFF01\uFF1F\u061F\u06D4\u0964]"""
#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: Phrases of web-page furniture, in lower case.
BOILERPLATE = [
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "follow us on",
    "log in to", "lorem ipsum", "privacy policy", "read more", "share this", "sign up for", "subscribe to our",
    "terms of use",
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word phrase that occurs at least twice in the text."""

    def covered(grams: Column) -> Column:
        again = F.transform(
            grams,
            lambda g, i: F.when(
                (F.get(grams, i - 1)["code"] == g["code"]) | (F.get(grams, i + 1)["code"] == g["code"]), g["at"]
            ),
        )
        starts = F.array_sort(F.filter(again, lambda at: at.isNotNull()))
        nothing = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            nothing,
            lambda so_far, at: F.struct(
                (so_far["n"] + at + 3 - F.greatest(at, so_far["end"])).alias("n"), (at + 3).alias("end")
            ),
            lambda so_far: so_far["n"],
        )

    def phrases(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )

    def count(codes: Column) -> Column:
        placed = F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("at")))
        # Most texts repeat nothing, which is cheaper to see than to sort out.
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), F.lit(0).cast("bigint")).otherwise(
            _let(F.array_sort(placed), covered)
        )

    return _let(words, lambda w: F.when(F.size(w) > 3, _let(phrases(w), count)).otherwise(F.lit(0).cast("bigint")))


def _shouted(line: Column) -> Column:
    """Whether more than half of 20 or more letters are capitals, or all letters of 20 or more characters."""
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    # With a majority of capitals, two of them follow each other; most lines have no such pair and need no counting.
    return (
        (F.length(line) >= 20)
        & line.rlike(r"\p{Lu}\P{L}*+\p{Lu}")
        & (capitals * 2 > letters)
        & ((letters >= 20) | (capitals == letters))
    )


def line_passes(line: Column) -> Column:
    """Whether one line reads as text. Blank lines pass.

    A line fails with more than one symbol in 30 characters, when most of its
    letters are capitals, or when it is short and holds a phrase of web-page
    furniture.
    """
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    furniture = F.when(F.length(line) <= 120, F.lower(line).rlike("|".join(BOILERPLATE))).otherwise(F.lit(False))
    # Most lines have no symbol, which is cheaper to see than to count.
    noisy = line.rlike(f"[{SYMBOLS}]") & (symbols * 30 > F.length(line))
    return ~noisy & ~_shouted(line) & ~furniture


def _is_fragment(line: Column) -> Column:
    """Whether a line neither ends with closing punctuation nor holds a whole sentence."""
    end = F.substring(F.rtrim(line), -6, 6)
    return ~end.rlike(CLOSED) & ~line.rlike(SENTENCE_END)


def _is_entry(line: Column) -> Column:
    """Whether a fragment is as short as the entries of menus and link lists.

    Lines of wrapped prose mostly begin in lower case, so fewer words are
    allowed there.
    """
    words = F.size(words_of(line))
    return (
        (words <= ENTRY_WORDS)
        & ((words <= WRAPPED_ENTRY_WORDS) | ~line.rlike(r"^[\x20\x09]*\p{Ll}"))
        & ((F.length(line) <= UNSPACED_ENTRY_CHARS) | ~line.rlike(UNSPACED))
    )


def passing_lines(lines: Column) -> Column:
    """The lines that read as text, by themselves and beside their neighbours; blank lines stay.

    Fragments fail where more than half of the filled lines are none, and
    wherever at least three short ones follow each other, blank lines aside.
    """

    def failing(filled: Column) -> Column:
        def entry(i: Column) -> Column:
            return F.coalesce(F.get(filled, i)["kind"] == 2, F.lit(False))

        def in_run(i: Column) -> Column:
            runs = [[entry(i + k) for k in range(first, first + MIN_ENTRIES)] for first in range(1 - MIN_ENTRIES, 1)]
            return reduce(or_, [reduce(and_, run) for run in runs])

        def bad(fragments: Column) -> Column:
            punctuated = fragments * 2 < F.size(filled)
            return F.filter(filled, lambda x, i: ~x["passes"] | ((x["kind"] > 0) & (punctuated | in_run(i))))

        return F.transform(_let(F.size(F.filter(filled, lambda x: x["kind"] > 0)), bad), lambda x: x["at"])

    def judged(line: Column, at: Column) -> Column:
        kind = F.when(~_is_fragment(line), 0).when(_is_entry(line), 2).otherwise(1)
        return F.when(line.rlike(FILLED), F.struct(at.alias("at"), line_passes(line).alias("passes"), kind.alias("kind")))

    def kept(all_lines: Column) -> Column:
        filled = F.filter(F.transform(all_lines, judged), lambda x: x.isNotNull())
        good = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), _let(filled, failing))
        return F.transform(good, lambda i: F.get(all_lines, i))

    return _let(lines, kept)


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, the cleaned text and the verdict to every document.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    clean_text, removed_percent, base_failed and kept. A null text counts as
    empty: it has no words, so it fails. Columns of these names are replaced;
    all others pass through.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.split(value, "\n")
    filled = F.filter(lines, lambda line: line.rlike(FILLED))
    solid = F.translate(value, " \t\n\x0b\f\r", "")
    measured = docs.withColumn(
        "_measures",
        F.struct(
            _let(words_of(value), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again"))).alias("words"),
            F.length(solid).alias("chars"),
            (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).alias("symbols"),
            _let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("dup_lines"),
            F.array_join(passing_lines(lines), "\n").alias("clean"),
        ),
    )
    m = F.col("_measures")
    n_words, again = m["words"]["n"].cast("bigint"), m["words"]["again"].cast("bigint")
    left = F.length(F.translate(m["clean"], " \t\n\x0b\f\r", ""))
    failed = (n_words < MIN_WORDS) | (again * 100 > n_words * MAX_REPEATED_PERCENT)
    removed = F.when(m["chars"] > 0, (m["chars"] - left) * 100.0 / m["chars"]).otherwise(F.lit(0.0))
    return measured.withColumns(
        {
            "n_words": n_words,
            "word_chars": m["chars"].cast("bigint"),
            "n_symbols": m["symbols"].cast("bigint"),
            "n_dup_lines": m["dup_lines"].cast("bigint"),
            "n_repeat_words": again,
            "clean_text": m["clean"],
            "removed_percent": removed,
            "base_failed": failed,
            "kept": ~failed & (removed <= MAX_REMOVED_PERCENT),
        }
    ).drop("_measures")


def document_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_percent"
    )


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The accepted documents, with their failing lines removed and ``n_chars`` brought up to date."""
    judged = clean_lines(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")))
    changed = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.where("kept").select(
        *[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]
    )
