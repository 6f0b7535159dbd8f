"""Tokenisers and cleaners on small hand-worked texts, including awkward ones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions import text as X
from reviewlab.functions.words import DOMAIN_WORDS, STOP_WORDS
from reviewlab.operators import cleaning, prepare
from reviewlab.operators.lemmas import lemma_table
from reviewlab.plans import text
from reviewlab.plans.common import reviews_once

CASES = [
    ("Don't buy: café_2 3.5mm!", ["don", "t", "buy", "caf", "_2", "3", "5mm"], ["dont", "buy", "cafe", "mm"]),
    ('He said "great" {ok} " {|} 100%', ["he", "said", "great", "ok", "100"], ["he", "said", '"great"', "{ok}"]),
    ("Well-made\nlights  work\twell", ["well", "made", "lights", "work", "well"], ["wellmade", "lights", "work\twell"]),
    ("Straße ﬁne", ["stra", "e", "ne"], ["strae", "fine"]),
    ("?!", [], []),
    ("", [], []),
]


@pytest.fixture(scope="module")
def texts(spark):
    schema = T.StructType([T.StructField("review_id", T.LongType()), T.StructField("reviewText", T.StringType())])
    return spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], schema)


def _by_id(df, col):
    return {r["review_id"]: list(r[col]) for r in df.collect()}


def test_regex_tokens(texts):
    got = _by_id(texts.select("review_id", X.word_tokens("reviewText").alias("t")), "t")
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_notebook_tokens_before_stop_words(texts):
    toks = X.strip_punctuation(X.space_tokens(X.ascii_fold("reviewText")))
    got = _by_id(texts.select("review_id", toks.alias("t")), "t")
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


def test_ascii_fold_examples(spark):
    # Made-up strings with accents, a ligature, emoji and invisible spaces.
    texts = ["caf\u00e9", "\ufb01", "\u00df\U0001F600\u200b\u201cx\u201d", "plain\tASCII\n", "a\u00a0b"]
    df = spark.createDataFrame([(t,) for t in texts], ["t"])
    got = [r[0] for r in df.select(X.ascii_fold("t")).collect()]
    # NFKD turns a no-break space into a plain space, which is ASCII and stays.
    assert got == ["cafe", "fi", "x", "plain\tASCII\n", "a b"]


def test_space_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([("a  b",), ("   ",), ("",), ("x\ny",)], ["t"])
    got = [list(r[0]) for r in df.select(X.space_tokens("t")).collect()]
    assert got == [["a", "", "b"], ["", "", "", ""], [""], ["x", "y"]]


def test_stop_words_keep_order_and_repeats(spark):
    assert len(STOP_WORDS) == 153 and len(set(STOP_WORDS)) == 153
    assert "would" not in STOP_WORDS and "doesn" in STOP_WORDS and "not" in STOP_WORDS
    df = spark.createDataFrame([(["the", "drill", "is", "not", "drill", "would"],)], ["t"])
    assert list(df.select(X.remove_stopwords("t")).first()[0]) == ["drill", "drill", "would"]


@pytest.mark.parametrize(
    "tokens, bigrams, appended, retokenized",
    [
        (["aa", "bb", "cc"], ["aa bb", "bb cc"], ["aa", "bb", "cc", "aa-bb", "bb-cc"],
         ["aa", "bb", "cc", "aa", "bb", "bb", "cc"]),
        (["aa"], [], ["aa"], ["aa"]),
        ([], [], [], []),
    ],
)
def test_ngrams(spark, tokens, bigrams, appended, retokenized):
    schema = T.StructType([T.StructField("t", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame([(tokens,)], schema)
    row = df.select(
        X.ngrams("t", 2, " ").alias("a"), X.append_ngrams("t", 2).alias("b"),
        X.retokenize_words(X.append_ngrams("t", 2)).alias("c"), X.append_ngrams("t", 1).alias("d"),
    ).first()
    assert list(row["a"]) == bigrams
    assert list(row["b"]) == appended
    assert list(row["c"]) == retokenized
    assert list(row["d"]) == tokens


def test_trigrams(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],)], ["t"])
    assert list(df.select(X.ngrams("t", 3, "_")).first()[0]) == ["a_b_c", "b_c_d"]


@pytest.fixture(scope="module")
def lemmas(spark):
    lexicon = spark.createDataFrame(
        [(w,) for w in "battery blade box feeling foot light refund tool glass".split()], ["lemma"]
    )
    irregular = spark.createDataFrame([("feet", "foot")], ["form", "lemma"])
    return lemma_table(lexicon, irregular)


def test_lemma_table(lemmas):
    table = {r["form"]: r["lemma"] for r in lemmas.collect()}
    assert table["batteries"] == "battery"
    assert table["boxes"] == "box"
    assert table["tools"] == "tool"
    assert table["feet"] == "foot"
    assert table["glasses"] == "glass"
    assert "broke" not in table and "tool" not in table


def test_full_cleaner(spark, lemmas):
    schema = T.StructType([T.StructField("review_id", T.LongType()), T.StructField("reviewText", T.StringType())])
    rows = [
        (1, "Don't buy: café_2 3.5mm!"),
        (2, "Well-made\nlights  work\twell"),
        (3, "Terrible blades, broke quickly, wanted refunds. Batteries and feet"),
        (4, ""),
        (5, "the the the"),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r["review_id"]: list(r["tokens"]) for r in cleaning.clean_text(df, lemmas).collect()}
    assert got[1] == ["dont", "buy", "cafe", "mm"]
    assert got[2] == ["wellmade", "work\twell"]
    assert got[3] == ["terrible", "blade", "broke", "quickly", "wanted", "refund", "battery", "foot"]
    assert got[4] == [] and got[5] == []
    bags = {r["review_id"]: list(r["bow_tokens"]) for r in cleaning.bag_of_words(df, lemmas).collect()}
    assert bags[2] == ["wellmade", "work\twell", "wellmade-work\twell"]
    assert bags[4] == []


def test_lemmatize_keeps_other_columns_and_empty_rows(spark, lemmas):
    schema = T.StructType([
        T.StructField("review_id", T.LongType()), T.StructField("x", T.StringType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
    ])
    df = spark.createDataFrame([(1, "a", ["tools", "tools", "x"]), (2, "b", []), (3, "c", None)], schema)
    from reviewlab.operators.lemmas import lemmatize

    got = {r["review_id"]: (r["x"], list(r["tokens"])) for r in lemmatize(df, "review_id", "tokens", lemmas).collect()}
    assert got == {1: ("a", ["tool", "tool", "x"]), 2: ("b", []), 3: ("c", [])}


def test_lemmatize_leaves_tokens_in_their_rows(spark, lemmas, monkeypatch):
    from reviewlab.operators import lemmas as L

    df = spark.createDataFrame([(1, ["tools", "mine", "x"]), (2, ["tool", "mine"])], "review_id long, tokens array<string>")
    found = L.lemmatize(df, "review_id", "tokens", lemmas, drop=("mine",), regroup=False)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Generate", "Sort"))
    want = {1: ["tool", "x"], 2: ["tool"]}
    assert {r["review_id"]: list(r["tokens"]) for r in found.collect()} == want
    monkeypatch.setattr(L, "MAX_SENT_LEMMA_ROWS", 0)
    joined = L.lemmatize(df, "review_id", "tokens", lemmas, drop=("mine",), regroup=False)
    assert {r["review_id"]: list(r["tokens"]) for r in joined.collect()} == want


def test_ascii_fold_matches_python_on_real_texts(spark, sf001):
    import unicodedata

    df = spark.read.parquet(f"{sf001}/product_reviews.parquet").where(F.col("reviewText").isNotNull())
    rows = df.select("reviewText", X.ascii_fold("reviewText").alias("f")).collect()
    for r in rows:
        want = unicodedata.normalize("NFKD", r["reviewText"]).encode("ascii", "ignore").decode("ascii")
        assert r["f"] == want


def test_stop_list_can_keep_negations(spark):
    words = X.stop_words_keeping()
    assert "not" not in words and "doesn" not in words and "the" in words
    df = spark.createDataFrame([(["the", "drill", "does", "not", "work"],)], ["t"])
    assert list(df.select(X.remove_stopwords("t", words)).first()[0]) == ["drill", "not", "work"]


@pytest.mark.parametrize("min_share", [0.01, 0.2])
def test_proposed_domain_words_match_a_plain_count(spark, sf0001, min_share):
    reviews = prepare.with_signed_sentiment(reviews_once(spark, sf0001, ["overall", "reviewText", "verified"]))
    reviews = reviews.where("verified and overall is not null and reviewText is not null").select("review_id", "sentiment")
    rows = reviews.join(text.lemmatize_tokens_job(spark, sf0001), "review_id").collect()
    sizes = Counter(r["sentiment"] for r in rows)
    uses = Counter((term, r["sentiment"]) for r in rows for term in set(r["tokens"]))
    shares = {term: [uses[term, c] / sizes[c] for c in (-1, 0, 1)] for term, _ in uses}
    want = {term: s for term, s in shares.items() if min(s) >= min_share}
    got = {r["term"]: r for r in text.propose_domain_words_job(spark, sf0001, min_share).collect()}
    assert want and set(got) == set(want)
    for term, s in want.items():
        row = got[term]
        assert [row["negative_share"], row["neutral_share"], row["positive_share"]] == pytest.approx(s)
        assert row["spread"] == pytest.approx(max(s) / min(s)) and row["listed"] == (term in DOMAIN_WORDS)
