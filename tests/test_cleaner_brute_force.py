"""The notebook cleaner over every review at sf0.01, against a plain-Python reading of its rules."""

import unicodedata

import duckdb

from reviewlab.functions.words import DOMAIN_WORDS, NOUN_SUFFIX_RULES, PUNCTUATION, STOP_WORDS
from reviewlab.plans import text

STRIP = set(chr(c) for c in [0x21, *range(0x23, 0x27), *range(0x28, 0x61), 0x7C, 0x7E])


def _clean(t: str, lexicon: set, irregular: dict) -> list:
    folded = unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii")
    out = []
    for tok in folded.lower().replace("\n", " ").split(" "):
        tok = tok.replace("'", "")
        if tok in PUNCTUATION:
            continue
        tok = "".join(ch for ch in tok if ch not in STRIP)
        if not tok or tok in STOP_WORDS:
            continue
        if tok in irregular:
            lemma = irregular[tok]
        else:
            cands = [tok] + [tok[: len(tok) - len(e)] + r for e, r in NOUN_SUFFIX_RULES if tok.endswith(e)]
            found = sorted((len(c), c) for c in cands if c in lexicon)
            lemma = found[0][1] if found else tok
        if lemma not in DOMAIN_WORDS:
            out.append(lemma)
    return out


def test_clean_review_text_matches_rules(spark, sf001):
    lexicon = {r[0] for r in duckdb.sql(f"SELECT lemma FROM '{sf001}/noun_lemmas.parquet'").fetchall()}
    irregular = dict(duckdb.sql(f"SELECT form, lemma FROM '{sf001}/irregular_nouns.parquet'").fetchall())
    texts = dict(duckdb.sql(
        f"SELECT DISTINCT review_id, reviewText FROM '{sf001}/product_reviews.parquet' WHERE reviewText IS NOT NULL"
    ).fetchall())
    got = {r["review_id"]: list(r["tokens"]) for r in text.clean_review_text_job(spark, sf001).collect()}
    assert set(got) == set(texts)
    bad = [rid for rid, t in texts.items() if got[rid] != _clean(t, lexicon, irregular)]
    assert not bad, f"{len(bad)} reviews differ, e.g. {bad[:3]}"


def test_vocabulary_tfidf_matches_rules(spark, sf001):
    import math

    from reviewlab.plans import features

    lexicon = {r[0] for r in duckdb.sql(f"SELECT lemma FROM '{sf001}/noun_lemmas.parquet'").fetchall()}
    irregular = dict(duckdb.sql(f"SELECT form, lemma FROM '{sf001}/irregular_nouns.parquet'").fetchall())
    rows = duckdb.sql(
        f"SELECT DISTINCT review_id, reviewText FROM '{sf001}/product_reviews.parquet' "
        "WHERE verified AND overall IS NOT NULL AND reviewText IS NOT NULL"
    ).fetchall()
    bags = {}
    for rid, t in rows:
        toks = _clean(t, lexicon, irregular)
        bags[rid] = toks + [a + "-" + b for a, b in zip(toks, toks[1:])]
    n_docs = len(bags)
    df, tf = {}, {}
    for toks in bags.values():
        for term in set(toks):
            df[term] = df.get(term, 0) + 1
        for term in toks:
            tf[term] = tf.get(term, 0) + 1
    kept = sorted((t for t in df if 2 <= df[t] <= n_docs), key=lambda t: (-tf[t], t))[:50_000]
    vocab = sorted(kept)
    got_vocab = features.build_vocabulary_job(spark, sf001).orderBy("idx").collect()
    assert [r["term"] for r in got_vocab] == vocab
    assert [(r["df"], r["tf"]) for r in got_vocab] == [(df[t], tf[t]) for t in vocab]

    want = {}
    vset = set(vocab)
    for rid, toks in bags.items():
        counts = {}
        for term in toks:
            if term in vset:
                counts[term] = counts.get(term, 0) + 1
        w = {t: n * (math.log((1 + n_docs) / (1 + df[t])) + 1) for t, n in counts.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            want[(rid, t)] = v / norm
    got = {(r["review_id"], r["term"]): r["value"] for r in features.tfidf_vocabulary_features_job(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_vocabulary_drift_matches_rules(spark, sf001):
    import datetime

    from reviewlab.plans import features

    lexicon = {r[0] for r in duckdb.sql(f"SELECT lemma FROM '{sf001}/noun_lemmas.parquet'").fetchall()}
    irregular = dict(duckdb.sql(f"SELECT form, lemma FROM '{sf001}/irregular_nouns.parquet'").fetchall())
    rows = duckdb.sql(
        f"SELECT DISTINCT review_id, reviewText, unixReviewTime FROM '{sf001}/product_reviews.parquet' "
        "WHERE verified AND overall IS NOT NULL AND reviewText IS NOT NULL"
    ).fetchall()
    docs, used = {}, {}
    for rid, t, ts in rows:
        year = datetime.datetime.fromtimestamp(ts, datetime.timezone.utc).year
        toks = _clean(t, lexicon, irregular)
        terms = set(toks + [a + "-" + b for a, b in zip(toks, toks[1:])])
        docs[year] = docs.get(year, 0) + 1
        for term in terms:
            used[(year, term)] = used.get((year, term), 0) + 1
    want = []
    for year in sorted(docs):
        if year - 1 not in docs:
            continue
        terms = {t for (y, t) in used if y in (year, year - 1)}
        scored = []
        for term in terms:
            n, p = used.get((year, term), 0), used.get((year - 1, term), 0)
            scored.append((n / docs[year] - p / docs[year - 1], term))
        scored.sort(key=lambda x: (-abs(x[0]), x[1]))
        want += [(year, i + 1, term, round(ch, 9)) for i, (ch, term) in enumerate(scored[:20])]
    got = [(r["year"], r["rank"], r["term"], round(r["change"], 9))
           for r in features.vocabulary_drift_job(spark, sf001).collect()]
    assert sorted(got) == sorted(want)
