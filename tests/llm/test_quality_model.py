"""The quality score on held-out texts, which are made up for the tests."""

import random

from reviewlab.llm.quality_model import fit_quality_model, score_quality

DOCS = "doc_id bigint, text string, n_chars int, score string, words string"


def made_up_texts(n):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(n):
        good = i % 4 > 0
        words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 80))]
        text = " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text, len(text), "x", "y"))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_texts_are_told_apart(documents):
    rows, labels = made_up_texts(240)
    odd = [(900, None, None, "x", "y"), (901, "", 0, "x", "y"), (902, "word " * 30_000, -5, "x", "y"), (0, rows[0][1], 3, "x", "y")]
    labels += [(1, 1), (2, None), (3, 7), (None, 1), (5000, 0)]
    docs = documents(rows + odd, DOCS)
    model = fit_quality_model(docs, documents(labels, "doc_id bigint, quality int").where("doc_id < 160"))
    found = score_quality(docs, model, ["doc_id", "words"]).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in found if 160 <= r["doc_id"] < 240]
    assert sum(right) >= 0.95 * len(right)


def test_without_examples_of_both_classes(documents):
    docs = documents(made_up_texts(5)[0], DOCS)
    labels = documents([(0, 1), (1, 1)], "doc_id bigint, quality int")
    assert fit_quality_model(docs, labels) == 1.0 and fit_quality_model(docs, labels.where("false")) == 0.5
    assert {r["score"] for r in score_quality(docs, 0.5, ["doc_id"]).collect()} == {0.5}
    assert score_quality(docs.where("false"), 0.5, ["doc_id"]).isEmpty()
