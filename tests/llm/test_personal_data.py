"""Personal data against plain patterns. All names, addresses and numbers are made up for the tests."""

import random
import re

from reviewlab.llm.personal_data import _around, base_spans, sanitise

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_spans_match_plain_patterns():
    rng = random.Random(12)
    for _ in range(20_000):
        text = "".join(rng.choices(["1", "25", "4111 1111 ", "1111", "@", ".", "a", "-", " ", "+", "(", "é", "0"], k=rng.randint(1, 14)))
        plain = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if passes(k, m[0])]
        assert base_spans(text) == sorted(plain), text


def test_words_around_a_span_are_whole_and_complete():
    rng = random.Random(13)
    for _ in range(300):
        words = ["".join(rng.choices("abcdef", k=rng.choice([4, 9, 300]))) for _ in range(30)]
        at = rng.randrange(31)
        before = " ".join(words[:at])
        text = before + " x@y.example " + " ".join(words[at:])
        start = len(before) + 1
        assert _around(text, start, start + 11) == sorted({*words[max(0, at - 10) : at], *words[at : at + 10]})


def test_revealing_words_are_named_after_what_they_reveal(documents):
    # "plumquat" is near one address in six texts and elsewhere in a few others, so it is replaced and not removed.
    rows = [(i, f"note {'abcdefgh'[i] * 4} plumquat writes from z1@mail.example today") for i in range(6)]
    rows += [(50 + i, f"the plumquat is a fruit {i}") for i in range(8)]
    rows += [(100 + i, f"people write letters today and every day number {i}") for i in range(90)]
    for most in (10, 0):
        found = {r["doc_id"]: r["clean_text"] for r in sanitise(documents(rows), most).collect()}
        assert found[50] == "the [email owner] is a fruit 0"


def test_empty_table_and_repeated_rows(documents):
    assert sanitise(documents([])).isEmpty()
    found = sanitise(documents([(1, "from 10.0.0.1 " * 20_000)] * 2)).collect()
    assert len(found) == 2 and found[0] == found[1] and len(found[0]["spans"]) == 20_000
