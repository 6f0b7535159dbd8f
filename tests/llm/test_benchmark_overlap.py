"""Benchmark passages at the borders of texts, short items, and a comparison with plain edit distances."""

import random

import numpy as np

from reviewlab.llm.benchmark_overlap import Segments, banded_alignment, benchmark_matches, drop_contaminated, folded


def prose(rng, n):
    return "".join(" " if i % 7 == 6 else rng.choice("abcdefghilmnoprstu") for i in range(n))


def nearest_place(pattern, text):
    """The fewest edits that turn ``pattern`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(pattern, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_alignment_matches_plain_edit_distances_at_both_ends():
    rng = random.Random(6)
    for trial in range(200):
        pattern = prose(rng, 60)
        edited = list(pattern)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice([[], ["z"], [edited[at], "z"]])
        before, after = rng.choice([("", prose(rng, 30)), (prose(rng, 30), ""), ("", "")])
        text = before + "".join(edited) + after
        hit = banded_alignment(folded(pattern)[0], folded(text)[0], len(before) - 3, 7, 3)
        least = nearest_place(pattern, text)
        assert hit is not None and hit[0] == least and 0 <= hit[1] < hit[2] <= len(text), trial


def test_passages_at_the_borders_of_documents(documents):
    rng = random.Random(9)
    items = [(k, prose(rng, 230)) for k in range(40)]
    rows = []
    for k, text in items:
        cut = text[:-1] if k % 2 else text[1:]
        rows.append((k, cut + " " + prose(rng, 200) if k % 4 < 2 else prose(rng, 200) + " " + cut))
        rows.append((100 + k, text[: rng.randint(215, 229)]))
    found = benchmark_matches(documents(rows), documents(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, k) for k in range(40) for d in (k, 100 + k)}


def test_short_items(documents):
    items = documents([(1, "Name the capital."), (2, "Why?"), (3, "  "), (None, "no id")], "item_id bigint, text string")
    rows = [(1, "First: name the capital, then go on."), (2, "Name a capital."), (3, " why "), (4, "Why not?"), (5, "WHY"), (6, " "), (7, None)]
    found = {(r["doc_id"], r["item_id"], r["start"], r["end"]) for r in benchmark_matches(documents(rows), items).collect()}
    assert found == {(1, 1, 7, 23), (3, 2, 1, 4), (5, 2, 0, 3)}
    assert benchmark_matches(documents([]), items).isEmpty() and benchmark_matches(documents(rows), items.where("false")).isEmpty()


def test_contaminated_rows_go_whatever_their_id(documents):
    rng = random.Random(3)
    item = prose(rng, 200)
    own = [prose(rng, 300) for _ in range(3)]
    rows = [(None, own[0] + item, "a"), (7, item + own[1], "b"), (7, own[2], "c"), (None, None, "d"), (8, "", "e"), (9, own[0] * 2000 + item, "f")]
    kept = drop_contaminated(documents(rows, "doc_id bigint, text string, leaking_text string"), documents([(1, item)], "item_id bigint, text string"))
    assert sorted(r["leaking_text"] for r in kept.collect()) == ["c", "d", "e"]


def test_segments_cover_whole_items():
    segments = Segments([(1, "x" * 5), (2, "ab cd " * 100)])
    assert sum(map(len, segments.codes)) > 599 and list(segments.whole.values()) == [[1]] and np.all(segments.least >= 1)
