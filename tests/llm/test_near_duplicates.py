import itertools
import random
import re

from reviewlab.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def shingle_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    of = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        same_id = rows[i][0] == rows[j][0] and a and b
        if a and b and 100 * len(a & b) >= 75 * len(a | b) or same_id:
            old, new = of[j], of[i]
            of = [new if x == old else x for x in of]
    return [min(rows[k][0] for k in range(len(rows)) if of[k] == of[i]) for i in range(len(rows))], [len(s) for s in sets]


def made_up_corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(100, None), (101, ""), (102, " \n\t"), (103, "one two"), (104, "ONE two"), (105, "one two three")]
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(40, 200))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((200 + len(rows), " ".join(copy)))
    rows.append((7, rows[-1][1]))
    return rows


def test_classes_match_brute_force(documents):
    rows = made_up_corpus()
    expected, sizes = brute_force(rows)
    found = {r["doc_id"]: r for r in near_duplicate_classes(documents(rows)).collect()}
    assert len(found) == len(rows)
    for (doc_id, _), component, size in zip(rows, expected, sizes, strict=True):
        assert (found[doc_id]["component_id"], found[doc_id]["n_shingles"]) == (component, size)
        assert found[doc_id]["kept"] == (component == doc_id)


def test_one_document_of_each_group_stays_with_its_columns(documents):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "a"), (2, text + " more", "b"), (3, "something else", "c"), (None, "no id here", "d")]
    kept = drop_near_duplicates(documents(rows, "doc_id bigint, text string, component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r["component_id"] for r in kept.collect()) == ["a", "c", "d"]


def test_empty_table(documents):
    assert near_duplicate_classes(documents([])).count() == 0


def test_no_text_is_lost_under_repeated_ids(documents):
    a, b = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    kept = drop_near_duplicates(documents([(3, b), (7, b), (7, a), (9, a), (None, a), (None, None), (5, "")])).collect()
    assert sorted(r["text"] or "" for r in kept) == ["", "", a, b]


def test_large_groups_around_one_text_match_brute_force(documents):
    # Copies with many edits, some of them cut short: similar to some others, but not to the text in their middle.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(160):
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 3, 4, 5, 6])):
            copy[at] = rng.choice("xyz")
        rows.append((i, " ".join(copy[: rng.choice([120, 120, 80, 78])])))
    expected, _ = brute_force(rows)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(documents(rows)).collect()}
    assert [found[i] for i, _ in rows] == expected
