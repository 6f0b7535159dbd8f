"""Line removal against a plain count of sites."""

import random

from reviewlab.llm.site_spread import drop_widespread_lines, remove_widespread_lines

SCHEMA = "doc_id bigint, text string, source string, n_removed_lines string, row string"


def test_removal_matches_a_plain_count(documents):
    rng = random.Random(4)
    lines = [f"line number {i}" for i in range(60)]
    rows = [(i, "\n".join(rng.choices(lines[: rng.choice([5, 60])], k=rng.randint(0, 12))), f"site{rng.randrange(14)}", "x", "y") for i in range(200)]
    rows += [(500 + i, "only on one site", "site1", "x", "y") for i in range(50)]
    sites, owner = {}, {}
    for doc_id, text, source, *_ in rows:
        for line in filter(None, text.split("\n")):
            sites.setdefault(line, set()).add(source)
            owner[line] = min(doc_id, owner.get(line, doc_id))
    found = {r["doc_id"]: r for r in remove_widespread_lines(documents(rows, SCHEMA), min_sites=10).collect()}
    assert any(len(s) == 9 for s in sites.values()) and any(len(s) == 10 for s in sites.values())
    for doc_id, text, *_ in rows:
        left = [x for x in text.split("\n") if not x or len(sites[x]) < 10 or owner[x] == doc_id]
        assert found[doc_id]["text"] == "\n".join(left) and found[doc_id]["n_removed_lines"] == len(text.split("\n")) - len(left)


def test_columns_with_names_of_its_own_stay(documents):
    rows = [(i, "shared by all", f"site{i}", f"a{i}", f"b{i}") for i in range(12)]
    kept = drop_widespread_lines(documents(rows, SCHEMA))
    assert [tuple(r) for r in kept.collect()] == [rows[0]]
    assert drop_widespread_lines(documents([], SCHEMA)).isEmpty()
