"""Hash trees against a plain version that keeps every level in memory."""

import hashlib

from pyspark.sql import functions as F

from reviewlab.llm.merkle import append_nodes, fold, height, log_place, prove_records

SCHEMA = "group string, key bigint, digest string, received string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        last = out[-1]
        out.append([digest("".join(last[i : i + 3])) for i in range(0, len(last), 3)])
    return out


def test_every_node_lies_where_the_subtree_sizes_say():
    for n in (1, 2, 3, 4, 9, 10, 26, 27, 28, 81):
        leaves = [f"leaf{i}" for i in range(n)]
        log, all_levels = append_nodes(leaves, height(n)), levels(leaves)
        assert len(log) == sum(map(len, all_levels))
        for level, nodes in enumerate(all_levels):
            assert [log[log_place(level, i, n)] for i in range(len(nodes))] == nodes


def test_proofs_match_a_plain_tree(documents):
    sizes = {None: 1, "": 2, "b": 95, "a": 28, "é": 3}
    rows = [(g, 7 * i % 101, digest(f"{g}{i}"), None) for g, n in sizes.items() for i in range(n)]
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])]) for g in sizes}
    root = levels([trees[g][-1][0] for g in order])[-1][0]
    # Blocks of nine leaves make three storeys here.
    for storey in (2, 7):
        found = prove_records(documents(rows, SCHEMA), storey).withColumn("folded", fold(F.col("digest"), F.col("path"))).collect()
        assert len(found) == len(rows)
        for r in found:
            assert r["root"] == r["folded"] == root and r["subroot"] == trees[r["group"]][-1][0]
            beside = [x for step in r["path"] for x in (step["before"], step["after"]) if x]
            assert len(r["path"]) == len(trees[r["group"]]) - 1 + 2 and r["digest"] not in "".join(beside)


def test_a_changed_record_does_not_lead_to_the_root(documents):
    rows = [("s", i, digest(str(i)), digest("changed") if i == 4 else None) for i in range(10)] + [("s", 3, digest("3"), None)]
    found = prove_records(documents(rows, SCHEMA)).withColumn("folded", fold(F.coalesce("received", "digest"), F.col("path"))).collect()
    assert len(found) == 11 and [r["key"] for r in found if r["folded"] != r["root"]] == [4]


def test_empty_table(documents):
    assert prove_records(documents([], SCHEMA)).count() == 0
