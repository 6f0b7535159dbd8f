import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlab.llm.katz import TAIL_DISCOUNT, discounts, katz_scores
from reviewlab.llm.packing import pack, pack_documents, token_pieces


def katz_brute_force(rows, order):
    """(document scores, sums of the probabilities after each history), straight from the definition."""

    def runs(text, length):
        padded = ["<s>"] * (length - 1) + text
        return [tuple(padded[i : i + length]) for i in range(len(text))]

    tokens = {i: (t or "").lower().split() + ["</s>"] for i, t, _ in rows}
    train = [tokens[i] for i, _, held_out in rows if not held_out]
    counts = {k: Counter(r for t in train for r in runs(t, k)) for k in range(1, order + 1)}
    kept = {k: discounts(np.bincount([n for n in c.values() if n <= 6], minlength=7)[1:]) for k, c in counts.items()}
    histories, followers = Counter(), defaultdict(list)
    for c in counts.values():
        for run, n in c.items():
            histories[run[:-1]] += n
            followers[run[:-1]].append(run)

    def seen(run):
        n = counts[len(run)][run]
        return (n * kept[len(run)][n] if n <= 5 else n - TAIL_DISCOUNT) / histories[run[:-1]]

    free = 1 - sum(seen(r) for r in counts[1])
    weight = {h: (1 - sum(seen(r) for r in own)) / (1 - sum(seen(r[1:]) for r in own)) for h, own in followers.items() if h}

    def p(run):
        if run in counts[len(run)]:
            return seen(run)
        return free if len(run) == 1 else weight.get(run[:-1], 1.0) * p(run[1:])

    sums = [sum(p((*h, w)) for w in [*(r[0] for r in counts[1]), "never seen"]) for h in weight]
    return {i: sum(math.log10(p(r)) for r in runs(t, order)) for i, t in tokens.items()}, sums


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_katz_scores_match_the_definition(documents, order):
    rng = random.Random(4)
    words = [f"w{min(int(rng.expovariate(0.15)), 40)}" for _ in range(4000)]
    rows = [(i, " ".join(words[i * 40 : i * 40 + rng.randint(1, 40)]), i % 5 == 0) for i in range(100)]
    rows += [(200, None, False), (201, "", True), (202, "W1 unheard-of w2", True), (203, rows[1][1], True)]
    expected, sums = katz_brute_force(rows, order)
    assert all(abs(s - 1) < 1e-9 for s in sums)
    found = katz_scores(documents(rows, "doc_id bigint, text string, held_out boolean"), order=order).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["score"] == pytest.approx(expected[r["doc_id"]], abs=1e-8)


def test_katz_without_training_text(documents):
    assert katz_scores(documents([], "doc_id bigint, text string, held_out boolean")).count() == 0
    assert katz_scores(documents([(1, "a b", True)], "doc_id bigint, text string, held_out boolean")).first()["score"] == 0


def test_packed_documents_hold_the_tokenizer_ids(documents):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(6)
    texts = [None, "", "a", "don't  stop\n\n\n now ", "é\t \tb 日本 <|endoftext|>", "a <|endoftext|> b", "x<|endoftext|><|endoftext|>\n\n y <|endoftext", "x " * 3000]
    texts += ["".join(rng.choices(["the ", "cat, ", "\n", "  ", "Übung. ", "42 "], k=rng.randint(1, 900))) for _ in range(40)]
    rows = list(enumerate(texts))
    packed = pack_documents(documents(rows), folder).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024)))
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 1024
    assert token_pieces(documents([]), folder).count() == 0


def test_packing_comes_close_to_the_bound(documents):
    rng = random.Random(8)
    rows = [(i, 0, min(1024, int(rng.expovariate(1 / 300)) + 1)) for i in range(4000)]
    packed = pack(documents(rows, "doc_id bigint, piece int, length bigint"))
    bound = -(-sum(r[2] for r in rows) // 1024)
    assert packed.count() == len(rows) and packed.select("sequence_id").distinct().count() <= 1.01 * bound
    assert pack(documents([], "doc_id bigint, piece int, length bigint")).count() == 0
    assert pack(documents([(1, 0, 5), (1, 0, 5)], "doc_id bigint, piece int, length bigint")).count() == 2
