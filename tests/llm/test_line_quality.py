import random
import re
from collections import Counter

from reviewlab.llm.line_quality import clean_lines, keep_clean_documents


def measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {g for g, n in Counter(grams).items() if n > 1}
    covered = {i + k for i, g in enumerate(grams) if g in twice for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(documents):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "x x x x x x", "one\none\n two\n two \n\n\n", "é | é | é"]
    texts += ["".join(rng.choices(["a ", "b ", "cé ", "d\n", "\t", "# "], k=rng.randint(1, 80))) for _ in range(60)]
    found = {r["doc_id"]: r for r in clean_lines(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == measures(text), text


def test_bad_lines_go_and_hollow_documents_are_rejected(documents):
    good = "\n".join(" ".join(f"word{i}x{k}" for k in range(8)) + "." for i in range(10))
    menu = "\n".join(f"Home{i} | News{i} | Sport{i} | About{i} | Contact{i}" for i in range(30))
    rows = [(1, good, 0), (2, good + "\nPlease accept cookies now.", 0), (3, good + "\n" + menu, 0), (4, "Too short.", 0), (5, None, 0)]
    kept = keep_clean_documents(documents(rows, "doc_id bigint, text string, n_chars bigint"))
    assert kept.columns == ["doc_id", "text", "n_chars"]
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept.collect()} == {1: (good, len(good)), 2: (good, len(good))}


def test_extra_columns_pass_through(documents):
    rows = [(1, "word " * 3, "kept")]
    assert keep_clean_documents(documents(rows, "doc_id bigint, text string, row string")).columns == ["doc_id", "text", "row"]


def cleaned(documents, texts):
    return {r["doc_id"]: r for r in clean_lines(documents(list(enumerate(texts)))).collect()}


def test_menus_with_one_entry_per_line_go(documents):
    prose = [" ".join(f"word{i}x{k}" for k in range(8)) + "." for i in range(10)]
    menu = [f"{a} {b}" for a in ("Home", "World", "Local", "Sport") for b in ("news", "pages", "archive", "photos", "letters", "prizes", "people")]
    wrapped = ["The river rose all night and by the morning it had", "reached the lower road where the carts stand and the", "old mill which nobody had used for years was gone"]
    texts = ["\n".join(menu), "\n\n".join(menu), "\n".join(prose[:5] + menu[:4] + prose[5:]), "\n".join([*prose, "posted yesterday by the editor in the morning", "He said “no.” "]), "\n".join(wrapped * 3)]
    found = cleaned(documents, texts)
    assert found[0]["clean_text"] == "" and not found[0]["kept"] and not found[0]["base_failed"]
    assert found[1]["clean_text"].strip() == "" and not found[1]["kept"]
    assert found[2]["clean_text"] == "\n".join(prose) and found[2]["kept"]
    assert found[3]["clean_text"] == "\n".join([*prose, "He said “no.” "])
    assert found[4]["clean_text"] == texts[4]


def test_lines_mostly_in_capitals_go(documents):
    found = cleaned(documents, ["BUY CHEAP WATCHES NOW at shop.example.", "ÉTÉ À LA PLAGE, TOUT EST LÀ pour vous.", "The UN and the EU met NATO in Geneva.", "CALL 0000 0000 0000 NOW."])
    assert [found[i]["clean_text"] != "" for i in range(4)] == [False, False, True, False]
