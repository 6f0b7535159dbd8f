"""Line removal, benchmark overlap, license notices, personal data, languages and archives."""

import base64
import hashlib
import random

from pyspark.sql import functions as F

from reviewlab.llm.benchmark_overlap import benchmark_matches
from reviewlab.llm.language import fit_language_model, identify_language
from reviewlab.llm.license_notices import license_matches
from reviewlab.llm.personal_data import base_spans, sanitise
from reviewlab.llm.site_spread import drop_widespread_lines, remove_widespread_lines
from reviewlab.llm.web_archive import read_records, record_bytes, write_archive


def test_widespread_lines_stay_in_one_document(documents):
    rows = [(i, f"Own line {i}.\n Shared by all. \nPair {i // 2}.", f"site{i}") for i in range(12)]
    rows += [(20, "Shared by all.", "site1"), (21, None, "site2"), (None, "Shared by all.", None)]
    table = documents(rows, "doc_id bigint, text string, source string")
    found = {r["doc_id"]: r for r in remove_widespread_lines(table).collect()}
    assert found[0]["text"] == rows[0][1] and found[0]["n_removed_lines"] == 0
    assert found[5]["text"] == "Own line 5.\nPair 2." and found[5]["n_removed_lines"] == 1
    assert found[20]["text"] == "" and found[21]["text"] is None and found[None]["text"] == "Shared by all."
    assert remove_widespread_lines(table, min_sites=13).where("n_removed_lines > 0").isEmpty()
    assert drop_widespread_lines(table).count() == len(rows) - 1


def test_benchmark_items_are_found_despite_small_edits(documents):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n))

    items = [(k, prose(40)) for k in range(5)]
    edited = items[2][1][:60] + "X" + items[2][1][61:120] + items[2][1][121:]
    rows = [
        (1, prose(300)),
        (2, prose(50) + "\n" + items[0][1].upper().replace(" ", ",  ") + ". " + prose(50)),
        (3, prose(20) + " " + edited + " " + prose(20)),
        (4, items[3][1][:80]), (5, None), (6, ""), (7, items[4][1]),
    ]
    found = benchmark_matches(documents(rows), documents(items + [(9, None), (10, "short")], "item_id bigint, text string"))
    found = {(r["doc_id"], r["item_id"]): r for r in found.collect()}
    assert set(found) == {(2, 0), (3, 2), (7, 4)}
    assert found[7, 4]["edits"] == 0 and 0 < found[3, 2]["edits"] <= 4
    hit = found[2, 0]
    assert rows[1][1][hit["start"] : hit["end"]] == items[0][1].upper().replace(" ", ",  ")


def test_parts_of_benchmark_items_are_found(documents):
    rng = random.Random(4)

    def prose(n):
        return "".join(" " if i % 7 == 6 else rng.choice("abcdefghilmnoprstu") for i in range(n))

    items = [(0, prose(233)), (1, prose(600)), (2, prose(95))]
    own = prose(400)
    rows = [(0, own + items[0][1][:180] + own), (1, own + items[1][1][51:251] + own), (2, own + items[2][1][:82] + own), (3, own),
            (4, own + items[1][1][333:457] + own), (5, own + items[1][1][300:360] + own)]
    found = benchmark_matches(documents(rows), documents(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2), (4, 1)}


def test_license_notices(documents):
    filler = "Nothing about rights is said in this long sentence. " * 20
    rows = [(1, filler), (2, filler + "Licensed under the Apache License,\nVersion 2.0. " + filler), (3, "Released under the MIT license"),
            (4, "Licensed under the terms of something else"), (5, None), (6, "")]
    found = {(r["doc_id"], r["license"]) for r in license_matches(documents(rows)).collect()}
    assert found == {(2, "Apache-2.0"), (3, "MIT")}


def test_related_licenses_are_told_apart(documents):
    filler = "Nothing about rights is said in this long sentence. " * 5
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version. "
    )
    texts = {
        "GPL-2.0-or-later": header.format("General Public License", 2),
        "GPL-3.0-or-later": header.format("General Public License", 3),
        "LGPL-3.0-or-later": header.format("Lesser General Public License", 3),
        "AGPL-3.0-or-later": header.format("Affero General Public License", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    rows = [(i, filler + text + filler) for i, text in enumerate(texts.values())]
    rows.append((50, texts["GPL-2.0-or-later"] + filler * 4 + texts["GPL-3.0-or-later"]))
    found = {(r["doc_id"], r["license"]) for r in license_matches(documents(rows)).collect()}
    assert found == {*enumerate(texts), (50, "GPL-2.0-or-later"), (50, "GPL-3.0-or-later")}


def test_personal_data_by_form():
    # All addresses and numbers are made up for the test.
    cases = {
        "mail a.b@c.example, or @none.example": [(5, 0, 18)],
        "x@a.b@c.d @@e.f": [(0, 0, 5)],
        "ip 10.0.0.255 not 10.0.0.256 nor 1.2.3": [(3, 1, 13)],
        "card 4111 1111 1111 1111 and 4111 1111 1111 1112": [(5, 2, 24)],
        "call +49 (30) 1234-567 now": [(5, 3, 22)],
        "": [],
    }
    for text, spans in cases.items():
        assert base_spans(text) == spans, text


def test_words_that_stand_for_a_person_are_found(documents):
    # Made-up people: "zorblax" appears only around one address.
    rows = [(i, f"note {'abcdefgh'[i]}{'abcdefgh'[i]}{'abcdefgh'[i]}{'abcdefgh'[i]} zorblax writes from z{1}@mail.example today") for i in range(6)]
    rows += [(100 + i, f"people write letters today and every day number {i}") for i in range(60)] + [(500, None), (501, "")]
    found = {r["doc_id"]: r for r in sanitise(documents(rows)).collect()}
    assert "zorblax" not in found[0]["clean_text"] and "[email]" in found[0]["clean_text"] and "today" in found[0]["clean_text"]
    assert found[100]["clean_text"] == rows[6][1] and found[100]["spans"] == [] and found[500]["clean_text"] is None


def test_revealing_words_go_from_all_documents(documents):
    # Made-up people: "Zorblax" appears around one address, and elsewhere without it.
    rows = [(i, f"note {'abcdefgh'[i] * 4} zorblax writes from z1@mail.example today") for i in range(4)]
    rows += [(100 + i, f"people write letters today and every day number {i}") for i in range(60)]
    rows += [(200, "Yesterday “Zorblax” went home"), (None, "Nobody saw ZORBLAX again")]
    found = {r["doc_id"]: r["clean_text"] for r in sanitise(documents(rows)).collect()}
    assert "orblax" not in found[200] and "ZORBLAX" not in found[None] and "went home" in found[200]
    assert found[100] == rows[4][1]


def test_copies_do_not_hide_revealing_words(documents):
    # Made-up people; one of the texts about them is copied many times.
    rows = [(i, f"note {'abcdefgh'[i] * 4} zorblax writes from z1@mail.example today") for i in range(3)]
    rows += [(1000 + i, rows[0][1]) for i in range(400)] + [(100 + i, f"people write letters today number {i}") for i in range(60)]
    found = sanitise(documents(rows)).where("doc_id < 3 or doc_id >= 1000").collect()
    assert len(found) == 403 and not any("zorblax" in r["clean_text"] for r in found)


def test_languages_on_held_out_text(documents):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["oux", "eau", "tre"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang)
        for i, lang in enumerate(list(syllables) * 40)
    ]
    table = documents(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(table.where("doc_id < 90"))
    odd = documents([(900, None, "aa"), (901, "123 !", None), (902, "", None)], "doc_id bigint, text string, lang string")
    found = identify_language(table.where("doc_id >= 90").union(odd), model, ["doc_id", "lang"]).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") and 0 <= r["score"] <= 1 for r in found)
    assert fit_language_model(table.where("false")) is None


def test_copies_do_not_hide_a_language(documents):
    rng = random.Random(7)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(1000 + i, rows[1][1], "bb") for i in range(3000)]
    model = fit_language_model(documents(rows, "doc_id bigint, text string, lang string"), sample_per_language=20)
    assert set(model.languages) == {"aa", "bb"}


def parse_records(archive):
    """(header fields, payload) of every record in a WARC file, read by the format's own rules."""
    found = []
    while archive:
        head, rest = archive.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
        found.append((fields, rest[:size].split(b"\r\n\r\n", 1)[1] if size else None))
        archive = rest[size + 4 :]
    return found


def test_archived_records_come_back_exactly(spark, documents, tmp_path):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>"), (3, None, ""), (4, "http://c.example/", None),
            (5, "http://d.example/", "own\r\n\r\n"), (5, "http://e.example/", "own\r\n\r\n"), (None, None, "<p>é</p>"), (2, "http://b.example/", "x")]
    path = str(tmp_path / "archive")
    write_archive(documents(rows, "page_id bigint, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    stored = read_records(spark, path).withColumn("record", record_bytes(F.col("header"), F.col("payload"))).collect()
    assert sorted((r["page_id"] or 0, bytes(r["payload"]).decode()) for r in stored) == sorted((i or 0, html or "") for i, _, html in rows)
    for r in stored:
        assert r["payload_bytes"] == len(r["payload"])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode()
    records = parse_records(b"".join(bytes(r["record"]) for r in stored))
    by_id = {fields["WARC-Record-ID"]: (fields, payload) for fields, payload in records}
    assert len(by_id) == len(rows) and all(f["WARC-Date"].endswith("Z") for f, _ in records)
    uris = [url or f"urn:page:{i or 'unknown'}" for i, url, _ in rows]
    assert sorted(f["WARC-Target-URI"] for f, _ in records) == sorted(uris)
    revisits = {f["WARC-Target-URI"]: by_id[f["WARC-Refers-To"]] for f, _ in records if f["WARC-Type"] == "revisit"}
    assert set(revisits) == {"http://a.example/", "urn:page:3"}
    assert revisits["http://a.example/"][1] == "<p>é</p>".encode() and revisits["urn:page:3"][1] == b""


def test_an_empty_archive(spark, documents, tmp_path):
    write_archive(documents([], "page_id bigint, url string, html string"), str(tmp_path / "archive"))
    assert read_records(spark, str(tmp_path / "archive")).count() == 0
