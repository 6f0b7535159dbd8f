"""Tables that grow by deliveries equal the same tables built at once, also after a stop."""

import pytest

from reviewlab.operators.prepare import dedupe_reviews
from reviewlab.sources import cleaned_table, dump_loads, dumps

LINES = "line_no bigint, line string, source_file string"


def rows(df):
    return sorted(map(repr, df.collect()))


def test_deliveries_add_up_to_the_cleaned_table(spark, tmp_path, monkeypatch):
    out, schema = str(tmp_path), "review_id bigint, overall double, reviewText string"
    first = [(5, 5.0, "good"), (6, 5.0, "good"), (7, 1.0, "good"), (8, 2.5, "half"), (9, 3.0, None), (10, 4.0, "")]
    second = [(2, 5.0, "good"), (11, 5.0, "Good"), (11, 5.0, "Good"), (12, 4.0, ""), (8, None, "half")]
    a, b = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    cleaned_table.add_delivery(a, "a", out)
    assert rows(cleaned_table.cleaned_table(spark, out)) == rows(dedupe_reviews(a))
    with monkeypatch.context() as patch:
        patch.setattr(cleaned_table, "enter", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            cleaned_table.add_delivery(b, "b", out)
    assert rows(cleaned_table.cleaned_table(spark, out)) == rows(dedupe_reviews(a))
    for name, delivery in (("b", b), ("b", b), ("a", a), ("none", a.limit(0))):
        cleaned_table.add_delivery(delivery, name, out)
        assert rows(cleaned_table.cleaned_table(spark, out)) == rows(dedupe_reviews(a.union(b)))
    report = {r["delivery"]: tuple(r)[2:] for r in cleaned_table.deliveries(spark, out).collect()}
    assert report == {"a": (6, 3, 0, 3), "b": (4, 1, 1, 4), "none": (0, 0, 0, 4)}


def record(asin):
    return f'{{"asin": "{asin}", "reviewerID": "r", "overall": 5.0}}'


def test_only_new_and_changed_dumps_are_parsed(spark, tmp_path, monkeypatch):
    files = {
        "a/1.json": [record("x"), "broken", record("y")],
        "a/2.json": [record("x"), record("z")],
        "b/1.json": [record("x"), None, ""],
    }
    parsed, out, plain = [], str(tmp_path / "table"), dumps.parse_review_lines

    def parse(lines):
        parsed.append({r["source_file"] for r in lines.select("source_file").distinct().collect()})
        return plain(lines)

    monkeypatch.setattr(dumps, "parse_review_lines", parse)

    def load(*names):
        """Write the named files anew, load what changed, and compare with a full load of all files."""
        for name in names:
            lines = [(i + 1, line) for i, line in enumerate(files[name])]
            target = str(tmp_path / "dumps" / f"source_file={name.replace('/', '%2F')}")
            spark.createDataFrame(lines, "line_no bigint, line string").coalesce(1).write.mode("overwrite").parquet(target)
        lines = spark.read.schema(LINES).parquet(str(tmp_path / "dumps"))
        before = len(parsed)
        dump_loads.load_new_files(lines, out)
        full = plain(lines)
        table = dump_loads.review_table(spark, out)
        assert rows(table.drop("load_no")) == rows(dumps.good_records(full).select(*dumps.CURATED_COLUMNS))
        bad = dumps.quarantined(full)
        assert rows(dump_loads.quarantine(spark, out).select(bad.columns)) == rows(bad)
        return parsed[before:], {(r["source_file"], r["line_no"]): r["load_no"] for r in table.collect()}

    assert load("a/2.json", "b/1.json") == ([{"a/2.json", "b/1.json"}], {("a/2.json", 1): 1, ("a/2.json", 2): 1, ("b/1.json", 1): 1})
    # The earlier line of a repeated record wins, although it arrives later.
    second = {("a/1.json", 1): 2, ("a/1.json", 3): 2, ("a/2.json", 2): 1, ("b/1.json", 1): 1}
    assert load("a/1.json") == ([{"a/1.json"}], second)
    assert load() == ([], second)
    # Written again with the same lines.
    assert load("a/2.json") == ([], second)
    files["b/1.json"] = ["broken now"]
    with monkeypatch.context() as patch:
        patch.setattr(dump_loads, "enter", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            load("b/1.json")
    assert {f["source_file"]: f["load_no"] for f in dump_loads.loaded_files(spark, out).collect()}["b/1.json"] == 1
    changed, table = load()
    assert changed == [{"b/1.json"}] and ("b/1.json", 1) not in table
