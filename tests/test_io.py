"""Raw dump parsing, CSV staging and append-only result tables."""

import json
import tempfile

import duckdb
import pytest
from pyspark.sql import types as T

from reviewlab.plans import ingest, tables
from reviewlab.sources import dumps
from reviewlab.sources.results import append_new


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _expected_records(lines):
    """A plain-Python reading of the dump rules, line by line."""
    want = {}
    for sf, ln, line in sorted(lines, key=lambda r: (r[0], r[1])):
        s = line[1:] if line.startswith("﻿") else line
        s = s.rstrip()
        if not s:
            continue
        try:
            o = json.loads(s)
        except ValueError:
            continue
        if not isinstance(o, dict) or o.get("asin") is None or o.get("reviewerID") is None:
            continue

        def st(k):
            return o.get(k) if isinstance(o.get(k), str) else None

        v = o.get("verified")
        ver = v if isinstance(v, bool) else ({"true": True, "false": False}.get(v.lower()) if isinstance(v, str) else None)
        u = o.get("unixReviewTime")
        if isinstance(u, bool):
            u = None
        ut = u if isinstance(u, int) else (int(u) if isinstance(u, str) and u.lstrip("-").isdigit() else None)
        rec = (sf.split("/")[0], st("asin"), st("reviewerID"), st("reviewerName"), _num(o.get("overall")), ver,
               st("reviewTime"), ut, st("summary"), st("reviewText"), st("vote"))
        want.setdefault(rec, (sf, ln))
    return sorted((sf, ln, *rec) for rec, (sf, ln) in want.items())


def test_ingest_matches_plain_python(spark, sf001):
    got = sorted(tuple(r) for r in ingest.ingest_review_dumps_job(spark, sf001, tempfile.mkdtemp()).collect())
    raw = duckdb.sql(f"SELECT source_file, line_no, line FROM '{sf001}/raw_review_lines.parquet'").fetchall()
    assert got == _expected_records(raw)


def test_odd_lines_are_quarantined(spark):
    # Made-up dump lines: good, duplicate, BOM, trailing spaces, truncated, blank, array, missing key.
    lines = [
        ("tools/reviews-00-001.json.gz", 1, '﻿{"asin": "B0AAAAAAAA", "reviewerID": "A1", "overall": "4.0", "verified": "TRUE"}  '),
        ("tools/reviews-00-001.json.gz", 2, '{"asin": "B0AAAAAAAA", "reviewerID": "A1", "overall": 4, "verified": true}'),
        ("tools/reviews-00-001.json.gz", 3, '{"asin": "B0AAAAAAAA", "reviewerID": "A2", "overall": 4.0'),
        ("tools/reviews-00-001.json.gz", 4, "   "),
        ("tools/reviews-00-001.json.gz", 5, "[1, 2]"),
        ("tools/reviews-00-001.json.gz", 6, '{"reviewerID": "A3", "overall": 1}'),
        ("garden/reviews-00-001.json.gz", 1, '{"asin": "B0AAAAAAAA", "reviewerID": "A1", "overall": 4, "verified": true, "extra": 1}'),
        ("tools/reviews-00-002.json.gz", 1, '{"asin": "B0B", "reviewerID": "A4", "unixReviewTime": "1514764800", "reviewText": "caf\\u00e9"}'),
    ]
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])
    parsed = dumps.parse_review_lines(spark.createDataFrame(lines, schema))
    reasons = {(r["source_file"][:5], r["line_no"]): r["reason"] for r in parsed.collect()}
    assert reasons[("tools", 1)] is None and reasons[("tools", 2)] is None
    assert reasons[("tools", 3)] == "not a JSON object"
    assert reasons[("tools", 4)] == "blank"
    assert reasons[("tools", 5)] == "not a JSON object"
    assert reasons[("tools", 6)] == "missing asin or reviewerID"
    good = {(r["source_file"], r["line_no"]): r for r in dumps.good_records(parsed).collect()}
    # Line 2 repeats line 1 in the same category; the garden copy is another category.
    assert len(good) == 3
    first = [r for r in good.values() if r["category"] == "tools" and r["asin"] == "B0AAAAAAAA"][0]
    assert first["line_no"] == 1 and first["overall"] == 4.0 and first["verified"] is True
    other = [r for r in good.values() if r["asin"] == "B0B"][0]
    assert other["unixReviewTime"] == 1514764800 and other["reviewText"] == "café"


def test_lines_are_parsed_strictly(spark):
    """Made-up lines: what is not exactly one standard JSON object is bad, and values count by their kind."""
    ids = '"asin": "B1", "reviewerID": "A1"'
    bad = ["{'asin': 'B1', 'reviewerID': 'A1'}", f"{{{ids}}} {{{ids}}}", f"{{{ids}}}, {{{ids}}}", f"{{{ids}}}}}", f'{{{ids}, "overall": NaN}}',
           '{"asin": 12, "reviewerID": "A1"}', "null", ""]
    good = {
        f"   {{{ids}}}": {"asin": "B1"},
        f'{{{ids}, "reviewerName": 123, "summary": {{"a": 1}}}}': {"reviewerName": None, "summary": None},
        f'{{{ids}, "unixReviewTime": 1400000000.0}}': {"unixReviewTime": 1400000000},
        f'{{{ids}, "unixReviewTime": 1.4e9}}': {"unixReviewTime": 1400000000},
        f'{{{ids}, "overall": "5.0d"}}': {"overall": None},
        f'{{{ids}, "overall": "NaN"}}': {"overall": None},
        f'{{{ids}, "overall": "4.5", "verified": 1}}': {"overall": 4.5, "verified": None},
    }
    lines = [("a/x", i, line) for i, line in enumerate([*bad, *good])]
    parsed = dumps.parse_review_lines(spark.createDataFrame(lines, "source_file string, line_no bigint, line string"))
    found = {r["line"]: r for r in parsed.collect()}
    assert all(found[line]["reason"] for line in bad)
    for line, fields in good.items():
        assert found[line]["reason"] is None and {k: found[line][k] for k in fields} == fields, line


def test_rerun_replaces_categories(spark, sf001):
    out = tempfile.mkdtemp()
    first = ingest.ingest_review_dumps_job(spark, sf001, out).count()
    second = ingest.ingest_review_dumps_job(spark, sf001, out).count()
    assert first == second


def test_staging_job_round_trips_the_table(spark, sf001):
    out = tables.stage_and_reload_csv_job(spark, sf001, tempfile.mkdtemp() + "/staged")
    src = tables.notebook_rows(spark, sf001).select(*tables.STAGED_ROWS_SCHEMA.fieldNames())
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, src.collect()))


def test_append_new_adds_no_second_copy(spark):
    path = tempfile.mkdtemp() + "/results"
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], ["run_id", "v"])
    append_new(a, path, ["run_id"])
    b = spark.createDataFrame([(2, "again"), (3, "new")], ["run_id", "v"])
    table = append_new(b, path, ["run_id"])
    assert sorted(map(tuple, table.collect())) == [(1, "x"), (1, "y"), (2, "z"), (3, "new")]


def test_text_report_lines(spark):
    from reviewlab.sources.results import append_text_report

    schema = "model string, params string, num_classes int, label double, n_train bigint, n_test bigint, " \
             "recall double, weighted_f1 double, accuracy double"
    report = spark.createDataFrame([("logistic_regression", "maxIter=40", 3, 1.0, 10, 4, 0.5, 0.6, 0.7)], schema)
    path = tempfile.mkdtemp() + "/report"
    append_text_report(report, path)
    append_text_report(report, path)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert len(lines) == 2
    assert lines[0] == ("model=logistic_regression params=[maxIter=40] classes=3 label=1.0 train=10 test=4 "
                        "recall=0.5000 weighted_f1=0.6000 accuracy=0.7000")
