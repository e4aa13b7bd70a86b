"""Values that are easy to read wrongly: JSON with something behind it, odd base64, numbers beyond their type."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from annuflow.functions.jsonx import is_object, one_value, with_json
from annuflow.operators import features as feat
from annuflow.operators import uploads as up
from annuflow.plans import extraction

T0 = dt.datetime(2026, 1, 1)


def test_only_one_whole_json_value_counts(spark):
    good = ['{"a": 1}\n', '{"a": 1}\t', '{"a": 1}\r\n', ' {"a": 1} ']
    bad = ['{"a":1} {"b":2}', '{"a":1} junk}', "12 abc", "", None, "1,2", '{"a":']
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, good boolean")
    for row in with_json(df, "t", "v").select("t", "good", is_object(F.col("v")).alias("a"), is_object(one_value(F.col("t"))).alias("b")).collect():
        assert (row.a, row.b) == (row.good, row.good), row.t


def test_lists_hold_only_strings_and_numbers_keep_their_digits(spark):
    # Answers are made up for the test.
    answers = {
        '{"available_riders": ["A", null]}\n': ["A", None], '{"available_riders": "[\\"A\\"]"}': ["A"],
        '{"available_riders": ["A", 1]}': None, '{"available_riders": [["A"]]}': None, '{"available_riders": "[\\"A\\"] and more"}': None,
    }
    schema = "path string, input string, response string, error string, called_at timestamp"
    df = spark.createDataFrame([(a, "t", a, None, T0) for a in answers], schema)
    assert {r.path: r.available_riders for r in feat.feature_table(df).collect()} == answers
    long = spark.createDataFrame([("p", "t", '{"minimum_premium": 12345678901234567890.12}', None, T0)], schema)
    assert feat.feature_table(long).first().minimum_premium == "12345678901234567890.12"


def test_value_counts_parse_answers_once(spark):
    df = spark.createDataFrame([("p", "t", '{"available_riders": ["A", "A", ""]}', None, T0)], "path string, input string, response string, error string, called_at timestamp")
    counts = feat.list_value_counts(feat.feature_table(df))
    assert [tuple(r) for r in counts.collect()] == [("available_riders", "A", 1)]
    assert "Union" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_payload_ending_in_a_newline_fails(spark):
    good = base64.b64encode(b"abc").decode()
    rows = [(1, 0, 1, "a.pdf", "data:x;base64," + good, T0), (1, 1, 1, "b.pdf", "data:x;base64," + good + "\n", T0)]
    df = spark.createDataFrame(rows, "batch_id long, seq int, owner_id long, filename string, contents string, uploaded_at timestamp")
    assert {r.seq: r.status for r in up.entry_outcomes(df).collect()} == {0: "uploaded", 1: "failed"}


def test_upload_reports_shuffle_no_contents(spark):
    df = spark.createDataFrame([], "batch_id long, seq int, owner_id long, filename string, contents string, uploaded_at timestamp")
    for report in (up.batch_summary(up.entry_outcomes(df)), up.name_conflicts(up.entry_outcomes(df)), up.validate_batches(up.upload_entries(df))):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        above_the_scan = plan[: plan.rfind("Aggregate")]
        assert "contents" not in above_the_scan and "data#" not in above_the_scan


def test_missing_rate_column_is_added_to_a_table(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS old_features (path STRING) USING parquet")
    try:
        wider = extraction.ensure_rate_column(spark, spark.table("old_features"), "old_features")
        assert wider.columns == ["path", "guaranteed_minimum_interest_rate"]
    finally:
        spark.sql("DROP TABLE old_features")


def test_numbers_are_compact_json_text(spark):
    schema = "path string, input string, response string, error string, timestamp timestamp"
    for written, shown in (("1.50", "1.5"), ("2000.0", "2000.0"), ("2000", "2000"), ("-0.10", "-0.1")):
        answers = spark.createDataFrame([("p", "t", '{"minimum_premium": %s}' % written, None, T0)], schema)
        assert feat.feature_table(answers).first().minimum_premium == shown


def test_pricing_terms_read_numbers_from_words(spark):
    from decimal import Decimal

    # Terms are made up for the test.
    names = ["minimum_premium", "surrender_charge_schedule", "surrender_charge_percentage", "guarantee_period",
             "guaranteed_minimum_interest_rate", "issue_ages"]
    rows = [
        ("a", "$25,000", "NONE", "7% declining to 0%", "10 years", "3.5%", "18-85"),
        ("b", "1.0E7", "7 years", None, "none", "0.00005", "from 18"),
        ("c", "1,234,5678", "no charge", "1e14", "99999999999999.99994", "-2", "0-100"),
    ]
    df = spark.createDataFrame(rows, "path string, " + ", ".join(f"{n} string" for n in names))
    got = {r.path: [None if v is None else Decimal(v).normalize() for v in list(r)[1:]] for r in feat.pricing_terms(df).collect()}
    want = {
        "a": [25000, 0, 7, 10, "3.5", 18, 85],
        "b": [10_000_000, 7, None, None, "0.0001", 18, None],
        "c": [1234, None, None, "99999999999999.9999", 2, 0, 100],
    }
    assert got == {path: [None if v is None else Decimal(v).normalize() for v in values] for path, values in want.items()}


def test_stage_preview_shows_the_first_rows(spark):
    from annuflow.functions.features import FEATURES

    paths = [f"p{i:02d}" for i in range(12, 0, -1)]
    parsed = spark.createDataFrame([(p, "text of " + p) for p in paths], "path string, text string")
    responses = spark.createDataFrame([(p, "in", None, "failed") for p in paths], "path string, input string, response string, error string")
    kinds = ", ".join(f"{name} {'array<string>' if is_list else 'string'}" for name, is_list in FEATURES)
    features = spark.createDataFrame([(p, *[None] * len(FEATURES)) for p in paths], f"path string, {kinds}")
    got = feat.stage_preview(parsed, responses, features).collect()
    assert [tuple(r) for r in got if r.stage == "parsed"] == [("parsed", p, "text", "text of " + p) for p in ("p01", "p02")]
    assert {tuple(r) for r in got if r.stage == "responses"} == {
        ("responses", "p01", "input", "in"), ("responses", "p01", "response", None), ("responses", "p01", "error", "failed")
    }
    assert len({r.path for r in got if r.stage == "features"}) == 10 and len(got) == 2 + 3 + 100


def test_far_exponents_end_at_once(spark):
    """The numbers are made up to take long when written out."""
    from annuflow.operators.features import as_number

    texts = {"1e-999999999": 0, "1E+999999999": None, "0.0e999999999": 0, "25,000": 25000, "1.5e-2": 0.015, "2e0000000003": 2000, "1e99999": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", as_number(F.col("t")).alias("n")).collect()
    assert {r.t: None if r.n is None else float(r.n) for r in rows} == texts
