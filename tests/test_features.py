"""Feature extraction from model answers, display rules, the card and the model plug-in."""

from __future__ import annotations

import datetime as dt
import json

from annuflow.operators import features as feat
from annuflow.operators import inference as inf
from annuflow.plans.extraction import LabelledLineModel

T0 = dt.datetime(2026, 1, 1)
RESP = "path string, input string, response string, error string, timestamp timestamp"


def _one(spark, value_json):
    body = '{"issuing_company": %s, "minimum_premium": %s}' % (value_json, value_json)
    rows = feat.feature_table(spark.createDataFrame([("p", "t", body, None, T0)], RESP)).collect()
    return rows[0].minimum_premium, rows[0].issuing_company


def test_json_cases(spark):
    assert _one(spark, '"x"') == ("x", None)
    assert _one(spark, '["x",null,""]') == ('["x",null,""]', ["x", None, ""])
    assert _one(spark, '"[\\"x\\"]"') == ('["x"]', ["x"])
    assert _one(spark, "[]") == ("[]", [])
    assert _one(spark, "1.50") == ("1.5", None)
    assert _one(spark, '{"b": 1}') == ('{"b":1}', None)
    assert _one(spark, "null") == (None, None)


def test_bad_answers_give_null_features(spark):
    answers = [
        ("a", '```json\n{"minimum_premium": "1"}\n```', None),
        ("b", '{"minimum_premium": "1"', None),
        ("c", "Here you go", None),
        ("d", '{"Minimum_Premium": "1"}', None),
        ("e", '{"minimum_premium": "1"} trailing', None),
        ("f", None, None),
        ("g", '{"minimum_premium": "1"}', "timeout"),
    ]
    df = spark.createDataFrame([(p, "t", r, e, T0) for p, r, e in answers], RESP)
    got = {r.path: r.minimum_premium for r in feat.feature_table(df).collect()}
    assert got == {"a": None, "b": None, "c": None, "d": None, "e": None, "f": None}


def test_option_lists_and_preview(spark):
    schema = "path string, input string, error string, " + ", ".join(
        f"{n} {'array<string>' if is_list else 'string'}" for n, is_list in feat.FEATURES
    ) + ", features string"
    base = {n: None for n, _ in feat.FEATURES}
    rows = [
        dict(base, path="p1", withdrawal_options=["a", None, "", "b"], available_riders=[], minimum_premium="$1"),
        dict(base, path="p2"),
    ]
    df = spark.createDataFrame([dict(r, input="t", error=None, features="{}") for r in rows], schema)
    opts = {r.path: r for r in feat.option_lists(df).collect()}
    assert opts["p1"].withdrawal_display == "a, b" and opts["p1"].riders_display == ""
    assert opts["p2"].withdrawal_display == "No data available"
    prev = {r.path: r for r in feat.preview_rows(df).collect()}
    assert prev["p1"].withdrawal_options == "a, , b" and prev["p1"].minimum_premium == "$1"
    assert prev["p2"].issuing_company == "" and "guaranteed_minimum_interest_rate" not in df.transform(feat.preview_rows).columns


def test_spec_card_picks_greatest_text(spark):
    schema = "path string, input string, surrender_charge_schedule string, guarantee_period string, guaranteed_minimum_interest_rate string"
    df = spark.createDataFrame(
        [("b", "zeta", "7 years", None, ""), ("a", "zeta", "8 years", "5 years", None), ("c", "alpha", "1", "1", "1")], schema
    )
    card = feat.spec_card(df).collect()
    assert len(card) == 1
    assert tuple(card[0]) == ("8 years", "5 years", "No data available", True, True, False)
    empty = feat.spec_card(df.limit(0)).collect()
    assert tuple(empty[0]) == ("Upload docs", "Upload docs", "Upload docs", False, False, False)


def test_rule_extractor_matches_python_backend(spark):
    text = "Product: X\n  issuing COMPANY:  Acme Life ; Acme NY;\nMinimum premium:\nGuarantee period: 5 years\nGuarantee period: 9 years"
    parsed = spark.createDataFrame([("p", text, T0)], "path string, text string, parsed_timestamp timestamp")
    row = feat.rule_features(parsed).collect()[0]
    assert row.issuing_company == ["Acme Life", "Acme NY"]
    assert row.minimum_premium is None and row.guarantee_period == "5 years"
    assert json.loads(row.result) == json.loads(LabelledLineModel()(text))


def test_model_failures_are_rows(spark):
    def flaky(text):
        if "boom" in text:
            raise RuntimeError("endpoint unavailable")
        return "{}"

    parsed = spark.createDataFrame(
        [("a", "fine", T0), ("b", "boom", T0)], "path string, text string, parsed_timestamp timestamp"
    )
    got = {r.path: (r.response, r.error) for r in inf.infer_batch(parsed, flaky).collect()}
    assert got["a"] == ("{}", None)
    assert got["b"][0] is None and "endpoint unavailable" in got["b"][1]


def test_probe_status_and_latest_answer(spark):
    calls = spark.createDataFrame(
        [
            (1, "probe", None, "e1", T0, "hi", None),
            (2, "probe", None, "e1", T0, None, "RESOURCE_DOES_NOT_EXIST: gone"),
            (3, "probe", None, "e2", T0, "", None),
            (4, "probe", None, "e2", T0, "x", "Quota"),
            (5, "document", "p", "e1", T0, "old", None),
            (6, "document", "p", "e1", T0, "new", "late failure"),
        ],
        "call_id long, call_kind string, path string, endpoint string, called_at timestamp, result string, error_message string",
    )
    st = {r.call_id: r.status for r in inf.probes(calls).collect()}
    assert st == {1: "ok", 2: "not_found", 3: "no_response", 4: "error"}
    latest = {r.endpoint: r.status for r in inf.latest_probes(calls).collect()}
    assert latest == {"e1": "not_found", "e2": "error"}
    ans = inf.latest_answers(calls).collect()
    assert [(r.path, r.response, r.error) for r in ans] == [("p", "new", "late failure")]


def test_duplicate_texts(spark):
    parsed = spark.createDataFrame(
        [("b", "same", T0), ("a", "same", T0), ("c", "other", T0)], "path string, text string, parsed_timestamp timestamp"
    )
    rows = sorted((r.path, r.documents, r.chars) for r in feat.duplicate_texts(parsed).collect())
    assert rows == [("a", 2, 4), ("b", 2, 4)]


def test_fill_by_endpoint_week_uses_the_answering_call(spark):
    schema = "path string, " + ", ".join(f"{n} {'array<string>' if is_list else 'string'}" for n, is_list in feat.FEATURES)
    base = {n: None for n, _ in feat.FEATURES}
    features = spark.createDataFrame([dict(base, path="p", guarantee_period="5 years")], schema)
    calls = spark.createDataFrame(
        [
            (1, "document", "p", "old", dt.datetime(2025, 12, 1), "{}", None),
            (2, "document", "p", "new", dt.datetime(2026, 1, 4, 23), "{}", None),  # a Sunday
        ],
        "call_id long, call_kind string, path string, endpoint string, called_at timestamp, result string, error_message string",
    )
    rows = {r.feature: (r.endpoint, r.week_start, r.documents, r.filled) for r in feat.fill_by_endpoint_week(features, calls).collect()}
    assert rows["guarantee_period"] == ("new", dt.date(2025, 12, 29), 1, 1)
    assert rows["issue_ages"] == ("new", dt.date(2025, 12, 29), 1, 0) and len(rows) == 11
