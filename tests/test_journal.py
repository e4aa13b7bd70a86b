"""The journal of model answers. The model is made up: it notes its calls in a file and crashes once."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from annuflow.operators.journal import infer_once

PARSED = "path string, text string"


def test_answered_texts_are_never_sent_again(spark, tmp_path):
    calls, crashed = tmp_path / "calls", tmp_path / "crashed"

    def model(text):
        with open(calls, "a") as log:
            log.write(text + "\n")
        if len(calls.read_text().split()) == 6 and not crashed.exists():
            crashed.write_text(text)
            os._exit(1)
        if text == "t3":
            raise ValueError("no")
        return text.upper()

    rows = [(f"p{i}", f"t{i % 12}") for i in range(40)] + [("none", None)]
    parsed = spark.createDataFrame(rows, PARSED).coalesce(1)
    how = {"buckets": 1, "every": 1}
    with pytest.raises(Exception):
        infer_once(parsed, model, f"{tmp_path}/journal", **how)
    lost = crashed.read_text()
    found = {r.path: (r.response, r.error) for r in infer_once(parsed, model, f"{tmp_path}/journal", **how).collect()}
    assert found == {p: (None, "empty input" if t is None else "ValueError: no") if t in (None, "t3") else (t.upper(), None) for p, t in rows}
    sent = Counter(calls.read_text().split())
    assert set(sent) == {f"t{i}" for i in range(12)} and all(n == 1 for t, n in sent.items() if t not in (lost, "t3"))
    assert sent[lost] == 2
    infer_once(parsed, model, f"{tmp_path}/journal", **how)
    assert Counter(calls.read_text().split()) - sent == Counter(["t3"])


def test_no_texts(spark, tmp_path):
    assert infer_once(spark.createDataFrame([], PARSED), str.upper, f"{tmp_path}/journal").count() == 0
