"""Physical-plan shape of the main jobs: what runs where, and what is read."""

from __future__ import annotations

from annuflow.operators import conversations as cv
from annuflow.operators import documents as docs
from annuflow.operators import features as feat
from annuflow.operators import inference as inf
from annuflow.session import prepare
from annuflow.sources.tables import read_table

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_envelopes_are_parsed_once_without_sorting(spark):
    prepare(spark)
    parsed = docs.parsed_documents(read_table(spark, data_dir("sf0.01"), "parse_results"))
    plan = _optimized(parsed)
    assert plan.count("parseJson") == 1
    physical = _plan(parsed)
    assert "SortAggregate" not in physical and "rangepartitioning" not in physical.lower()


def test_feature_stage_runs_no_python(spark):
    prepare(spark)
    base = data_dir("sf0.01")
    parsed = docs.parsed_documents(read_table(spark, base, "parse_results"))
    features = feat.feature_table(inf.responses(parsed, inf.latest_answers(read_table(spark, base, "model_calls"))))
    plan = _plan(features)
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_model_plug_in_is_called_once_per_row(spark):
    prepare(spark)
    parsed = docs.parsed_documents(read_table(spark, data_dir("sf0.01"), "parse_results"))
    answered = inf.infer_batch(parsed, lambda text: "{}")
    kept = feat.feature_table(answered)
    assert _plan(kept).count("ArrowEvalPython") == 1


def test_history_limit_runs_before_the_shuffle(spark):
    chat = read_table(spark, data_dir("sf0.01"), "chat_messages")
    top = cv.last_n(cv.submitted(cv.distinct_messages(chat)))
    top.count()
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark):
    chat = read_table(spark, data_dir("sf0.01"), "chat_messages")
    routed = cv.routed(chat.select("conv_id", "turn", "role", "text")).select("conv_id", "turn", "topic")
    plan = _plan(routed)
    assert "ReadSchema: struct<conv_id:bigint,turn:bigint,role:string,text:string>" in plan
    calls = inf.error_summary(read_table(spark, data_dir("sf0.01"), "model_calls"))
    assert "PushedFilters: [IsNotNull(call_kind), EqualTo(call_kind,document), IsNotNull(error_message)]" in _plan(calls)
