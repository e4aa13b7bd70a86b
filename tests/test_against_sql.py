"""Each job against its reference SQL (DuckDB) on the sample tables."""

from __future__ import annotations

import pytest

from annuflow.plans import conversations, documents, extraction, uploads

from .conftest import assert_same, data_dir, duck

SCALES = ("sf0.01", "odd")

CASES = [
    ("explode_parse_elements", documents.explode_parse_elements, documents.EXPLODE_PARSE_ELEMENTS_SQL, None),
    ("build_parsed_table", documents.build_parsed_table, documents.PARSED_TEXT_SQL, ["path", "text"]),
    ("parse_quarantine", documents.parse_quarantine, documents.PARSE_QUARANTINE_SQL, None),
    ("duplicate_brochures", documents.duplicate_brochures, documents.DUPLICATE_BROCHURES_SQL, None),
]


def _extend(module, names):
    for name in names:
        sql = getattr(module, name.upper() + "_SQL", None)
        if sql is not None:
            CASES.append((name, getattr(module, name), sql, None))


_extend(uploads, [
    "list_store_files", "store_usage_by_type", "upload_name_conflicts", "upload_quarantine",
    "validate_upload_batches", "upload_batch_summary", "owner_upload_activity", "pending_parse_files",
])
_extend(extraction, [
    "probe_model", "latest_probe_status", "model_error_summary", "model_retry_stats", "model_calls_daily",
    "build_feature_table", "feature_coverage", "list_feature_value_counts", "format_option_lists",
    "feature_fill_by_endpoint_week", "check_feature_sources", "trace_upload_outcomes",
    "format_feature_table", "response_json_anomalies", "refresh_spec_card",
])
_extend(conversations, [
    "trim_history", "reset_conversations", "conversation_summary", "route_topics", "build_prompts",
    "pair_questions_answers", "chat_topic_counts", "answer_rate_by_topic", "conversation_stats",
    "user_activity_summary", "normalize_user_names", "find_question_brochures", "retrieve_question_passages",
])
if hasattr(uploads, "INGEST_UPLOADS_SQL"):
    CASES.append(("ingest_uploads", uploads.ingest_uploads, uploads.INGEST_UPLOADS_SQL, None))

CASES.append((
    "extract_by_rules", extraction.extract_by_rules, extraction.EXTRACT_BY_RULES_SQL,
    ["path"] + [n for n, _ in extraction.FEATURES],
))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql, cols):
    df = job(spark, data_dir(scale))
    assert_same(df, duck(scale), sql, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_whole_run_matches_sql(spark, scale):
    df = extraction.extract_product_features(spark, data_dir(scale))
    assert_same(df, duck(scale), extraction.EXTRACT_PRODUCT_FEATURES_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_stage_counts_match_sql(spark, scale):
    df = extraction.stage_row_counts(spark, data_dir(scale))
    assert_same(df, duck(scale), extraction.STAGE_ROW_COUNTS_SQL)
