"""The extraction run and the jobs over its three stage tables.

A run stores the uploads, takes the parser's envelope for every visible supported file
in the store, writes the parsed table, checks the model with a probe, writes the
responses table from the model's answers and then the features table. Each write
replaces the previous table and is counted while it is written (``observe``), so the
progress report costs no extra scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURE_LABELS, FEATURES, LIST_ITEM_SEPARATOR
from ..operators import documents as docs
from ..operators import features as feat
from ..operators import inference as inf
from ..operators import uploads as up
from ..operators.journal import infer_once
from ..session import new_run_dir, prepare
from ..sources.files import write_files
from ..sources.tables import publish_table, read_table, replace_table
from .documents import PARSED_ENVELOPES_SQL as _ENVELOPES

STAGES = ("parsed", "responses", "features")
# Features tables written by an earlier release lack this column.
RATE_COLUMN = "guaranteed_minimum_interest_rate"


def _counted_write(df: DataFrame, location: str, name: str, schema: str | None = None) -> tuple[DataFrame, int]:
    """Write a stage table to ``location``, or publish it as ``name`` in the catalog's ``schema``; counts its rows."""
    obs = Observation(name)
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    written = publish_table(counted, f"{schema}.{name}", location) if schema else replace_table(counted, location)
    return written, int(obs.get["rows"])


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.parsed_documents(read_table(spark, base_dir, "parse_results"))


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return inf.responses(_parsed(spark, base_dir), inf.latest_answers(read_table(spark, base_dir, "model_calls")))


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.feature_table(_responses(spark, base_dir))


@dataclass
class RunReport:
    """Outcome of one extraction run: a status and row count per stage."""

    stages: list[tuple[str, str, int | None, str | None]] = field(default_factory=list)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def add(self, stage: str, status: str, rows: int | None = None, error: str | None = None) -> None:
        self.stages.append((stage, status, rows, error))

    @property
    def ok(self) -> bool:
        return all(s[1] == "ok" for s in self.stages)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stages, "stage string, status string, rows bigint, error string")


def run_extraction(
    spark: SparkSession,
    uploads: DataFrame,
    removals: DataFrame,
    parse_results: DataFrame,
    model_calls: DataFrame,
    out_dir: str,
    store_root: str,
    schema: str | None = None,
) -> RunReport:
    """Run the whole extraction and write its tables under ``out_dir``.

    The model's answers are taken from ``model_calls``, the log of the hosted model.
    A stage that fails stops the run; tables written before it stay written. With a catalog ``schema``, the stage
    tables also are its ``parsed``, ``responses`` and ``features``, each replaced once its new rows are written.
    """
    prepare(spark)
    report = RunReport()
    entries = up.upload_entries(uploads)
    checks = replace_table(up.validate_batches(entries), f"{out_dir}/batch_checks")
    invalid = checks.where(~F.col("valid")).count()
    report.add("validate", "ok" if invalid == 0 else "invalid_batches", invalid)

    outcomes = up.entry_outcomes(uploads)
    store = replace_table(up.store_state(outcomes, up.removal_events(removals, entries)), f"{out_dir}/store_files")
    # The store receives the newest bytes of every name it holds at the end of the log.
    held = up.winning_writes(outcomes.join(store.select("filename"), "filename", "left_semi"), uploads)
    replace_table(write_files(held, store_root).distinct(), f"{out_dir}/store_log")
    manifest = replace_table(up.manifest(outcomes), f"{out_dir}/manifest")
    report.tables["manifest"] = manifest
    scanned = store.where(F.col("visible") & F.col("supported")).select("path")
    report.add("store", "ok", manifest.where(F.col("status") == "uploaded").count())

    envelopes = parse_results.join(scanned, "path", "left_semi")
    parsed, n_parsed = _counted_write(docs.parsed_documents(envelopes), f"{out_dir}/parsed", "parsed", schema)
    report.tables["parsed"] = parsed
    if n_parsed == 0:
        report.add("parsed", "empty", 0, "no document parsed")
        return report
    report.add("parsed", "ok", n_parsed)

    probe = inf.probes(model_calls).orderBy(F.col("called_at").desc(), F.col("call_id").desc()).limit(1).collect()
    status = probe[0]["status"] if probe else "no_response"
    if status != "ok":
        report.add("probe", status, None, f"model probe returned {status}")
        return report
    report.add("probe", "ok")

    responses, n_resp = _counted_write(inf.responses(parsed, inf.latest_answers(model_calls)), f"{out_dir}/responses", "responses", schema)
    report.tables["responses"] = responses
    report.add("responses", "ok", n_resp)
    features, n_feat = _counted_write(feat.feature_table(responses), f"{out_dir}/features", "features", schema)
    report.tables["features"] = features
    report.add("features", "ok", n_feat)
    return report


def extract_product_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole extraction over the raw tables and return the features table it wrote."""
    out = out_dir or new_run_dir(spark, "extract")
    report = run_extraction(
        spark,
        read_table(spark, base_dir, "uploads"),
        read_table(spark, base_dir, "file_removals"),
        read_table(spark, base_dir, "parse_results"),
        read_table(spark, base_dir, "model_calls"),
        out,
        f"{out}/store",
    )
    replace_table(report.to_frame(spark), f"{out}/run_report")
    if "features" in report.tables:
        return report.tables["features"]
    # The run stopped before inference: no feature rows, with the table's columns.
    return _features(spark, base_dir).limit(0)


def build_response_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the responses table: every parsed document with its model answer or failure."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "responses")
    return replace_table(_responses(spark, base_dir), f"{out}/responses")


def build_feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the features table: the eleven features of every successful response."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "features")
    return replace_table(_features(spark, base_dir), f"{out}/features")


def stage_row_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three stage tables, counting rows as they are written; one row per stage."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "stages")
    parsed, n1 = _counted_write(_parsed(spark, base_dir), f"{out}/parsed", "parsed")
    responses, n2 = _counted_write(
        inf.responses(parsed, inf.latest_answers(read_table(spark, base_dir, "model_calls"))), f"{out}/responses", "responses"
    )
    _, n3 = _counted_write(feat.feature_table(responses), f"{out}/features", "features")
    return spark.createDataFrame(list(zip(STAGES, (n1, n2, n3))), "stage string, row_count bigint")


def ensure_rate_column(spark: SparkSession, features: DataFrame, table: str | None = None) -> DataFrame:
    """Make sure the features table has a nullable minimum-rate column.

    For a catalog table the column is added with ``ALTER TABLE``; an existing column
    counts as success. A table read from files gets the column as NULL when missing.
    """
    if RATE_COLUMN in features.columns:
        return features
    if table:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({RATE_COLUMN} STRING)")
        return spark.table(table)
    return features.withColumn(RATE_COLUMN, F.lit(None).cast("string"))


def refresh_spec_card(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product card from the features table written by this run."""
    features = build_feature_table(spark, base_dir, out_dir)
    return feat.spec_card(ensure_rate_column(spark, features))


def probe_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return inf.probes(read_table(spark, base_dir, "model_calls"))


def latest_probe_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return inf.latest_probes(read_table(spark, base_dir, "model_calls"))


def model_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return inf.error_summary(read_table(spark, base_dir, "model_calls"))


def model_retry_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return inf.retry_stats(read_table(spark, base_dir, "model_calls"))


def model_calls_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return inf.daily_calls(read_table(spark, base_dir, "model_calls"))


def response_json_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return feat.json_anomalies(_responses(spark, base_dir))


def feature_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return feat.coverage(_features(spark, base_dir))


def list_feature_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return feat.list_value_counts(_features(spark, base_dir))


def feature_fill_by_endpoint_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature fill rates per model endpoint and week of the answering call."""
    prepare(spark)
    return feat.fill_by_endpoint_week(_features(spark, base_dir), read_table(spark, base_dir, "model_calls"))


def format_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return feat.preview_rows(_features(spark, base_dir))


def preview_stage_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first rows of the three extraction tables, to check a run at a glance."""
    prepare(spark)
    parsed = docs.parsed_documents(read_table(spark, base_dir, "parse_results"))
    return feat.stage_preview(parsed, _responses(spark, base_dir), _features(spark, base_dir))


def product_pricing_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product's terms as numbers that pricing models and dashboards can compare."""
    prepare(spark)
    return feat.pricing_terms(_features(spark, base_dir))


def check_feature_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many extracted values the brochure they came from really holds."""
    prepare(spark)
    return feat.source_checks(_features(spark, base_dir))


def trace_upload_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every uploaded file ended on its way through store, parser and model."""
    uploads = read_table(spark, base_dir, "uploads")
    outcomes = up.entry_outcomes(uploads)
    removals = up.removal_events(read_table(spark, base_dir, "file_removals"), up.upload_entries(uploads))
    answers = feat.answer_outcomes(build_response_table(spark, base_dir))
    return up.trace_entries(outcomes, up.write_fates(outcomes, removals), read_table(spark, base_dir, "parse_results"), answers)


def format_option_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return feat.option_lists(_features(spark, base_dir))


def extract_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features read from labelled brochure lines, for every parsed document."""
    prepare(spark)
    return feat.rule_features(_parsed(spark, base_dir))


class LabelledLineModel:
    """A local model backend: answers with the labelled-line features as one JSON object.

    It stands in for the hosted model where none is reachable, with the same answer
    shape, so the inference stage can run end to end.
    """

    def __init__(self):
        self._patterns = {
            name: re.compile(r"^" + re.escape(label) + r":(.*)$", re.IGNORECASE | re.ASCII)
            for name, label in FEATURE_LABELS.items()
        }

    def __call__(self, text: str) -> str:
        import json

        lines = [line.strip() for line in text.split("\n")]
        answer = {}
        for name, is_list in FEATURES:
            value = next((m.group(1).strip() for line in lines if (m := self._patterns[name].match(line))), "")
            if not value:
                answer[name] = None
            elif is_list:
                answer[name] = [i.strip() for i in value.split(LIST_ITEM_SEPARATOR) if i.strip()]
            else:
                answer[name] = value
        return json.dumps(answer)


def infer_batch(spark: SparkSession, base_dir: str, model=None, journal: str | None = None) -> DataFrame:
    """Call a model for every parsed document, once per different text; failures are rows, never job failures.

    Answers are kept in ``journal``; given again, only texts that it doesn't answer are sent.
    """
    prepare(spark)
    return infer_once(_parsed(spark, base_dir), model or LabelledLineModel(), journal or new_run_dir(spark, "journal"))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check these jobs.

_LIST_KEYS = ("issuing_company", "withdrawal_options", "available_riders")
_TEXT_KEYS = tuple(n for n, is_list in FEATURES if not is_list)


def _feature_sql(name: str) -> str:
    if name in _LIST_KEYS:
        inner = f"json_extract_string(v, '$.{name}')"
        return (
            f"CASE json_type(v, '$.{name}') WHEN 'ARRAY' THEN json_extract_string(v, '$.{name}[*]') "
            f"WHEN 'VARCHAR' THEN CASE WHEN json_valid({inner}) AND json_type({inner}) = 'ARRAY' "
            f"THEN json_extract_string({inner}, '$[*]') END END AS {name}"
        )
    return f"json_extract_string(v, '$.{name}') AS {name}"


FEATURE_ROWS_SQL = _ENVELOPES + """
, parsed AS (
  SELECT path, string_agg(content, chr(10) || chr(10) ORDER BY idx) AS text
  FROM exploded WHERE content IS NOT NULL GROUP BY path
), latest AS (
  SELECT path, result, error_message FROM model_calls WHERE call_kind = 'document' AND path IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY called_at DESC, call_id DESC) = 1
), responses AS (
  SELECT p.path, p.text AS input, l.result AS response, l.error_message AS error
  FROM parsed p LEFT JOIN latest l USING (path)
), ok AS (
  SELECT path, input, response,
    CASE WHEN json_valid(response) AND json_type(response) = 'OBJECT' THEN response::JSON END AS v
  FROM responses WHERE error IS NULL
), feats AS (
  SELECT path, input, NULL::VARCHAR AS error, """ + ",\n    ".join(_feature_sql(n) for n, _ in FEATURES) + """,
    response AS features
  FROM ok
)
"""

BUILD_FEATURE_TABLE_SQL = FEATURE_ROWS_SQL + "SELECT * FROM feats"

FEATURE_COVERAGE_SQL = FEATURE_ROWS_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS feature, count(*) AS rows, count({n}) AS filled, "
    f"CASE WHEN count(*) > 0 THEN count({n}) / count(*) ELSE 0.0 END AS share FROM feats"
    for n, _ in FEATURES
)

LIST_FEATURE_VALUE_COUNTS_SQL = FEATURE_ROWS_SQL + """
, items AS (
""" + " UNION ALL ".join(
    f"SELECT DISTINCT path, '{n}' AS feature, unnest({n}) AS value FROM feats" for n in _LIST_KEYS
) + """
)
SELECT feature, value, count(DISTINCT path) AS products FROM items
WHERE value IS NOT NULL AND value <> '' GROUP BY feature, value
"""

FORMAT_OPTION_LISTS_SQL = FEATURE_ROWS_SQL + """
SELECT path, """ + ",\n  ".join(
    f"CASE WHEN {n} IS NULL THEN 'No data available' "
    f"ELSE array_to_string(list_filter({n}, lambda x: x IS NOT NULL AND x <> ''), ', ') END AS {alias}"
    for n, alias in (("withdrawal_options", "withdrawal_display"), ("available_riders", "riders_display"), ("issuing_company", "issuers_display"))
) + " FROM feats"

FORMAT_FEATURE_TABLE_SQL = FEATURE_ROWS_SQL + """
SELECT path, """ + ",\n  ".join(
    (f"coalesce(array_to_string(list_filter({n}, lambda x: x IS NOT NULL), ', '), '') AS {n}" if n in _LIST_KEYS
     else f"coalesce({n}, '') AS {n}")
    for n, _ in FEATURES[:10]
) + " FROM feats"

RESPONSE_JSON_ANOMALIES_SQL = FEATURE_ROWS_SQL + """
SELECT path, v IS NOT NULL AS valid_json,
  coalesce(starts_with(regexp_replace(response, '^\\s+', ''), '```'), false) AS fenced,
  CASE WHEN v IS NULL THEN 11 ELSE """ + " + ".join(
    f"(CASE WHEN coalesce(json_type(v, '$.{n}'), 'NULL') = 'NULL' THEN 1 ELSE 0 END)" for n, _ in FEATURES
) + """ END::INTEGER AS missing_keys,
  CASE WHEN v IS NULL THEN 0 ELSE len(list_filter(list_distinct(json_keys(v)), lambda k: k NOT IN (""" + ", ".join(
    f"'{n}'" for n, _ in FEATURES
) + """))) END::INTEGER AS extra_keys,
  CASE WHEN v IS NULL THEN 0 ELSE """ + " + ".join(
    f"(CASE WHEN json_type(v, '$.{n}') = 'VARCHAR' THEN 1 ELSE 0 END)" for n in _LIST_KEYS
) + """ END::INTEGER AS lists_as_text
FROM ok
"""

REFRESH_SPEC_CARD_SQL = FEATURE_ROWS_SQL + """
, top AS (SELECT * FROM feats ORDER BY input DESC, path ASC LIMIT 1),
n AS (SELECT count(*) AS n FROM top)
SELECT
  CASE WHEN n = 0 THEN 'Upload docs' ELSE coalesce(surrender_charge_schedule, 'No data available') END AS surrender_charge_period,
  CASE WHEN n = 0 THEN 'Upload docs' ELSE coalesce(guarantee_period, 'No data available') END AS initial_guarantee_period,
  CASE WHEN n = 0 THEN 'Upload docs' ELSE coalesce(guaranteed_minimum_interest_rate, 'No data available') END AS guaranteed_minimum_interest_rate,
  n > 0 AND surrender_charge_schedule IS NOT NULL AS surrender_has_data,
  n > 0 AND guarantee_period IS NOT NULL AS guarantee_has_data,
  n > 0 AND guaranteed_minimum_interest_rate IS NOT NULL AS rate_has_data
FROM n LEFT JOIN top ON true
"""

_PROBE_STATUS = """CASE WHEN contains(error_message, 'RESOURCE_DOES_NOT_EXIST') OR contains(error_message, 'does not exist') THEN 'not_found'
       WHEN error_message IS NOT NULL THEN 'error'
       WHEN result IS NULL OR result = '' THEN 'no_response' ELSE 'ok' END"""

PROBE_MODEL_SQL = f"""
SELECT call_id, endpoint, called_at, {_PROBE_STATUS} AS status FROM model_calls WHERE call_kind = 'probe'
"""

LATEST_PROBE_STATUS_SQL = f"""
WITH p AS (SELECT call_id, endpoint, called_at, {_PROBE_STATUS} AS status FROM model_calls WHERE call_kind = 'probe')
SELECT endpoint, arg_max(status, (called_at, call_id)) AS status, max(called_at) AS checked_at,
  count(*) AS probes, count(*) FILTER (WHERE status = 'ok') AS ok_probes
FROM p GROUP BY endpoint
"""

MODEL_ERROR_SUMMARY_SQL = """
SELECT endpoint, error_message, count(*) AS calls, count(DISTINCT path) AS documents,
  min(called_at) AS first_at, max(called_at) AS last_at
FROM model_calls WHERE call_kind = 'document' AND error_message IS NOT NULL GROUP BY endpoint, error_message
"""

MODEL_RETRY_STATS_SQL = """
SELECT path, count(*) AS calls, count(error_message) AS failed_calls,
  arg_max(CASE WHEN error_message IS NOT NULL THEN 'failed' WHEN result IS NULL OR result = '' THEN 'empty' ELSE 'ok' END,
          (called_at, call_id)) AS final_status,
  min(called_at) AS first_at, max(called_at) AS last_at
FROM model_calls WHERE call_kind = 'document' AND path IS NOT NULL GROUP BY path
"""

MODEL_CALLS_DAILY_SQL = """
SELECT endpoint, CAST(timezone('UTC', called_at) AS DATE) AS day, count(*) AS calls,
  count(error_message) AS failed, count(DISTINCT path) AS documents
FROM model_calls WHERE call_kind = 'document' GROUP BY 1, 2
"""

EXTRACT_BY_RULES_SQL = _ENVELOPES + """
, parsed AS (
  SELECT path, string_agg(content, chr(10) || chr(10) ORDER BY idx) AS text
  FROM exploded WHERE content IS NOT NULL GROUP BY path
), lines AS (
  SELECT path, list_transform(string_split(text, chr(10)), lambda l: regexp_replace(l, '^\\s+|\\s+$', '', 'g')) AS ls FROM parsed
), vals AS (
  SELECT path, """ + ",\n    ".join(
    f"nullif(regexp_replace(regexp_replace(list_filter(ls, lambda l: regexp_matches(l, '(?i)^{FEATURE_LABELS[n]}:'))[1], "
    f"'(?i)^{FEATURE_LABELS[n]}:', ''), '^\\s+|\\s+$', '', 'g'), '') AS {n}"
    for n, _ in FEATURES
) + """
  FROM lines
)
SELECT path, """ + ",\n  ".join(
    (f"list_filter(list_transform(string_split({n}, ';'), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS {n}"
     if n in _LIST_KEYS else n)
    for n, _ in FEATURES
) + " FROM vals"

STAGE_ROW_COUNTS_SQL = FEATURE_ROWS_SQL + """
SELECT 'parsed' AS stage, count(*) AS row_count FROM parsed
UNION ALL SELECT 'responses', count(*) FROM responses
UNION ALL SELECT 'features', count(*) FROM feats
"""


def _with_store(sql: str) -> str:
    from .uploads import STORE_STATE_SQL

    body = sql.lstrip()
    assert body.upper().startswith("WITH")
    return STORE_STATE_SQL + ",\n" + body[4:]


# The whole run: feature rows of the visible, supported files left in the store.
EXTRACT_PRODUCT_FEATURES_SQL = _with_store(FEATURE_ROWS_SQL) + """
SELECT f.* FROM feats f JOIN store s ON s.path = f.path AND s.visible AND s.supported
"""

FEATURE_FILL_BY_ENDPOINT_WEEK_SQL = FEATURE_ROWS_SQL + """
, answered_by AS (
  SELECT path, endpoint, CAST(timezone('UTC', called_at) AS DATE) AS day FROM model_calls
  WHERE call_kind = 'document' AND path IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY called_at DESC, call_id DESC) = 1
), rows AS (
  SELECT f.*, a.endpoint, CAST(date_trunc('week', a.day) AS DATE) AS week_start FROM feats f JOIN answered_by a USING (path)
)
""" + " UNION ALL ".join(
    f"SELECT endpoint, week_start, '{n}' AS feature, count(*) AS documents, count({n}) AS filled, "
    f"count({n}) / count(*) AS share FROM rows GROUP BY endpoint, week_start"
    for n, _ in FEATURES
)

TRACE_UPLOAD_OUTCOMES_SQL = _with_store(FEATURE_ROWS_SQL) + """
, store_events AS (
  SELECT filename, uploaded_at AS t, 0 AS kind, batch_id, seq FROM m WHERE status = 'uploaded'
  UNION ALL
  SELECT x.filename, r.requested_at, 1, NULL, NULL
  FROM file_removals r JOIN (SELECT DISTINCT batch_id, seq, filename FROM uploads) x USING (batch_id, seq)
), followed AS (
  SELECT batch_id, seq, lead(kind) OVER (PARTITION BY filename ORDER BY t, kind, batch_id, seq) AS next_kind FROM store_events
), traced AS (
  SELECT m.*, next_kind, CASE WHEN status = 'uploaded' THEN '/data/brochures/' || filename END AS path
  FROM m LEFT JOIN followed USING (batch_id, seq)
)
SELECT t.batch_id, t.seq, t.filename, t.path, CASE
    WHEN t.status = 'failed' THEN 'failed'
    WHEN t.next_kind = 1 THEN 'removed'
    WHEN t.next_kind = 0 THEN 'replaced'
    WHEN NOT (s.visible AND s.supported) THEN 'skipped'
    WHEN t.path NOT IN (SELECT path FROM parse_results) THEN 'not_parsed'
    WHEN r.path IS NULL THEN 'parse_failed'
    WHEN r.error IS NOT NULL THEN 'model_failed'
    WHEN r.response IS NULL THEN 'no_answer'
    WHEN """ + " AND ".join(f"f.{n} IS NULL" for n, _ in FEATURES) + """ THEN 'no_features'
    ELSE 'extracted' END AS outcome
FROM traced t LEFT JOIN store s ON s.path = t.path LEFT JOIN responses r ON r.path = t.path LEFT JOIN feats f ON f.path = t.path
"""

_SOURCE_NUMBER = r"[0-9]+(?:,[0-9]{3}\b)*(?:\.[0-9]+)?(?:e[+-]?[0-9]+)?"

CHECK_FEATURE_SOURCES_SQL = FEATURE_ROWS_SQL + r"""
, items AS (
""" + " UNION ALL ".join(
    f"SELECT path, input, '{n}' AS feature, " + (f"unnest({n})" if is_list else n) + " AS item FROM feats" for n, is_list in FEATURES
) + r"""
), plain AS (
  SELECT DISTINCT path, feature, trim(regexp_replace(lower(item), '[ \t\n\r]+', ' ', 'g')) AS item,
    trim(regexp_replace(lower(input), '[ \t\n\r]+', ' ', 'g')) AS input
  FROM items WHERE item IS NOT NULL
)
SELECT path, feature, count(*) AS items, count(*) FILTER (WHERE
    regexp_matches(input, '(^|[^a-z0-9])' || regexp_escape(item) || '($|[^a-z0-9])')
    OR (regexp_full_match(item, '""" + _SOURCE_NUMBER + r"""') AND list_contains(
      list_transform(regexp_extract_all(input, '""" + _SOURCE_NUMBER + r"""'), lambda n: TRY_CAST(replace(n, ',', '') AS DECIMAL(18,4))),
      TRY_CAST(replace(item, ',', '') AS DECIMAL(18,4))))) AS found
FROM plain WHERE item <> '' GROUP BY path, feature
"""
