"""Jobs over the parser's log: parsed table, rejected documents, items, buckets, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import documents as docs
from ..session import new_run_dir, prepare
from ..sources.tables import read_table, replace_table
from .uploads import scan_documents


def build_parsed_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed table (one text per document that parses) and return it."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "parsed")
    parsed = docs.parsed_documents(read_table(spark, base_dir, "parse_results"))
    return replace_table(parsed, f"{out}/parsed")


def parse_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the supported documents that fail to parse, with reasons, as their own table."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "parse-quarantine")
    rejects = docs.parse_rejects(read_table(spark, base_dir, "parse_results"))
    return replace_table(rejects, f"{out}/parse_rejects")


def explode_parse_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The kept text items of every parsed document with their positions."""
    prepare(spark)
    return docs.document_items(read_table(spark, base_dir, "parse_results"))


def parse_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every visible, supported file of the store (built from the uploads) into an envelope."""
    return docs.parse_text_files(scan_documents(spark, base_dir), data_col="content")


def duplicate_brochures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed brochures whose text is identical under different paths."""
    from ..operators.features import duplicate_texts

    prepare(spark)
    return duplicate_texts(docs.parsed_documents(read_table(spark, base_dir, "parse_results")))


def path_buckets(spark: SparkSession, base_dir: str, buckets: int = 4) -> DataFrame:
    """Stable CRC-32 bucket of every logged path."""
    return docs.path_buckets(read_table(spark, base_dir, "parse_results"), buckets)


def approx_brochure_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of parsed text length."""
    prepare(spark)
    return docs.text_length_quantiles(docs.parsed_documents(read_table(spark, base_dir, "parse_results")))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check these jobs.
PARSED_ENVELOPES_SQL = r"""
WITH env AS (
  SELECT DISTINCT ON (path) path, parsed FROM parse_results
  WHERE lower(regexp_extract(path, '(\.[^.]*)$', 1)) IN ('.pdf', '.jpg', '.jpeg', '.png')
), j AS (
  SELECT path, CASE WHEN json_valid(parsed) THEN parsed::JSON END AS v FROM env
), sel AS (
  SELECT path, v,
    coalesce(json_type(v, '$.error_status') <> 'NULL', false) AS failed,
    CASE WHEN json_type(v, '$.metadata.version') = 'VARCHAR'
              AND json_extract_string(v, '$.metadata.version') = '1.0'
         THEN json_extract(v, '$.document.pages') ELSE json_extract(v, '$.document.elements') END AS items
  FROM j
), arr AS (
  SELECT path, v, failed, CASE WHEN json_type(items) = 'ARRAY' THEN items END AS items FROM sel
), exploded AS (
  SELECT path, i AS idx, json_extract_string(items, '$[' || i || '].content') AS content
  FROM arr, range(coalesce(json_array_length(items), 0)::BIGINT) t(i)
  WHERE v IS NOT NULL AND NOT failed
)
"""

EXPLODE_PARSE_ELEMENTS_SQL = PARSED_ENVELOPES_SQL + """
SELECT path, idx::INTEGER AS idx, content FROM exploded WHERE content IS NOT NULL
"""

PARSED_TEXT_SQL = PARSED_ENVELOPES_SQL + """
SELECT path, string_agg(content, chr(10) || chr(10) ORDER BY idx) AS text
FROM exploded WHERE content IS NOT NULL GROUP BY path
"""

PARSE_QUARANTINE_SQL = PARSED_ENVELOPES_SQL + """
, kept AS (SELECT path, count(content) AS n FROM exploded GROUP BY path)
SELECT a.path,
  CASE WHEN a.v IS NULL THEN 'invalid_json'
       WHEN a.failed THEN 'error_status'
       WHEN coalesce(json_array_length(a.items), 0) = 0 THEN 'no_items'
       ELSE 'no_content' END AS reason,
  CASE WHEN a.v IS NOT NULL AND a.failed THEN
       CASE WHEN json_type(a.v, '$.error_status') = 'VARCHAR' THEN json_extract_string(a.v, '$.error_status')
            ELSE json_extract(a.v, '$.error_status')::VARCHAR END END AS error_status
FROM arr a LEFT JOIN kept k USING (path)
WHERE a.v IS NULL OR a.failed OR coalesce(k.n, 0) = 0
"""

DUPLICATE_BROCHURES_SQL = PARSED_ENVELOPES_SQL + """
, texts AS (
  SELECT path, string_agg(content, chr(10) || chr(10) ORDER BY idx) AS text
  FROM exploded WHERE content IS NOT NULL GROUP BY path
)
SELECT * FROM (
  SELECT sha256(text) AS text_sha256, path, count(*) OVER (PARTITION BY sha256(text)) AS documents, length(text) AS chars
  FROM texts
) WHERE documents >= 2
"""
