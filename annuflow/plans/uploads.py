"""Jobs over uploads and remove clicks: intake, the store, its history and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import uploads as up
from ..session import new_run_dir, prepare
from ..sources.files import delete_written_files, read_stored, write_files
from ..sources.tables import read_table, replace_table


def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.entry_outcomes(read_table(spark, base_dir, "uploads"))


def _removals(spark: SparkSession, base_dir: str) -> DataFrame:
    entries = up.upload_entries(read_table(spark, base_dir, "uploads"))
    return up.removal_events(read_table(spark, base_dir, "file_removals"), entries)


def store_uploads(uploads: DataFrame, store_root: str, out_dir: str) -> DataFrame:
    """Write the winning bytes of every name to the store and the manifest table; return the manifest."""
    outcomes = up.entry_outcomes(uploads)
    replace_table(write_files(up.winning_writes(outcomes, uploads), store_root).distinct(), f"{out_dir}/store_log")
    return replace_table(up.manifest(outcomes), f"{out_dir}/manifest")


def ingest_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every upload entry, store the files under their names and return the manifest."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "ingest")
    return store_uploads(read_table(spark, base_dir, "uploads"), f"{out}/store", out)


def list_store_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after all uploads and removals, ordered by path, with scan visibility."""
    return up.store_state(_outcomes(spark, base_dir), _removals(spark, base_dir)).orderBy("path")


def remove_uploaded_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply remove clicks: delete the files they name and rewrite the manifest without their entries."""
    prepare(spark)
    out = out_dir or new_run_dir(spark, "remove")
    uploads = read_table(spark, base_dir, "uploads")
    manifest = store_uploads(uploads, f"{out}/store", out)
    outcomes, removals = up.entry_outcomes(uploads), _removals(spark, base_dir)
    clicks = replace_table(up.removal_outcomes(outcomes, removals), f"{out}/removals")
    held = replace_table(up.store_state(outcomes, removals), f"{out}/store_files").select("filename")
    gone = clicks.where("deleted").select("filename").distinct().join(held, "filename", "left_anti")
    replace_table(delete_written_files(gone, f"{out}/store"), f"{out}/delete_log")
    replace_table(up.manifest_after_removals(manifest, removals), f"{out}/manifest_after_removals")
    return clicks


def scan_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The brochures that a parse run reads: path, length and bytes of every supported file left in the store."""
    out = out_dir or new_run_dir(spark, "scan")
    remove_uploaded_files(spark, base_dir, out)
    held = spark.read.parquet(f"{out}/store_files").where("visible AND supported")
    return read_stored(held, f"{out}/store")


def store_usage_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes and visible files of the final store per extension."""
    return up.usage_by_type(up.store_state(_outcomes(spark, base_dir), _removals(spark, base_dir)))


def upload_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names written more than once, with the entry whose bytes the store keeps."""
    return up.name_conflicts(_outcomes(spark, base_dir))


def upload_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the entries that cannot reach the parser, with reasons, as their own table."""
    out = out_dir or new_run_dir(spark, "upload-quarantine")
    return replace_table(up.quarantine(_outcomes(spark, base_dir)), f"{out}/upload_quarantine")


def validate_upload_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: whether every name is a .pdf, else the offending names."""
    return up.validate_batches(up.upload_entries(read_table(spark, base_dir, "uploads")))


def upload_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: entries, stored entries and whether all were stored."""
    return up.batch_summary(_outcomes(spark, base_dir))


def owner_upload_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and day: batches, files, outcomes and stored bytes."""
    return up.owner_daily_activity(_outcomes(spark, base_dir))


def pending_parse_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored brochures the parser has not handled since their last write."""
    store = up.store_state(_outcomes(spark, base_dir), _removals(spark, base_dir))
    return up.pending_parse(store, read_table(spark, base_dir, "parse_results"))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check these jobs.
DECODED_UPLOADS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (batch_id, seq) * FROM uploads),
p AS (
  SELECT e.*, split_part(contents, ',', 2) AS payload,
         length(contents) - length(replace(contents, ',', '')) AS commas FROM e
), c AS (
  SELECT p.*, rtrim(payload, '=') AS core, length(payload) - length(rtrim(payload, '=')) AS pads FROM p
), d AS (
  SELECT batch_id, seq, owner_id, filename, uploaded_at,
    CASE WHEN contents IS NULL THEN 'null_contents'
         WHEN commas <> 1 THEN 'bad_shape'
         WHEN NOT regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') OR length(core) % 4 = 1
              OR (pads > 0 AND (length(core) + pads) % 4 <> 0) THEN 'bad_base64' END AS decode_error,
    core || repeat('=', CAST((4 - length(core) % 4) % 4 AS INTEGER)) AS padded
  FROM c
), decoded AS (
  SELECT batch_id, seq, owner_id, filename, uploaded_at,
    coalesce(decode_error, CASE WHEN filename LIKE '%/%' OR filename LIKE '%\%' ESCAPE '!' THEN 'unsafe_name' END) AS store_error,
    CASE WHEN decode_error IS NULL THEN from_base64(padded) END AS data
  FROM d
), m AS (
  SELECT *, CASE WHEN store_error IS NULL THEN 'uploaded' ELSE 'failed' END AS status,
    CASE WHEN store_error IS NULL THEN octet_length(data) END::BIGINT AS length
  FROM decoded
)
"""

STORE_STATE_SQL = DECODED_UPLOADS_SQL + r"""
, w AS (
  SELECT filename, uploaded_at, length FROM m WHERE status = 'uploaded'
  QUALIFY row_number() OVER (PARTITION BY filename ORDER BY uploaded_at DESC, batch_id DESC, seq DESC) = 1
), del AS (
  SELECT x.filename, max(r.requested_at) AS deleted_at
  FROM file_removals r JOIN (SELECT DISTINCT ON (batch_id, seq) batch_id, seq, filename FROM uploads) x USING (batch_id, seq)
  GROUP BY x.filename
), store AS (
  SELECT '/data/brochures/' || w.filename AS path, w.filename, w.length, w.uploaded_at AS modified_at,
    NOT (starts_with(w.filename, '.') OR starts_with(w.filename, '_')) AND w.length > 0 AS visible,
    lower(regexp_extract(w.filename, '(\.[^.]*)$', 1)) IN ('.pdf', '.jpg', '.jpeg', '.png') AS supported
  FROM w LEFT JOIN del USING (filename)
  WHERE del.deleted_at IS NULL OR w.uploaded_at > del.deleted_at
)
"""

LIST_STORE_FILES_SQL = STORE_STATE_SQL + "SELECT * FROM store ORDER BY path"

STORE_USAGE_BY_TYPE_SQL = STORE_STATE_SQL + r"""
SELECT lower(regexp_extract(filename, '(\.[^.]*)$', 1)) AS extension, count(*) AS files,
  coalesce(sum(length), 0)::BIGINT AS bytes, count(*) FILTER (WHERE visible) AS visible_files,
  lower(regexp_extract(filename, '(\.[^.]*)$', 1)) IN ('.pdf', '.jpg', '.jpeg', '.png') AS supported
FROM store GROUP BY 1, 5
"""

PENDING_PARSE_FILES_SQL = STORE_STATE_SQL + """
SELECT s.path, s.modified_at FROM store s
WHERE s.visible AND s.supported
  AND NOT EXISTS (SELECT 1 FROM parse_results r WHERE r.path = s.path AND r.parsed_at >= s.modified_at)
"""

INGEST_UPLOADS_SQL = DECODED_UPLOADS_SQL + """
SELECT batch_id, seq, filename,
  CASE WHEN status = 'uploaded' THEN '/data/brochures/' || filename END AS volume_path,
  status, store_error AS error, length
FROM m
"""

UPLOAD_NAME_CONFLICTS_SQL = DECODED_UPLOADS_SQL + """
SELECT filename, count(*) AS writes, count(DISTINCT data) AS versions,
  min(uploaded_at) AS first_at, max(uploaded_at) AS last_at,
  arg_max(batch_id, (uploaded_at, batch_id, seq)) AS winner_batch_id,
  arg_max(seq, (uploaded_at, batch_id, seq)) AS winner_seq
FROM m WHERE status = 'uploaded' GROUP BY filename HAVING count(*) >= 2
"""

UPLOAD_QUARANTINE_SQL = DECODED_UPLOADS_SQL + r"""
SELECT batch_id, seq, filename, reason FROM (
  SELECT *, coalesce(store_error,
    CASE WHEN length = 0 THEN 'empty_file' END,
    CASE WHEN starts_with(filename, '.') OR starts_with(filename, '_') THEN 'hidden_name' END,
    CASE WHEN lower(regexp_extract(filename, '(\.[^.]*)$', 1)) NOT IN ('.pdf', '.jpg', '.jpeg', '.png') THEN 'unsupported_type' END
  ) AS reason FROM m
) WHERE reason IS NOT NULL
"""

VALIDATE_UPLOAD_BATCHES_SQL = """
WITH e AS (SELECT DISTINCT ON (batch_id, seq) * FROM uploads)
SELECT batch_id, count(*) FILTER (WHERE NOT ends_with(lower(filename), '.pdf')) = 0 AS valid,
  string_agg(filename, ', ' ORDER BY seq) FILTER (WHERE NOT ends_with(lower(filename), '.pdf')) AS invalid_names
FROM e GROUP BY batch_id
"""

UPLOAD_BATCH_SUMMARY_SQL = DECODED_UPLOADS_SQL + """
SELECT batch_id, min(owner_id) AS owner_id, count(*) AS files,
  count(*) FILTER (WHERE status = 'uploaded') AS uploaded,
  count(*) FILTER (WHERE status = 'uploaded') = count(*) AS all_ok, min(uploaded_at) AS first_at
FROM m GROUP BY batch_id
"""

OWNER_UPLOAD_ACTIVITY_SQL = DECODED_UPLOADS_SQL + """
SELECT owner_id, CAST(timezone('UTC', uploaded_at) AS DATE) AS day, count(DISTINCT batch_id) AS batches,
  count(*) AS files, count(*) FILTER (WHERE status = 'uploaded') AS uploaded,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  coalesce(sum(length) FILTER (WHERE status = 'uploaded'), 0)::BIGINT AS bytes
FROM m GROUP BY 1, 2
"""
