"""Uploads, the upload manifest and the brochure store's history.

An upload entry is one file of one batch, ``(batch_id, seq)``, whose ``contents`` is a
data URL ``<header>,<base64 payload>``. Decoding, validation and every store question
(what is stored now, what was replaced, what a remove click deleted) are answered from
the upload and removal tables with aggregations keyed by file name, so no step needs
the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import (
    SCAN_EXTENSIONS,
    UPLOAD_EXTENSION,
    extension,
    is_hidden,
    is_supported,
    is_unsafe,
    store_path,
)
from ..functions.ordered import running_max
from ..functions.timex import utc_date

# Characters of the standard base64 alphabet, with up to two padding characters.
BASE64_PAYLOAD = r"^[A-Za-z0-9+/]*={0,2}\z"


def upload_entries(uploads: DataFrame) -> DataFrame:
    """One row per upload entry; rows equal in ``(batch_id, seq)`` are logged client retries.

    Columns that a job doesn't use, such as the file contents, are not read.
    """
    return uploads.dropDuplicates(["batch_id", "seq"])


def entry_outcomes(uploads: DataFrame) -> DataFrame:
    """Every upload entry's status, stored length and content hash, without the file contents.

    They are worked out while the rows are read, so no contents are shuffled to find copies.
    """
    small = decode_entries(uploads).select(
        "batch_id", "seq", "owner_id", "filename", "uploaded_at", "store_error", "status", "length", "version"
    )
    return upload_entries(small)


def decode_entries(entries: DataFrame) -> DataFrame:
    """Add ``data`` (decoded bytes or NULL), ``decode_error`` and ``status`` to each entry.

    The payload decodes when ``contents`` holds exactly one comma and the text after
    it is base64 (padding optional). A name with '/' or '\\' is refused as unsafe.
    """
    commas = F.size(F.split(F.col("contents"), ",", -1)) - 1
    payload = F.substring_index(F.col("contents"), ",", -1)
    decoded = F.try_to_binary(payload, F.lit("base64"))
    decode_error = (
        F.when(F.col("contents").isNull(), F.lit("null_contents"))
        .when(commas != 1, F.lit("bad_shape"))
        .when(~payload.rlike(BASE64_PAYLOAD) | decoded.isNull(), F.lit("bad_base64"))
    )
    return (
        entries.withColumn("decode_error", decode_error)
        .withColumn("data", F.when(F.col("decode_error").isNull(), decoded))
        .withColumn(
            "store_error",
            F.coalesce(F.col("decode_error"), F.when(is_unsafe(F.col("filename")), F.lit("unsafe_name"))),
        )
        .withColumn("status", F.when(F.col("store_error").isNull(), F.lit("uploaded")).otherwise(F.lit("failed")))
        .withColumn("length", F.when(F.col("status") == "uploaded", F.octet_length("data").cast("long")))
        .withColumn("version", F.sha2(F.col("data"), 256))
    )


def manifest(decoded: DataFrame) -> DataFrame:
    """The upload manifest: one status per entry, with the store path and byte count when stored."""
    uploaded = F.col("status") == "uploaded"
    return decoded.select(
        "batch_id",
        "seq",
        "filename",
        F.when(uploaded, store_path(F.col("filename"))).alias("volume_path"),
        "status",
        F.when(~uploaded, F.col("store_error")).alias("error"),
        "length",
    )


def winning_writes(outcomes: DataFrame, uploads: DataFrame) -> DataFrame:
    """``filename, data`` of the last successful write of each name (latest ``uploaded_at``, then highest batch and seq).

    The winners are chosen from the small ``outcomes`` (see `entry_outcomes`); only their rows of
    ``uploads`` are decoded. A logged retry of a winner gives the same file once more.
    """
    last = (
        outcomes.where(F.col("status") == "uploaded")
        .groupBy("filename")
        .agg(F.max(F.struct("uploaded_at", "batch_id", "seq")).alias("w"))
        .select("w.batch_id", "w.seq")
    )
    return decode_entries(uploads.join(last, ["batch_id", "seq"], "left_semi")).select("filename", "data")


def removal_events(removals: DataFrame, entries: DataFrame) -> DataFrame:
    """Each remove click with the entry it names: ``found`` and the entry's file name."""
    named = entries.select("batch_id", "seq", F.col("filename").alias("entry_filename"))
    return removals.join(named, ["batch_id", "seq"], "left").select(
        "removal_id",
        "batch_id",
        "seq",
        F.col("entry_filename").isNotNull().alias("found"),
        F.coalesce(F.col("entry_filename"), F.col("filename")).alias("filename"),
        "requested_at",
    )


def held_files(decoded: DataFrame, removal_evts: DataFrame) -> DataFrame:
    """Files held at the end, with the hash of their bytes (``version``): one row per name whose last event is a write.

    Per name, writes and deletes apply in time order with a write first on ties, so a
    name is held when its latest write is later than its latest delete.
    """
    writes = decoded.where(F.col("status") == "uploaded").groupBy("filename").agg(
        F.max(F.struct("uploaded_at", "batch_id", "seq", "length", "version")).alias("w")
    )
    deletes = removal_evts.where("found").groupBy("filename").agg(F.max("requested_at").alias("deleted_at"))
    return (
        writes.join(deletes, "filename", "left")
        .where(F.col("deleted_at").isNull() | (F.col("w.uploaded_at") > F.col("deleted_at")))
        .select(
            store_path(F.col("filename")).alias("path"),
            "filename",
            F.col("w.length").alias("length"),
            F.col("w.uploaded_at").alias("modified_at"),
            (~is_hidden(F.col("filename")) & (F.col("w.length") > 0)).alias("visible"),
            is_supported(F.col("filename")).alias("supported"),
            F.col("w.version").alias("version"),
        )
    )


def store_state(decoded: DataFrame, removal_evts: DataFrame) -> DataFrame:
    """Files held at the end, without the hash of their bytes (see `held_files`)."""
    return held_files(decoded, removal_evts).drop("version")


def removal_outcomes(decoded: DataFrame, removal_evts: DataFrame) -> DataFrame:
    """Per remove click: whether the store held the named file just before it.

    A click deletes when a write of the name falls after the previous delete of that
    name and not after the click itself. Only names that were clicked are looked at. The
    latest write before each click is a blocked running maximum over an event key that
    puts writes before deletes of the same instant, so a name written millions of times
    is scanned by many tasks.
    """
    micros = F.unix_micros
    deletes = removal_evts.where("found").select("removal_id", "filename", F.col("requested_at").alias("t"))
    writes = (
        decoded.where(F.col("status") == "uploaded")
        .join(deletes.select("filename").distinct(), "filename", "left_semi")
        .select(
            F.lit(None).cast("long").alias("removal_id"), "filename", F.col("uploaded_at").alias("t"),
            micros(F.col("uploaded_at")).alias("w"),
        )
    )
    events = writes.withColumn("ok", micros(F.col("t")) * 2).unionByName(
        deletes.withColumn("w", F.lit(None).cast("long")).withColumn("ok", micros(F.col("t")) * 2 + 1)
    )
    scanned = running_max(events, "filename", "ok", "w", "last_write", block_bits=36)
    delete_order = Window.partitionBy("filename").orderBy("t", "removal_id")
    outcome = (
        scanned.where(F.col("removal_id").isNotNull())
        .withColumn("prev_delete", micros(F.lag("t").over(delete_order)))
        .select(
            "removal_id",
            (F.col("last_write").isNotNull() & (F.col("prev_delete").isNull() | (F.col("last_write") > F.col("prev_delete")))).alias("deleted"),
        )
    )
    return removal_evts.join(outcome, "removal_id", "left").select(
        "removal_id", "batch_id", "seq", "filename", "found", F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted")
    )


def write_fates(outcomes: DataFrame, removal_evts: DataFrame) -> DataFrame:
    """What became of every stored entry's file: ``batch_id, seq, fate``, which is held, removed or replaced.

    A delete removes the latest write before it, found by a blocked running maximum, so a name written
    millions of times is scanned by many tasks. Of the other writes, the latest of each name is still held.
    """
    write = F.struct("uploaded_at", "batch_id", "seq")
    stored = outcomes.where(F.col("status") == "uploaded")
    deletes = removal_evts.where("found").select("filename", (F.unix_micros("requested_at") * 2 + 1).alias("ok")).distinct()
    writes = stored.join(deletes.select("filename").distinct(), "filename", "left_semi").select(
        "filename", (F.unix_micros("uploaded_at") * 2).alias("ok"), write.alias("write")
    )
    events = writes.unionByName(deletes, allowMissingColumns=True)
    hit = running_max(events, "filename", "ok", "write", "last_write", block_bits=36).where("write IS NULL AND last_write IS NOT NULL")
    removed = hit.select("last_write.batch_id", "last_write.seq").distinct().withColumn("removed", F.lit(True))
    latest = stored.groupBy("filename").agg(F.max(write).alias("w")).select("w.batch_id", "w.seq", F.lit(True).alias("latest"))
    return (
        stored.join(removed, ["batch_id", "seq"], "left")
        .join(latest, ["batch_id", "seq"], "left")
        .select("batch_id", "seq", F.when(F.col("removed"), "removed").when(F.col("latest"), "held").otherwise("replaced").alias("fate"))
    )


def trace_entries(outcomes: DataFrame, fates: DataFrame, parse_results: DataFrame, answers: DataFrame) -> DataFrame:
    """Where every upload entry ended: ``batch_id, seq, filename, path, outcome``.

    ``outcome`` is failed, removed, replaced, skipped (by the scan), not_parsed, parse_failed or the model
    step's (``answers``: ``path, outcome``). Only files still held are looked up by path, each once.
    """
    name = F.col("filename")
    traced = outcomes.join(fates, ["batch_id", "seq"], "left").select(
        "batch_id", "seq", "filename",
        F.when(F.col("status") == "uploaded", store_path(name)).alias("path"),
        F.when(F.col("fate").isNull(), "failed")
        .when(F.col("fate") != "held", F.col("fate"))
        .when(is_hidden(name) | (F.col("length") == 0) | ~is_supported(name), "skipped")
        .alias("stopped"),
    )
    parsed = parse_results.select(F.col("path").alias("scanned")).distinct().withColumn("logged", F.lit(True))
    scanned = F.when(F.col("stopped").isNull(), F.col("path"))
    later = parsed.join(answers.withColumnRenamed("path", "scanned"), "scanned", "left")
    return traced.withColumn("scanned", scanned).join(later, "scanned", "left").select(
        "batch_id", "seq", "filename", "path",
        F.coalesce("stopped", F.when(F.col("logged").isNull(), "not_parsed"), "outcome", F.lit("parse_failed")).alias("outcome"),
    )


def manifest_after_removals(manifest_df: DataFrame, removal_evts: DataFrame) -> DataFrame:
    """The manifest without the entries that remove clicks named, in upload order."""
    removed = removal_evts.where("found").select("batch_id", "seq")
    return manifest_df.join(removed, ["batch_id", "seq"], "left_anti").orderBy("batch_id", "seq")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Entries that cannot reach the parser, with the first reason that stops each."""
    name = F.col("filename")
    reason = F.coalesce(
        F.col("store_error"),
        F.when(F.col("length") == 0, F.lit("empty_file")),
        F.when(is_hidden(name), F.lit("hidden_name")),
        F.when(~is_supported(name), F.lit("unsupported_type")),
    )
    return decoded.select("batch_id", "seq", "filename", reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_batches(entries: DataFrame) -> DataFrame:
    """Per batch: valid when every name ends in .pdf (any case), else the failing names in seq order."""
    bad = ~F.lower(F.col("filename")).endswith(UPLOAD_EXTENSION)
    agg = entries.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.when(bad, F.struct("seq", "filename")))).alias("bad")
    )
    return agg.select(
        "batch_id",
        (F.size("bad") == 0).alias("valid"),
        F.when(F.size("bad") > 0, F.array_join(F.transform("bad", lambda b: b["filename"]), ", ")).alias("invalid_names"),
    )


def batch_summary(decoded: DataFrame) -> DataFrame:
    """Per batch: entries, stored entries, full success flag, owner and first upload time."""
    return decoded.groupBy("batch_id").agg(
        F.min("owner_id").alias("owner_id"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "uploaded").alias("uploaded"),
        F.min("uploaded_at").alias("first_at"),
    ).select("batch_id", "owner_id", "files", "uploaded", (F.col("uploaded") == F.col("files")).alias("all_ok"), "first_at")


def owner_daily_activity(decoded: DataFrame) -> DataFrame:
    """Per owner and UTC day: batches, entries, stored and failed entries, stored bytes."""
    uploaded = F.col("status") == "uploaded"
    return decoded.groupBy("owner_id", utc_date(F.col("uploaded_at")).alias("day")).agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(uploaded).alias("uploaded"),
        F.count_if(~uploaded).alias("failed"),
        F.coalesce(F.sum(F.when(uploaded, F.col("length"))), F.lit(0)).cast("long").alias("bytes"),
    )


def name_conflicts(decoded: DataFrame) -> DataFrame:
    """Names stored more than once: writes, distinct contents, time span and the kept entry."""
    ok = decoded.where(F.col("status") == "uploaded")
    return (
        ok.groupBy("filename")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("version").alias("versions"),
            F.min("uploaded_at").alias("first_at"),
            F.max("uploaded_at").alias("last_at"),
            F.max(F.struct("uploaded_at", "batch_id", "seq")).alias("w"),
        )
        .where(F.col("writes") >= 2)
        .select(
            "filename", "writes", "versions", "first_at", "last_at",
            F.col("w.batch_id").alias("winner_batch_id"), F.col("w.seq").alias("winner_seq"),
        )
    )


def usage_by_type(store: DataFrame) -> DataFrame:
    """The store's files, bytes and scan-visible files per lower-cased extension."""
    return store.groupBy(extension(F.col("filename")).alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if("visible").alias("visible_files"),
    ).withColumn("supported", F.col("extension").isin(*SCAN_EXTENSIONS))


def pending_parse(store: DataFrame, parse_results: DataFrame) -> DataFrame:
    """Visible, supported stored files with no parser run at or after their last write."""
    candidates = store.where(F.col("visible") & F.col("supported")).select("path", "modified_at")
    runs = parse_results.select(F.col("path").alias("p_path"), "parsed_at")
    return candidates.join(
        runs,
        (candidates["path"] == runs["p_path"]) & (runs["parsed_at"] >= candidates["modified_at"]),
        "left_anti",
    )
