"""Model answers kept in a journal, so that no text is paid for twice.

Texts are told apart by a hash. They are dealt into buckets, one task each; a task first looks up what its bucket's folder
already answers, sends the other texts and writes answers down every few calls. A task that starts again after a
crash, or a later run over the same texts, goes on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import bucket
from ..sources.files import filesystem

ANSWERS = "text_key string, result string, error string, answered_at timestamp"
_ARROW = pa.schema([("text_key", pa.string()), ("result", pa.string()), ("error", pa.string()), ("answered_at", pa.timestamp("us", "UTC"))])


def _answered(fs, folder: str) -> set[str]:
    """The keys with an answer in a bucket's folder; texts whose calls all failed are not among them."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    found = set()
    for entry in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
        if entry.base_name.endswith(".parquet") and not entry.base_name.startswith("."):
            table = pq.read_table(entry.path, filesystem=fs, columns=["text_key", "error"], partitioning=None)
            found.update(k for k, e in zip(*(c.to_pylist() for c in table.columns)) if e is None)
    return found


def _write_down(fs, folder: str, answers: list[tuple]) -> None:
    import pyarrow.parquet as pq

    fs.create_dir(folder, recursive=True)
    name = f"{uuid.uuid4().hex}.parquet"
    columns = [pa.array(list(c), f.type) for c, f in zip(zip(*answers), _ARROW)]
    pq.write_table(pa.Table.from_arrays(columns, schema=_ARROW), f"{folder}/.{name}", filesystem=fs)
    fs.move(f"{folder}/.{name}", f"{folder}/{name}")


def ask_once(texts: DataFrame, model: Callable[[str], str], journal: str, buckets: int = 64, every: int = 16) -> DataFrame:
    """Send every different text (column ``text``) without an answer to ``model``; returns the journal's latest word on each.

    The result has ``text_key`` (see `text_key`), ``result`` and ``error``. A call that fails is noted with its error and made
    again in the next run. At most ``every`` - 1 answers of a task are lost with it. ``buckets`` must stay the same for a journal.
    """

    def ask(batches):
        import datetime as dt

        fs, base = filesystem(journal)
        fs.create_dir(base, recursive=True)
        folder = f"{base}/{TaskContext.get().partitionId()}"
        known, held, asked = _answered(fs, folder), [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key in known:
                    continue
                try:
                    answer, error = model(text), None
                except Exception as exc:  # a failed call is recorded, never raised
                    answer, error = None, f"{type(exc).__name__}: {exc}"
                held.append((key, answer, error, dt.datetime.now(dt.timezone.utc)))
                asked += 1
                if len(held) >= every:
                    _write_down(fs, folder, held)
                    held = []
        if held:
            _write_down(fs, folder, held)
        yield pa.RecordBatch.from_arrays([pa.array([asked])], ["asked"])

    different = texts.where("text IS NOT NULL").select(text_key(F.col("text")).alias("text_key"), "text").dropDuplicates(["text_key"])
    dealt = different.repartitionById(buckets, bucket(F.col("text_key"), buckets))
    dealt.mapInArrow(ask, "asked bigint").agg(F.sum("asked")).collect()
    log = texts.sparkSession.read.schema(ANSWERS).option("recursiveFileLookup", "true").parquet(journal)
    latest = F.max(F.struct(F.col("error").isNull(), "answered_at", "result", "error"))
    return log.groupBy("text_key").agg(latest.alias("a")).select("text_key", "a.result", "a.error")


def text_key(text: Column) -> Column:
    return F.sha2(text, 256)


def infer_once(parsed: DataFrame, model: Callable[[str], str], journal: str, run_time: Column | None = None, **how) -> DataFrame:
    """The responses table of ``parsed``: every document with its answer or failure, equal texts with the same one.

    A null text is never sent and gets an error.
    """
    stamp = run_time if run_time is not None else F.current_timestamp()
    answers = ask_once(parsed, model, journal, **how)
    return parsed.withColumn("text_key", text_key(F.col("text"))).join(answers, "text_key", "left").select(
        "path", F.col("text").alias("input"), F.col("result").alias("response"),
        F.when(F.col("text").isNull(), "empty input").otherwise(F.col("error")).alias("error"), stamp.cast("timestamp").alias("timestamp"),
    )
