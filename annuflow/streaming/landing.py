"""Brochures parsed as they land in a folder, each file once.

The stream remembers which files it has handled, so neither a restart nor a later run opens them again. A file that comes
again under its name with a newer time replaces its earlier envelope.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.paths import is_supported
from ..operators import documents as docs
from .common import VersionLog, start_batches

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ENVELOPES = "path string, parsed string"


def start_parsing(
    spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str, parser: Callable[[bytes], str] | None = None,
    files_at_once: int = 1_000, available_now: bool = True,
) -> StreamingQuery:
    """Parse every supported file of ``folder`` that is new since the last run.

    ``parser`` turns a file's bytes into an envelope (JSON text); without one, files are read as text brochures. A file that
    can't be parsed gets an envelope with the error, and the stream goes on.
    """
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_at_once).load(folder)
    files = files.where(is_supported(F.col("path")))
    parsed = docs.parse_with(files, parser, data_col="content") if parser else docs.parse_text_files(files, data_col="content")
    return start_batches(parsed, VersionLog(spark, out_dir, ENVELOPES, ["path"]).append, checkpoint_dir, available_now)


def read_envelopes(spark: SparkSession, out_dir: str) -> DataFrame:
    """``path, parsed`` of every file handled so far, as `operators.documents.parsed_documents` takes them."""
    return VersionLog(spark, out_dir, ENVELOPES, ["path"]).current()
