"""Reading the raw Parquet tables, at once or as streams, and writing stage tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_if_there(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The rows written to ``location`` so far, none before the first write."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = 1 << 34) -> DataFrame:
    """Stream the files of table ``name``, oldest first, about ``batch_bytes`` in a micro-batch."""
    # A stream takes a single file only by a pattern, so the last letter is written as one.
    files = f"{base_dir.rstrip('/')}/{name}.parque[t]"
    schema = read_table(spark, base_dir, name).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(files)


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Make ``df`` the new content of the catalog's ``name``, which readers see at once and only if the write succeeds.

    The rows go to a new folder below ``location``, then the view ``name`` moves on to it. Earlier folders stay, for readers
    that have begun. Returns the new content.
    """
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as the new content of the table at ``location`` and read it back.

    The previous content at ``location`` is replaced in one overwrite. Reading the
    written files back cuts the lineage, so later stages never recompute this one.
    """
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.parquet(location)
