"""Reading the corpus tables, splitting off held-out rows and drawing bounded labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuflow.session import new_run_dir

#: One document in this many is held out from every model that learns from labels.
FOLDS = 5


def held_out(key: str = "doc_id") -> Column:
    """True for the documents that models must not learn from; a null key counts as held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df``, chosen by a hash of ``key``; all rows when there are no more than that."""
    rows = df.select(key).count()
    if rows <= limit:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * limit / rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, so that later steps don't recompute it."""
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
