"""Telling rows apart by a list of keys before a join, so that wide rows which it leaves alone are not shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits per listed key. Of the rows with other keys, at most one in this many is taken for a listed one.
BITS = 16

#: The most bits used, 16 MB. Beyond 8 million keys more of the other rows are taken for listed ones.
MOST_BITS = 1 << 27


def split_by_key(rows: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose integer ``key`` may be in the only column of ``listed``, and those where it is not.

    The first part has every row with a listed key and a few others, which a join with ``listed`` then tells apart.
    Each key sets one bit of a bitmap, and only the bitmap is sent to the rows. ``listed`` is read more than once.
    """
    keys = listed.select(F.col(listed.columns[0]).cast("bigint").alias("key"))
    size = min(BITS * max(keys.count(), 1), MOST_BITS)

    def place(column: str):
        return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(size))

    bitmap = keys.groupBy(F.bitmap_bucket_number(place("key")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("key"))).alias("_bits")
    )
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place(key))).join(F.broadcast(bitmap), "_bucket", "left")
    told = found.withColumn("_listed", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
    return told.where("_listed").select(rows.columns), told.where("NOT _listed").select(rows.columns)
