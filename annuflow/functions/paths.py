"""File name and path expressions: extensions, scan visibility, stable buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions the document scan accepts, compared in lower case.
SCAN_EXTENSIONS = (".pdf", ".jpg", ".jpeg", ".png")
# The only extension the upload form accepts.
UPLOAD_EXTENSION = ".pdf"
# Logical folder the store presents file names under.
STORE_PREFIX = "/data/brochures/"


def extension(name: Column) -> Column:
    """The part of ``name`` from its last dot, lower-cased; '' when there is no dot."""
    return F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1))


def is_supported(name: Column) -> Column:
    """True when the extension is one the document scan parses."""
    return extension(name).isin(*SCAN_EXTENSIONS)


def is_hidden(name: Column) -> Column:
    """Names starting with '.' or '_' are skipped by the directory scan."""
    return name.startswith(".") | name.startswith("_")


def is_unsafe(name: Column) -> Column:
    """Names that would leave the store folder."""
    return name.contains("/") | name.contains("\\")


def store_path(name: Column) -> Column:
    """Logical store path of a file name."""
    return F.concat(F.lit(STORE_PREFIX), name)


def bucket(path: Column, buckets: int = 4) -> Column:
    """CRC-32 (IEEE) of the path's UTF-8 bytes modulo ``buckets``: stable across runs."""
    return F.pmod(F.crc32(F.encode(path, "UTF-8")), F.lit(buckets)).cast("int")
