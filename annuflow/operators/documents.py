"""Parser envelopes to document text.

The parser logs one JSON envelope per stored file: ``metadata.version``, then
``document.pages`` (version "1.0") or ``document.elements`` (anything else), each item
with a ``content``, and an ``error_status`` that is JSON null on success. These
operators pick the items, drop failures and join each document's text.

Text assembly works on the envelope's own array with higher-order functions, so it
needs no shuffle and no sort: the only shuffle is the de-duplication of logged copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonx import is_string, with_json
from ..functions.paths import bucket, is_supported

# Separator between the items of a document's text.
ITEM_SEPARATOR = "\n\n"


def supported_envelopes(parse_results: DataFrame) -> DataFrame:
    """One envelope per path with a scan-supported extension; logged copies count once.

    Logged rows of one path are exact copies, so a hash ``distinct`` (combined map-side)
    removes them without sorting the envelopes.
    """
    return parse_results.select("path", "parsed").where(is_supported(F.col("path"))).distinct()


def _items(v: Column) -> Column:
    version = F.try_variant_get(v, "$.metadata.version", "variant")
    use_pages = is_string(version) & (F.try_variant_get(version, "$", "string") == "1.0")
    pages = F.try_variant_get(v, "$.document.pages", "array<variant>")
    elements = F.try_variant_get(v, "$.document.elements", "array<variant>")
    return F.when(use_pages, pages).otherwise(elements)


def classify_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``items`` (contents as text, NULL for dropped items), ``reason`` and ``error_status``.

    ``reason`` is NULL for a usable document, else the first failing check:
    invalid_json, error_status, no_items, no_content.
    """
    v = F.col("v")
    status = F.try_variant_get(v, "$.error_status", "variant")
    failed_status = status.isNotNull() & ~F.is_variant_null(status)
    items = F.transform(_items(v), lambda e: F.try_variant_get(e, "$.content", "string"))
    kept = F.filter(F.col("items"), lambda c: c.isNotNull())
    return (
        with_json(envelopes, "parsed", "v")
        .select(
            "path",
            F.col("v"),
            F.when(F.col("v").isNotNull(), failed_status).alias("failed_status"),
            items.alias("items"),
            F.when(failed_status, F.try_variant_get(status, "$", "string")).alias("status_text"),
        )
        .select(
            "path",
            "items",
            F.when(F.col("v").isNull(), F.lit("invalid_json"))
            .when(F.col("failed_status"), F.lit("error_status"))
            .when(F.coalesce(F.size("items"), F.lit(-1)) <= 0, F.lit("no_items"))
            .when(F.size(kept) == 0, F.lit("no_content"))
            .alias("reason"),
            F.col("status_text").alias("error_status"),
        )
    )


def keep_if(cond: Column, value: Column) -> Column:
    """A generator input: one element when ``cond`` holds, none otherwise.

    Rows are dropped by ``explode`` instead of a filter, so the optimizer cannot push
    the condition below the projection that parses the envelope and parse it again.
    """
    return F.explode(F.when(cond, F.array(value)))


def assemble_text(classified: DataFrame, run_time: Column | None = None) -> DataFrame:
    """One row per usable document: its non-NULL item contents joined in item order."""
    stamp = run_time if run_time is not None else F.current_timestamp()
    text = F.array_join(F.filter("items", lambda c: c.isNotNull()), ITEM_SEPARATOR)
    return classified.select(
        "path", keep_if(F.col("reason").isNull(), text).alias("text"), stamp.cast("timestamp").alias("parsed_timestamp")
    )


def parsed_documents(parse_results: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The parsed table: ``path, text, parsed_timestamp`` for every document that parses."""
    return assemble_text(classify_envelopes(supported_envelopes(parse_results)), run_time)


def parse_rejects(parse_results: DataFrame) -> DataFrame:
    """Supported documents the parse step rejects, with the first reason that applies."""
    rejected = F.struct("reason", F.when(F.col("reason") == "error_status", F.col("error_status")).alias("error_status"))
    return (
        classify_envelopes(supported_envelopes(parse_results))
        .select("path", keep_if(F.col("reason").isNotNull(), rejected).alias("r"))
        .select("path", "r.reason", "r.error_status")
    )


def document_items(parse_results: DataFrame) -> DataFrame:
    """Kept items of every usable document: ``path, idx, content`` with idx counting dropped items."""
    return (
        classify_envelopes(supported_envelopes(parse_results))
        .select("path", F.posexplode(F.when(F.col("reason").isNull(), F.col("items"))).alias("idx", "content"))
        .where(F.col("content").isNotNull())
        .select("path", F.col("idx").cast("int").alias("idx"), "content")
    )


def path_buckets(parse_results: DataFrame, buckets: int = 4) -> DataFrame:
    """Every distinct logged path with its stable CRC-32 bucket."""
    return parse_results.select("path").distinct().select("path", bucket(F.col("path"), buckets).alias("bucket"))


def spread_by_path(df: DataFrame, buckets: int) -> DataFrame:
    """Place rows into ``buckets`` partitions by their path bucket, one partition per bucket."""
    return df.repartitionById(buckets, bucket(F.col("path"), buckets))


def text_length_quantiles(parsed: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of text length in code points, one row per quantile.

    ``percentile_approx`` keeps a bounded sketch per partition and merges sketches, so
    the cost is one pass and a tiny shuffle whatever the table size; with accuracy
    10000 the rank error is at most 1/10000 of the row count.
    """
    qs = list(quantiles)
    stats = parsed.agg(
        F.percentile_approx(F.length("text").cast("long"), qs, accuracy).alias("chars")
    )
    return stats.select(
        F.posexplode("chars").alias("i", "chars")
    ).select(
        F.try_element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("chars").cast("long").alias("chars"),
    )


# Page and item separators of text brochures: a form feed between pages, a newline between items.
PAGE_SEPARATOR = "\f"
LINE_SEPARATOR = "\n"
TEXT_PARSER_VERSION = "1.0"


def parse_text_files(files: DataFrame, path_col: str = "path", data_col: str = "data") -> DataFrame:
    """Parse stored text brochures into envelopes: ``path, parsed`` (JSON text).

    Each page (split at form feeds) becomes ``{"page_number", "content"}`` under
    ``document.pages`` with version "1.0", its lines as ``document.elements``. Bytes that
    are not valid UTF-8 give an envelope whose ``error_status`` says so. Pure column
    expressions: no Python runs per file.
    """
    text = F.decode(F.col(data_col), "UTF-8")
    pages = F.split(text, PAGE_SEPARATOR, -1)
    page_structs = F.transform(pages, lambda p, i: F.struct((i + 1).alias("page_number"), p.alias("content")))
    lines = F.filter(F.split(F.array_join(pages, LINE_SEPARATOR), LINE_SEPARATOR, -1), lambda x: x != "")
    elements = F.transform(lines, lambda x: F.struct(F.lit("text").alias("type"), x.alias("content")))
    valid = F.coalesce(F.is_valid_utf8(F.col(data_col)), F.lit(False))
    ok = F.struct(
        F.struct(F.lit(TEXT_PARSER_VERSION).alias("version"), F.size(pages).alias("page_count")).alias("metadata"),
        F.struct(page_structs.alias("pages"), elements.alias("elements")).alias("document"),
        F.lit(None).cast("string").alias("error_status"),
    )
    failed = F.struct(F.lit("invalid UTF-8 text").alias("error_status"))
    envelope = F.when(valid, F.to_json(ok, {"ignoreNullFields": "false"})).otherwise(F.to_json(failed))
    return files.select(F.col(path_col).alias("path"), envelope.alias("parsed"))


def parse_with(files: DataFrame, parser, path_col: str = "path", data_col: str = "data") -> DataFrame:
    """Parse stored files with a plug-in ``parser(bytes) -> envelope JSON text``.

    Runs in Arrow batches on the executors; a parser exception becomes an envelope whose
    ``error_status`` holds the error, so one bad file never fails the job.
    """
    import json

    from pyspark.sql.functions import pandas_udf

    def call(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for data in batches:
            out = []
            for blob in data:
                try:
                    out.append(parser(bytes(blob)))
                except Exception as exc:
                    out.append(json.dumps({"error_status": f"{type(exc).__name__}: {exc}"}))
            yield pd.Series(out, dtype=object)

    udf = pandas_udf(call, "string").asNondeterministic()
    return files.select(F.col(path_col).alias("path"), udf(F.col(data_col)).alias("parsed"))
