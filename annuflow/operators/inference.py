"""Model calls: the per-document answer, probe checks, call reports and the model plug-in.

The extraction model is a hosted service. Its logged calls (``model_calls``) are the
answers of past runs; a live run calls a backend through :func:`infer_batch`, an
Arrow-batched pandas UDF that records a failure as data on its row instead of failing
the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.timex import utc_date

# Error texts by which the serving layer says an endpoint does not exist.
MISSING_ENDPOINT_MARKERS = ("RESOURCE_DOES_NOT_EXIST", "does not exist")

RESULT_TYPE = "struct<result: string, errorMessage: string>"


def document_calls(model_calls: DataFrame) -> DataFrame:
    return model_calls.where(F.col("call_kind") == "document")


def latest_answers(model_calls: DataFrame) -> DataFrame:
    """Per document path, its latest call (greatest ``called_at``, then ``call_id``)."""
    latest = (
        document_calls(model_calls)
        .where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.max(F.struct("called_at", "call_id", "result", "error_message")).alias("c"))
    )
    return latest.select("path", F.col("c.result").alias("response"), F.col("c.error_message").alias("error"))


def responses(parsed: DataFrame, answers: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The responses table: every parsed document with its answer or failure, unchanged."""
    stamp = run_time if run_time is not None else F.current_timestamp()
    return parsed.join(answers, "path", "left").select(
        "path", F.col("text").alias("input"), "response", "error", stamp.cast("timestamp").alias("timestamp")
    )


def probe_status(error: Column, result: Column) -> Column:
    """ok, not_found, error or no_response for one probe call."""
    missing = F.lit(False)
    for marker in MISSING_ENDPOINT_MARKERS:
        missing = missing | F.coalesce(error.contains(marker), F.lit(False))
    return (
        F.when(missing, F.lit("not_found"))
        .when(error.isNotNull(), F.lit("error"))
        .when(result.isNull() | (result == ""), F.lit("no_response"))
        .otherwise(F.lit("ok"))
    )


def probes(model_calls: DataFrame) -> DataFrame:
    """Every probe call with its status; only 'ok' lets a run go on."""
    return model_calls.where(F.col("call_kind") == "probe").select(
        "call_id", "endpoint", "called_at", probe_status(F.col("error_message"), F.col("result")).alias("status")
    )


def latest_probes(model_calls: DataFrame) -> DataFrame:
    """Per endpoint: the status of its latest probe, when it ran, and probe counts."""
    return (
        probes(model_calls)
        .groupBy("endpoint")
        .agg(
            F.max(F.struct("called_at", "call_id", "status")).alias("p"),
            F.count(F.lit(1)).alias("probes"),
            F.count_if(F.col("status") == "ok").alias("ok_probes"),
        )
        .select("endpoint", F.col("p.status").alias("status"), F.col("p.called_at").alias("checked_at"), "probes", "ok_probes")
    )


def error_summary(model_calls: DataFrame) -> DataFrame:
    """Failed document calls per endpoint and error text."""
    return (
        document_calls(model_calls)
        .where(F.col("error_message").isNotNull())
        .groupBy("endpoint", "error_message")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("path").alias("documents"),
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
        )
    )


def retry_stats(model_calls: DataFrame) -> DataFrame:
    """Per document: calls, failed calls, how the latest call ended and the time span."""
    agg = (
        document_calls(model_calls)
        .where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("error_message").isNotNull()).alias("failed_calls"),
            F.max(F.struct("called_at", "call_id", F.col("error_message").isNotNull().alias("failed"),
                           (F.col("result").isNull() | (F.col("result") == "")).alias("empty"))).alias("last"),
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
        )
    )
    status = F.when(F.col("last.failed"), F.lit("failed")).when(F.col("last.empty"), F.lit("empty")).otherwise(F.lit("ok"))
    return agg.select("path", "calls", "failed_calls", status.alias("final_status"), "first_at", "last_at")


def daily_calls(model_calls: DataFrame) -> DataFrame:
    """Document calls, failures and distinct documents per endpoint and UTC day."""
    return (
        document_calls(model_calls)
        .groupBy("endpoint", utc_date(F.col("called_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("error_message").isNotNull()).alias("failed"),
            F.count_distinct("path").alias("documents"),
        )
    )


def model_udf(model: Callable[[str], str]) -> Callable[[Column], Column]:
    """Wrap a per-text model callable into an Arrow-batched UDF returning ``result, errorMessage``.

    An exception or a NULL text becomes ``errorMessage`` on that row only. The UDF is
    marked nondeterministic so the optimizer never calls the model twice for a row.
    """

    def call(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            results, errors = [], []
            for text in batch:
                if text is None:
                    results.append(None)
                    errors.append("empty input")
                    continue
                try:
                    results.append(model(text))
                    errors.append(None)
                except Exception as exc:  # a failed call is recorded, never raised
                    results.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"result": results, "errorMessage": errors})

    return pandas_udf(call, RESULT_TYPE).asNondeterministic()


def infer_batch(parsed: DataFrame, model: Callable[[str], str], run_time: Column | None = None) -> DataFrame:
    """Call ``model`` once per parsed document; return the responses table with failures as rows."""
    stamp = run_time if run_time is not None else F.current_timestamp()
    called = parsed.select("path", "text", model_udf(model)(F.col("text")).alias("r"))
    return called.select(
        "path", F.col("text").alias("input"), F.col("r.result").alias("response"),
        F.col("r.errorMessage").alias("error"), stamp.cast("timestamp").alias("timestamp"),
    )
