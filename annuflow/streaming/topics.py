"""Questions per hour and topic, counted continuously from the chat stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import topic
from .common import VersionLog, start_batches

SINK_SCHEMA = "window_start timestamp, topic string, questions bigint"


def start_topic_counts(messages: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count distinct questions per UTC hour and topic.

    A message is identified by ``(conv_id, turn)``; the de-duplication state keeps every
    key seen, without a watermark, because a row must count however late it arrives.
    The latest row per window and topic is the count.
    """
    qs = messages.where((F.col("role") == "user") & (F.col("text") != "")).dropDuplicates(["conv_id", "turn"])
    counts = qs.groupBy(F.window("sent_at", "1 hour").start.alias("window_start"), topic(F.col("text")).alias("topic")).agg(
        F.count(F.lit(1)).alias("questions")
    )
    log = VersionLog(messages.sparkSession, sink_dir, SINK_SCHEMA, ["window_start", "topic"])
    return start_batches(counts, log.append, checkpoint_dir, available_now, "update")


def read_topic_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current questions per hour window and topic."""
    return VersionLog(spark, sink_dir, SINK_SCHEMA, ["window_start", "topic"]).current()
