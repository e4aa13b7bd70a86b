"""Each conversation's retained history, kept current as messages and resets stream in.

The state of a conversation is its highest reset point and at most twenty messages:
a message below the twenty highest turns can never return (later rows only add higher
turns or raise the reset point), so the bounded state gives the exact history however
the rows are split into micro-batches or delayed.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from .common import VersionLog, start_batches

HISTORY_LIMIT = 20
OUTPUT_SCHEMA = "conv_id bigint, version bigint, turn bigint, role string, text string"
STATE_SCHEMA = "through_turn bigint, version bigint, messages string"


def _update(key, batches, state):
    (conv_id,) = key
    if state.exists:
        through, version, raw = state.get
        kept = {int(t): (r, x) for t, r, x in json.loads(raw)}
    else:
        through, version, kept = None, 0, {}
    for pdf in batches:
        for kind, turn, role, text, reset_to in zip(pdf["kind"], pdf["turn"], pdf["role"], pdf["text"], pdf["through_turn"]):
            if kind == "reset":
                through = int(reset_to) if through is None else max(through, int(reset_to))
            elif not (role == "user" and text == ""):
                kept.setdefault(int(turn), (role, text))
    if through is not None:
        kept = {t: v for t, v in kept.items() if t > through}
    top = sorted(kept, reverse=True)[:HISTORY_LIMIT]
    kept = {t: kept[t] for t in top}
    version += 1
    state.update((through, version, json.dumps([[t, r, x] for t, (r, x) in kept.items()])))
    rows = [(conv_id, version, t, r, x) for t, (r, x) in sorted(kept.items())]
    # An empty history is still a version: one marker row with no turn.
    rows = rows or [(conv_id, version, None, None, None)]
    yield pd.DataFrame(rows, columns=["conv_id", "version", "turn", "role", "text"])


def start_history(messages: DataFrame, resets: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the last twenty submitted messages after the latest reset, per conversation."""
    events = messages.select(
        F.lit("message").alias("kind"), "conv_id", "turn", "role", "text", F.lit(None).cast("long").alias("through_turn")
    ).unionByName(
        resets.select(
            F.lit("reset").alias("kind"), "conv_id", F.lit(None).cast("long").alias("turn"),
            F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "through_turn",
        )
    )
    out = events.groupBy("conv_id").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    log = VersionLog(messages.sparkSession, sink_dir, OUTPUT_SCHEMA, ["conv_id"])
    return start_batches(out, log.append, checkpoint_dir, available_now)


def read_history(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current retained history of every conversation seen."""
    latest = VersionLog(spark, sink_dir, OUTPUT_SCHEMA, ["conv_id"]).current()
    return latest.where(F.col("turn").isNotNull()).select("conv_id", "turn", "role", "text")
