"""Scenario values kept current as edit events stream in.

State per owner: every distinct edit seen (an edit may arrive after later ones and must
still apply in ``event_id`` order) in blocks of consecutive ids, and the scenarios before
each block and now. A late edit is applied from its block on.
"""

from __future__ import annotations

import json
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ..operators.scenarios import RATE_TYPE, OwnerReplay
from .common import VersionLog, map_state, start_batches

OUTPUT_SCHEMA = (
    "owner_id bigint, version bigint, scenario_num int, surrender_period int, guarantee_period int, rate_cents bigint"
)
#: Edits whose ids share all but so many low bits are kept together.
BLOCK_BITS = 10


def _live(text: str) -> OwnerReplay:
    replay = OwnerReplay(0)
    for num, values in json.loads(text):
        replay.seed(num, list(values))
    return replay


def _text(replay: OwnerReplay) -> str:
    return json.dumps(sorted(replay.live.items()))


class ScenarioState(StatefulProcessor):
    """An owner's edits in blocks, each with the scenarios as they were before it.

    New edits are merged into their blocks and applied from the earliest of these on; earlier blocks are not read. Once no
    new edit is left and the scenarios are as the next block already has them, later blocks are not read either.
    """

    def __init__(self, block_bits: int = BLOCK_BITS):
        self.block_bits = block_bits

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.head = handle.getValueState("head", "version bigint, live string, blocks string")
        self.blocks = handle.getMapState("blocks", "block bigint", "before string, edits string")

    def handleInputRows(self, key, rows, timerValues):
        incoming: dict[int, dict[int, list]] = {}
        seeds = None
        for pdf in rows:
            for eid, num, action, field, init in zip(pdf["event_id"], pdf["scenario_num"], pdf["action"], pdf["field"], pdf["init"]):
                seeds = init if isinstance(init, str) else seeds
                edit = [int(eid), None if pd.isna(num) else int(num), action, field if isinstance(field, str) else None]
                incoming.setdefault(int(eid) >> self.block_bits, {}).setdefault(int(eid), edit)
        if self.head.exists():
            version, live, known = self.head.get()
            known = json.loads(known)
        else:
            saved = json.loads(seeds) if seeds else []
            version, known, live = 0, [], json.dumps([[o["n"], [o["s"], o["g"], o["r"]]] for o in saved])
        live, known = self._apply(incoming, live, known)
        self.head.update((version + 1, live, json.dumps(known)))
        found = [(key[0], version + 1, num, *values) for num, values in json.loads(live)]
        # An owner left with no scenario is still a version: one marker row.
        found = found or [(key[0], version + 1, None, None, None, None)]
        yield pd.DataFrame(found, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])

    def _apply(self, incoming: dict[int, dict[int, list]], live: str, known: list[int]) -> tuple[str, list[int]]:
        """The scenarios and the blocks there are after the ``incoming`` edits."""
        todo = sorted(incoming)
        every = sorted({*known, *todo})
        at = bisect_left(every, todo[0])
        held = set(known)
        following = next((b for b in every[at:] if b in held), None)
        now = live if following is None else self.blocks.getValue((following,))[0]
        for block in every[at:]:
            before, edits = self.blocks.getValue((block,)) if block in held else (None, "[]")
            if before == now and not todo:
                return live, every
            merged = incoming.get(block, {}) | {e[0]: e for e in json.loads(edits)}
            self.blocks.updateValue((block,), (now, json.dumps([merged[e] for e in sorted(merged)])))
            replay = _live(now)
            for eid in sorted(merged):
                _, num, action, field = merged[eid]
                replay.apply(action, num, field)
            now = _text(replay)
            todo = [b for b in todo if b > block]
        return now, every

    def close(self) -> None:
        pass


def start_scenario_state(events: DataFrame, defaults: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True, block_bits: int = BLOCK_BITS) -> StreamingQuery:
    """Keep every owner's scenarios current; ``defaults`` are the saved (cleaned) scenarios.

    The saved scenarios join each event as a small JSON list per owner (a stream-static
    join), so the first event of an owner seeds its state.
    """
    seeds = defaults.groupBy("owner_id").agg(
        F.to_json(
            F.collect_list(
                F.struct(
                    F.col("scenario_num").alias("n"),
                    F.col("surrender_period").alias("s"),
                    F.col("guarantee_period").alias("g"),
                    (F.col("min_interest_rate") * 100).cast("long").alias("r"),
                )
            )
        ).alias("init")
    )
    enriched = events.join(seeds, "owner_id", "left").select("owner_id", "event_id", "scenario_num", "action", "field", "init")
    out = enriched.groupBy("owner_id").transformWithStateInPandas(ScenarioState(block_bits), OUTPUT_SCHEMA, "Append", "None")
    log = VersionLog(events.sparkSession, sink_dir, OUTPUT_SCHEMA, ["owner_id"])
    with map_state(events.sparkSession):
        return start_batches(out, log.append, checkpoint_dir, available_now)


def read_scenario_state(spark: SparkSession, sink_dir: str, defaults: DataFrame) -> DataFrame:
    """Current scenarios: the latest state of owners with edits, saved scenarios for the rest."""
    latest = VersionLog(spark, sink_dir, OUTPUT_SCHEMA, ["owner_id"]).current()
    edited = latest.where(F.col("scenario_num").isNotNull()).select(
        "owner_id", "scenario_num", "surrender_period", "guarantee_period",
        (F.col("rate_cents").cast("decimal(20,0)") / F.lit(100)).cast(RATE_TYPE).alias("min_interest_rate"),
    )
    untouched = defaults.join(latest.select("owner_id").distinct(), "owner_id", "left_anti")
    return edited.unionByName(untouched.select(edited.columns))
