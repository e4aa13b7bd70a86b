"""Each streaming job ends in the state of its batch twin, across micro-batches and a restart."""

from __future__ import annotations

import base64
import datetime as dt
import random

import pytest

from annuflow.operators import conversations as cv
from annuflow.operators import documents as docs
from annuflow.operators import uploads as up
from annuflow.streaming import history, landing, scenarios, topics
from annuflow.streaming.common import VersionLog

T0 = dt.datetime(2026, 1, 1)


def _land(spark, rows, schema, folder, chunks):
    """Write ``rows`` as ``chunks`` files, one folder per chunk, returning the folders in order."""
    size = max(1, -(-len(rows) // chunks))
    parts = []
    for i in range(0, len(rows), size):
        path = f"{folder}/part{i // size:03d}"
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _run_in_two_halves(spark, tmp, tables, start):
    """Stream each table's chunk files, stop after half, then restart from the checkpoint."""
    import shutil
    import os

    for half in (0, 1):
        streams = {}
        for name, (parts, schema) in tables.items():
            landing = f"{tmp}/landing/{name}"
            os.makedirs(landing, exist_ok=True)
            cut = len(parts) // 2
            for p in parts[:cut] if half == 0 else parts[cut:]:
                for f in os.listdir(p):
                    if f.endswith(".parquet"):
                        shutil.copyfile(f"{p}/{f}", f"{landing}/{os.path.basename(p)}-{f}")
            streams[name] = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        q = start(streams)
        q.awaitTermination()


def _same(a, b):
    cols = sorted(a.columns)
    assert sorted(map(repr, a.select(cols).collect())) == sorted(map(repr, b.select(cols).collect()))


EVENTS = "event_id long, owner_id long, scenario_num int, action string, field string, event_time timestamp"
SAVED = "owner_id long, scenario_num int, surrender_period double, guarantee_period double, min_interest_rate double, saved_at timestamp"


class _Blocks(dict):
    """A map state that notes what is read."""

    def __init__(self):
        self.reads = []

    def getValue(self, key):
        self.reads.append(key[0])
        return self[key]

    updateValue = dict.__setitem__


def test_a_late_edit_reads_its_block_and_later_ones_only():
    state = scenarios.ScenarioState()
    state.blocks = _Blocks()
    edits = {b: {b * 1024 + i: [b * 1024 + i, 1, "up", "surrender_period"] for i in range(3)} for b in range(6)}
    live, known = state._apply(edits, "[[1, [0, 0, 0]]]", [])
    assert live == "[[1, [18, 0, 0]]]" and known == list(range(6))
    state.blocks.reads.clear()
    live, known = state._apply({4: {4 * 1024 + 9: [4 * 1024 + 9, 1, "down", "surrender_period"]}}, live, known)
    assert live == "[[1, [17, 0, 0]]]" and set(state.blocks.reads) == {4, 5}
    state.blocks.reads.clear()
    assert state._apply({1: {1024: edits[1][1024]}}, live, known)[0] == live
    assert set(state.blocks.reads) == {1, 2}


MSG = "conv_id long, turn long, role string, text string, user_id long, sent_at timestamp, context map<string,string>"
RESETS = "reset_id long, conv_id long, through_turn long, reset_at timestamp"


def _chat():
    rnd = random.Random(3)
    rows = []
    for conv, n in ((1, 90), (2, 7), (3, 30)):
        for t in range(n):
            role = "user" if t % 2 == 0 else rnd.choice(["assistant", "system"])
            text = rnd.choice(["hello", "rates?", "", "risk", "Actuary", "plain"])
            rows.append((conv, t, role, text, 9 if role == "user" else None, T0 + dt.timedelta(minutes=37 * t), None))
    rows += rows[:10]
    rnd.shuffle(rows)
    resets = [(1, 1, 40, T0), (2, 1, 55, T0), (3, 3, 100, T0)]
    return rows, resets


def test_a_log_is_read_from_its_latest_snapshot_on(spark, tmp_path):
    log = VersionLog(spark, f"{tmp_path}/log", "k int, v int", ["k"], every=3)
    assert log.current().count() == 0
    for batch in (0, 1, 2, 3, 4, 5, 5, 6, 6, 7):  # two batches run again
        log.append(spark.createDataFrame([(batch % 4, batch), (batch % 4, -batch), (9, batch)], "k int, v int"), batch)
    current = log.current()
    assert sorted(map(tuple, current.collect())) == [(0, -4), (0, 4), (1, -5), (1, 5), (2, -6), (2, 6), (3, -7), (3, 7), (9, 7)]
    assert {f.split("/log/")[1].rsplit("/", 1)[0] for f in current.inputFiles()} == {"snapshots/1", "epochs/2/log_batch=6", "epochs/2/log_batch=7"}


def test_history_stream_equals_batch(spark, tmp_path):
    rows, resets = _chat()
    parts_m = _land(spark, rows, MSG, f"{tmp_path}/staging/m", 6)
    parts_r = _land(spark, resets, RESETS, f"{tmp_path}/staging/r", 2)
    _run_in_two_halves(
        spark, tmp_path, {"m": (parts_m, MSG), "r": (parts_r, RESETS)},
        lambda s: history.start_history(s["m"], s["r"], f"{tmp_path}/sink", f"{tmp_path}/ck"),
    )
    got = history.read_history(spark, f"{tmp_path}/sink")
    want = cv.retained_history(spark.createDataFrame(rows, MSG), spark.createDataFrame(resets, RESETS))
    _same(got, want.select("conv_id", "turn", "role", "text"))


def test_topic_stream_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    rows, _ = _chat()
    parts = _land(spark, rows, MSG, f"{tmp_path}/staging", 5)
    _run_in_two_halves(spark, tmp_path, {"m": (parts, MSG)},
                       lambda s: topics.start_topic_counts(s["m"], f"{tmp_path}/sink", f"{tmp_path}/ck"))
    got = topics.read_topic_counts(spark, f"{tmp_path}/sink")
    want = cv.routed(cv.distinct_messages(spark.createDataFrame(rows, MSG))).groupBy(
        F.window("sent_at", "1 hour").start.alias("window_start"), "topic"
    ).agg(F.count(F.lit(1)).alias("questions"))
    _same(got, want)


UPL = "batch_id long, seq int, owner_id long, filename string, contents string, uploaded_at timestamp"


def test_landed_files_are_parsed_once(spark, tmp_path):
    """The parser is made up: it notes every file it gets and can't read one of them."""
    seen, folder = tmp_path / "seen", tmp_path / "landing"
    folder.mkdir()

    def parser(data: bytes) -> str:
        with open(seen, "ab") as log:
            log.write(data + b"\n")
        if data == b"b":
            raise ValueError("damaged")
        return '{"document": {"elements": [{"content": "' + data.decode() + '"}]}}'

    for names in ("ab", "c", ""):
        for name in names:
            (folder / f"{name}.pdf").write_bytes(name.encode())
            (folder / f"{name}.txt").write_bytes(b"other")
        landing.start_parsing(spark, str(folder), f"{tmp_path}/out", f"{tmp_path}/ck", parser).awaitTermination()
    assert sorted(seen.read_text().split()) == ["a", "b", "c"]
    envelopes = landing.read_envelopes(spark, f"{tmp_path}/out")
    assert {r.path[-5:]: r.text for r in docs.parsed_documents(envelopes).collect()} == {"a.pdf": "a", "c.pdf": "c"}
    assert {r.reason for r in docs.parse_rejects(envelopes).collect()} == {"error_status"}
