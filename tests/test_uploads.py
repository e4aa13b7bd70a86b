"""Decoding, store history, removals and batch checks on hand-built uploads."""

from __future__ import annotations

import base64
import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from annuflow.operators import uploads as up
from annuflow.plans.uploads import store_uploads

T = [dt.datetime(2026, 1, 1, 0, 0, i) for i in range(30)]


def data_url(text: str) -> str:
    return "data:application/pdf;base64," + base64.b64encode(text.encode()).decode()


UPLOADS = [
    # batch, seq, owner, name, contents, time
    (1, 0, 7, "a.pdf", data_url("first a"), T[1]),
    (1, 1, 7, "B.PDF", "data:application/pdf;base64,aGk", T[1]),
    (1, 2, 7, "noext", "no comma here", T[1]),
    (2, 0, 8, "a.pdf", data_url("second a"), T[5]),
    (2, 1, 8, "c.png", "data:x;base64,a*Gk=", T[5]),
    (2, 2, 8, "../up.pdf", data_url("escape"), T[5]),
    (2, 3, 8, "_hidden.pdf", data_url("h"), T[5]),
    (2, 4, 8, "empty.pdf", "data:application/pdf;base64,", T[5]),
    (3, 0, 9, "a.pdf", data_url("late older a"), T[3]),
    (3, 1, 9, "d.pdf", None, T[6]),
    (3, 2, 9, "e.pdf", "a,b,c", T[6]),
    (3, 3, 9, "f.pdf", "data:,aG k=", T[6]),
    (4, 0, 9, "g.pdf", data_url("g1"), T[7]),
    (5, 0, 9, "g.pdf", data_url("g2"), T[12]),
]
UPLOADS = UPLOADS + [UPLOADS[0]]  # a client retry: an exact copy

REMOVALS = [
    # removal_id, batch, seq, filename, time
    (1, 4, 0, "g.pdf", T[8]),    # deletes g.pdf after its first write
    (2, 4, 0, "g.pdf", T[9]),    # second click: nothing left to delete
    (3, 9, 9, "ghost.pdf", T[9]),  # names no entry
    (4, 1, 1, "b.pdf", T[20]),   # deletes B.PDF (the entry's name counts)
]


def _frames(spark):
    uploads = spark.createDataFrame(
        UPLOADS, "batch_id long, seq int, owner_id long, filename string, contents string, uploaded_at timestamp"
    )
    removals = spark.createDataFrame(
        REMOVALS, "removal_id long, batch_id long, seq int, filename string, requested_at timestamp"
    )
    return uploads, removals


def test_manifest_statuses(spark):
    uploads, _ = _frames(spark)
    m = {(r.batch_id, r.seq): r for r in up.manifest(up.decode_entries(up.upload_entries(uploads))).collect()}
    assert len(m) == 14
    assert m[(1, 1)].status == "uploaded" and m[(1, 1)].length == 2
    assert m[(1, 2)].status == "failed" and m[(2, 1)].status == "failed" and m[(2, 2)].status == "failed"
    assert m[(3, 1)].status == "failed" and m[(3, 2)].status == "failed" and m[(3, 3)].status == "failed"
    assert m[(2, 4)].status == "uploaded" and m[(2, 4)].length == 0
    assert m[(1, 0)].volume_path == "/data/brochures/a.pdf"
    assert all(r.error for r in m.values() if r.status == "failed")


def test_store_keeps_latest_write_and_applies_removals(spark):
    uploads, removals = _frames(spark)
    decoded = up.decode_entries(up.upload_entries(uploads))
    evts = up.removal_events(removals, up.upload_entries(uploads))
    store = {r.filename: r for r in up.store_state(decoded, evts).collect()}
    assert set(store) == {"a.pdf", "_hidden.pdf", "empty.pdf", "g.pdf"}
    assert store["a.pdf"].length == len("second a") and store["a.pdf"].modified_at == T[5]
    assert store["g.pdf"].modified_at == T[12]
    assert not store["_hidden.pdf"].visible and not store["empty.pdf"].visible and store["a.pdf"].visible
    outcome = {r.removal_id: (r.found, r.filename, r.deleted) for r in up.removal_outcomes(decoded, evts).collect()}
    assert outcome == {
        1: (True, "g.pdf", True), 2: (True, "g.pdf", False), 3: (False, "ghost.pdf", False), 4: (True, "B.PDF", True),
    }


def test_store_files_round_trip(spark, tmp_path):
    uploads, _ = _frames(spark)
    store_uploads(uploads, str(tmp_path / "store"), str(tmp_path / "out"))
    files = sorted(os.listdir(tmp_path / "store"))
    assert files == ["B.PDF", "_hidden.pdf", "a.pdf", "empty.pdf", "g.pdf"]
    assert (tmp_path / "store" / "a.pdf").read_bytes() == b"second a"
    assert (tmp_path / "store" / "g.pdf").read_bytes() == b"g2"


def test_quarantine_and_batch_checks(spark):
    uploads, _ = _frames(spark)
    entries = up.upload_entries(uploads)
    q = {(r.batch_id, r.seq): r.reason for r in up.quarantine(up.decode_entries(entries)).collect()}
    assert q == {
        (1, 2): "bad_shape", (2, 1): "bad_base64", (2, 2): "unsafe_name", (2, 3): "hidden_name",
        (2, 4): "empty_file", (3, 1): "null_contents", (3, 2): "bad_shape", (3, 3): "bad_base64",
    }
    checks = {r.batch_id: (r.valid, r.invalid_names) for r in up.validate_batches(entries).collect()}
    assert checks[1] == (False, "noext") and checks[2] == (False, "c.png") and checks[4] == (True, None)


def test_conflicts_count_versions(spark):
    uploads, _ = _frames(spark)
    c = {r.filename: r for r in up.name_conflicts(up.decode_entries(up.upload_entries(uploads))).collect()}
    assert set(c) == {"a.pdf", "g.pdf"}
    assert (c["a.pdf"].writes, c["a.pdf"].versions, c["a.pdf"].winner_batch_id) == (3, 3, 2)


def test_pending_parse(spark):
    uploads, removals = _frames(spark)
    decoded = up.decode_entries(up.upload_entries(uploads))
    store = up.store_state(decoded, up.removal_events(removals, up.upload_entries(uploads)))
    runs = spark.createDataFrame(
        [("/data/brochures/a.pdf", "{}", T[6]), ("/data/brochures/g.pdf", "{}", T[8])],
        "path string, parsed string, parsed_at timestamp",
    )
    got = {r.path for r in up.pending_parse(store, runs).collect()}
    assert got == {"/data/brochures/g.pdf"}
    assert store.where(F.col("visible")).count() == 2


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=12), st.booleans())
def test_decoding_inverts_base64(spark, payloads, strip_padding):
    rows = []
    for i, raw in enumerate(payloads):
        text = base64.b64encode(raw).decode()
        if strip_padding:
            text = text.rstrip("=")
        rows.append((1, i, 1, f"f{i}.pdf", "data:application/pdf;base64," + text, T[0]))
    df = spark.createDataFrame(rows, "batch_id long, seq int, owner_id long, filename string, contents string, uploaded_at timestamp")
    got = {r.seq: bytes(r.data) for r in up.decode_entries(up.upload_entries(df)).collect()}
    assert got == dict(enumerate(payloads))
