"""Jobs without reference SQL against plain-Python versions on the sample tables."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from annuflow.plans import conversations, documents, uploads

from .conftest import data_dir, duck

SCALES = ("sf0.01", "odd")


def _rows(con, sql):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return [dict(zip(names, r)) for r in res.fetchall()]


def _replay(con):
    """Replay every owner's edits in event order with a dictionary of live scenarios."""
    saved = _rows(con, "SELECT DISTINCT * FROM scenarios")
    events = _rows(con, "SELECT DISTINCT * FROM scenario_events ORDER BY owner_id, event_id")
    live = {}
    for s in saved:
        rate = s["min_interest_rate"]
        cents = 350 if rate is None else int(Decimal(repr(rate)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        live.setdefault(s["owner_id"], {})[s["scenario_num"]] = [
            7 if s["surrender_period"] is None else math.trunc(s["surrender_period"]),
            10 if s["guarantee_period"] is None else math.trunc(s["guarantee_period"]),
            cents,
        ]
    # Upper bound and step per field; rates are in cents.
    limits = {"surrender_period": (30, 1), "guarantee_period": (30, 1), "min_interest_rate": (1000, 10)}
    reasons, clamps = {}, {}
    for e in events:
        mine = live.setdefault(e["owner_id"], {})
        action, num, field = e["action"], e["scenario_num"], e["field"]
        if action not in ("add", "remove", "up", "down"):
            reasons[e["event_id"]] = "unknown_action"
        elif action == "add":
            mine[max(mine, default=0) + 1] = [7, 10, 350]
        elif action in ("up", "down") and field not in limits:
            reasons[e["event_id"]] = "unknown_field"
        elif num not in mine:
            reasons[e["event_id"]] = "no_such_scenario"
        elif action == "remove":
            del mine[num]
        else:
            slot = list(limits).index(field)
            hi, step = limits[field]
            raw = mine[num][slot] + (step if action == "up" else -step)
            hit = raw > hi if action == "up" else raw < 0
            mine[num][slot] = min(hi, raw) if action == "up" else max(0, raw)
            c = clamps.setdefault((field, action), [0, 0])
            c[0] += 1
            c[1] += int(hit)
    state = {(o, n): (v[0], v[1], Decimal(v[2]) / 100) for o, nums in live.items() for n, v in nums.items()}
    return state, reasons, clamps


@pytest.mark.parametrize("scale", SCALES)
def test_remove_clicks_match_an_event_walk(spark, scale):
    con = duck(scale)
    manifest = {(r.batch_id, r.seq): r for r in uploads.ingest_uploads(spark, data_dir(scale)).collect()}
    entries = {(r["batch_id"], r["seq"]): r for r in _rows(con, "SELECT DISTINCT * FROM uploads")}
    removals = _rows(con, "SELECT * FROM file_removals")
    events = []
    for key, e in entries.items():
        if manifest[key].status == "uploaded":
            events.append((e["filename"], e["uploaded_at"], 0, 0, None))
    for r in removals:
        e = entries.get((r["batch_id"], r["seq"]))
        if e is not None:
            events.append((e["filename"], r["requested_at"], 1, r["removal_id"], r["removal_id"]))
    held, deleted = {}, {}
    for name, _, kind, _, rid in sorted(events, key=lambda x: (x[0], x[1], x[2], x[3])):
        if kind == 0:
            held[name] = True
        else:
            deleted[rid] = held.get(name, False)
            held[name] = False
    got = {r.removal_id: (r.found, r.deleted) for r in uploads.remove_uploaded_files(spark, data_dir(scale)).collect()}
    want = {r["removal_id"]: ((r["batch_id"], r["seq"]) in entries, deleted.get(r["removal_id"], False)) for r in removals}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_answers_within_tolerance(spark, scale):
    con = duck(scale)
    base = data_dir(scale)
    lengths = {}
    for r in _rows(con, "SELECT DISTINCT ON (conv_id, turn) role, length(text) AS n FROM chat_messages"):
        lengths.setdefault(r["role"], []).append(r["n"])
    for r in conversations.approx_message_length_quantiles(spark, base).collect():
        values = sorted(lengths[r.role])
        target = math.ceil(r.quantile * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.chars]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1
    exact = {r["day"]: r["n"] for r in _rows(
        con, "SELECT CAST(sent_at AS DATE) AS day, count(DISTINCT user_id) AS n FROM chat_messages "
             "WHERE role = 'user' AND user_id IS NOT NULL GROUP BY 1")}
    got = {r.day: r.askers_estimate for r in conversations.approx_daily_distinct_askers(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    texts = sorted(len(r.text) for r in documents.build_parsed_table(spark, base).collect())
    for r in documents.approx_brochure_size_quantiles(spark, base).collect():
        target = math.ceil(r.quantile * len(texts))
        ranks = [i + 1 for i, v in enumerate(texts) if v == r.chars]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(texts) + 1
