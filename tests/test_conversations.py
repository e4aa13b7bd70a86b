"""Histories, summaries, topics, prompts, question-answer pairs and display names."""

from __future__ import annotations

import datetime as dt

import pytest
from annuflow.operators import conversations as cv

T0 = dt.datetime(2026, 1, 1)
MSG = "conv_id long, turn long, role string, text string, user_id long, sent_at timestamp, context map<string,string>"


def _alternating(n):
    return [(1, t, "user" if t % 2 == 0 else "assistant", f"m{t}", 5 if t % 2 == 0 else None, T0, None) for t in range(n)]


def test_history_keeps_last_twenty_and_summary(spark):
    chat = spark.createDataFrame(_alternating(25), MSG)
    resets = spark.createDataFrame([], "reset_id long, conv_id long, through_turn long, reset_at timestamp")
    kept = sorted(r.turn for r in cv.retained_history(chat, resets).collect())
    assert kept == list(range(5, 25))
    s = cv.summaries(chat, cv.retained_history(chat, resets)).collect()[0]
    assert s.user_messages == 10
    assert s.summary == "Conversation has 10 user messages covering topics like: m6, m8, m10"


def test_resets_and_unsent_messages(spark):
    rows = _alternating(6) + [(1, 6, "user", "", 5, T0, None), (1, 7, "user", "  ", 5, T0, None), (2, 0, "user", "", 5, T0, None)]
    chat = spark.createDataFrame(rows + rows[:2], MSG)
    resets = spark.createDataFrame([(1, 1, 2, T0), (2, 1, 4, T0)], "reset_id long, conv_id long, through_turn long, reset_at timestamp")
    kept = sorted(r.turn for r in cv.retained_history(chat, resets).collect() if r.conv_id == 1)
    assert kept == [5, 7]
    after = sorted((r.conv_id, r.turn) for r in cv.after_resets(cv.distinct_messages(chat), resets).collect())
    assert after == [(1, 5), (1, 6), (1, 7), (2, 0)]
    summary = {r.conv_id: r.summary for r in cv.summaries(chat, cv.retained_history(chat, resets)).collect()}
    assert summary[2] == "No conversation history available."
    assert summary[1] == "Conversation has 1 user messages covering topics like:   "


@pytest.mark.parametrize("text,topic", [
    ("What does an ACTUARY price?", "actuarial"), ("Our strategy", "pricing"), ("Underwriting rules", "risk"),
    ("Explain this", "greeting"), ("Annuity terms", "general"), ("ANNUITY TERMS", "general"),
])
def test_topics(spark, text, topic):
    chat = spark.createDataFrame([(1, 0, "user", text, 1, T0, None)], MSG)
    assert cv.routed(chat).collect()[0].topic == topic


def test_question_answer_pairs(spark):
    rows = [
        (1, 0, "user", "hello", 1, T0, None), (1, 1, "system", "s", None, T0, None),
        (1, 2, "assistant", "first", None, T0, None), (1, 3, "assistant", "second", None, T0, None),
        (1, 4, "user", "risk?", 1, T0, None), (1, 5, "user", "", 1, T0, None),
        (1, 6, "assistant", "", None, T0, None), (1, 9, "user", "price", 1, T0, None),
    ]
    got = {r.turn: (r.answer, r.answered, r.fallback_topic) for r in cv.question_answers(spark.createDataFrame(rows, MSG)).collect()}
    assert got == {0: ("first", True, None), 4: ("", False, "risk"), 9: (None, False, "pricing")}


@pytest.mark.parametrize("login,name", [
    ("ada_lovelace", "Ada Lovelace"), ("adaLovelace", "Ada Lovelace"), ("ada_b_lovelace", "Ada B"),
    ("mary-ann", "Mary Ann"), ("grace.hopper@example.com", "Grace Hopper"), ("alan.turing", "Alant Uring"),
    ("margaret", "Margaret"), ("ADA", "A D"), ("user12345", "User1 2345"), ("...", "..."), ("", ""),
    (None, "User"), ("  jean  paul ", "Jean Paul"),
])
def test_display_names(spark, login, name):
    df = spark.createDataFrame([(1, login)], "user_id long, login string")
    assert cv.display_names(df).collect()[0].display_name == name


def test_answers_fall_back_to_topic_reply(spark):
    rows = [(1, 0, "user", "hello", 1, T0, None), (1, 1, "assistant", "", None, T0, None),
            (1, 2, "user", "tell me", 1, T0, None), (1, 3, "assistant", "sure", None, T0, None)]
    got = {r.turn: (r.source, r.answer) for r in cv.answers(cv.question_answers(spark.createDataFrame(rows, MSG))).collect()}
    assert got[2] == ("model", "sure")
    assert got[0][0] == "fallback" and got[0][1].startswith("Hello")


def test_append_exchanges_numbers_new_turns(spark):
    log = spark.createDataFrame(_alternating(3), MSG)
    # Questions and answers are made up for the test.
    new = spark.createDataFrame(
        [(1, 1, "q1", "a1"), (1, 2, "", "ignored"), (1, 3, "q1", "a1 again"), (2, 1, "first", "hi")],
        "conv_id long, seq long, question string, answer string",
    )
    got = sorted(tuple(r) for r in cv.append_exchanges(log, new).collect())
    assert got[-6:] == [
        (1, 3, "user", "q1"), (1, 4, "assistant", "a1"), (1, 5, "user", "q1"), (1, 6, "assistant", "a1 again"),
        (2, 0, "user", "first"), (2, 1, "assistant", "hi"),
    ]
