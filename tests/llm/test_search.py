"""Phrases of benchmark items, hard negatives and spelling variants against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from annuflow.llm import hard_negatives, phrase_index, spelling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passages(dice: random.Random, n: int) -> str:
    return "".join(dice.choice(["the", "The", "oak", "É9", "stream", "x", "日本"]) + dice.choice([" ", ", ", "\n", "--"]) for _ in range(n))


def brute_force(docs: list, items: list) -> list[tuple]:
    rows = []
    for key, text, *_ in docs:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            wanted = words_of(item_text)
            size = min(10, len(wanted))
            for i in range(len(wanted) - size + 1) if size else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == wanted[i : i + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((key, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("segment,block", [(3_000_000, 200_000), (40, 15)])
def test_benchmark_passages_equal_brute_force(spark, monkeypatch, segment, block):
    monkeypatch.setattr(phrase_index, "SEGMENT", segment)
    monkeypatch.setattr(phrase_index, "BLOCK", block)
    dice = random.Random(5)
    items = [(i, passages(dice, dice.choice([3, 10, 14, 40]))) for i in range(12)] + [(12, None), (13, " ,"), (3, "again and again the same ten words stand in here twice")]
    docs = [(i, passages(dice, 30) + dice.choice(items)[1].upper() + passages(dice, 5) if i % 2 else passages(dice, 25), "x") for i in range(1, 20, 1) if i % 12]
    docs += [(3, None, "x"), (4, "", "x"), (None, items[2][1], "x"), (1, docs[0][1], "x"), (50, items[3][1] * 40, "x")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, n_hit string").repartition(3)
    found = phrase_index.find_benchmark(table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == brute_force(docs, items)


def test_near_matches_and_words_over_stride_borders(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "_STRIDE", 7)
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item), (2, "one two three and four five six seven eight nine ten"), (3, "ten nine eight seven six five four three two one")]
    frames = [spark.createDataFrame(rows, f"{key} bigint, text string") for rows, key in ((docs, "doc_id"), ([(7, item)], "item_id"))]
    found = {r.doc_id: (r.n_hit, r.n_near_items) for r in phrase_index.find_benchmark(*frames).collect()}
    assert found == {1: (10, 0), 2: (0, 1), 3: (0, 0)}
    assert phrase_index.find_benchmark(frames[0].limit(0), frames[1]).count() == 0
    assert phrase_index.find_benchmark(frames[0], frames[1].limit(0)).where("contaminated").count() == 0


def negatives(rows: list) -> list[tuple]:
    rows = list({r[0]: r for r in rows if None not in r[:3] and r[1] and None not in r[1]}.values())
    found = []
    for a, vector, label, *_ in (r for r in rows if r[0] % 5 == 0):
        scored = sorted(((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other, *_ in rows if i != a and len(v) == len(vector)))
        for less, i, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 50 * less >= 100 * s[0] >= 95 * less][:3]
            found += [(a, i, rank, s[1], -less, -s[0]) for rank, s in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [8, 1 << 28])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    for name, size in (("ANCHORS", 7), ("TOGETHER", 20), ("STRIPE", 90)):
        monkeypatch.setattr(hard_negatives, name, size)
    dice = np.random.default_rng(3)
    rows = [(i, [int(x) * scale // 8 for x in dice.integers(-4, 9, 3)], int(dice.integers(0, 3)), "x") for i in range(200)]
    rows += [(200, None, 1, "x"), (205, [1, None, 2], 1, "x"), (210, [5, 5, 5], None, "x"), (215, [5, 5], 1, "x"), (216, [5, 4], 1, "x"), (217, [3, 4], 2, "x"), rows[10], (None, [1, 2, 3], 1, "x"), (220, [], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>, label int, rank string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == negatives(rows) != []
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_spelling_variants_equal_brute_force(spark):
    dice = random.Random(8)
    words = {"".join(dice.choices("abé", k=dice.choice([7, 8, 9]))): dice.choice([2, 3, 30, 31, 400, 5000]) for _ in range(500)}
    # Very long words, which part only near their ends.
    words |= {"a" * 5000: 900, "a" * 4999: 80, "a" * 4999 + "b": 3, "é" + "a" * 4999: 2}
    form = {}
    count = {w: sum(near(w, x) for x in words) for w in words}
    for w in words:
        best = min((x for x in words if near(w, x)), key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n bigint, form string")
    found = sorted(map(tuple, spelling.group_variants(table).collect()))
    assert found == sorted((w, form.get(w), root(w), n, count[w], words.get(form.get(w))) for w, n in words.items())
    assert any(form[w] in form for w in form)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_all_texts(spark):
    rows = [("Größeres größeres short,Größeres9", 1), (None, 2), ("", 3), ("größeres" * 2, 4), ("ÉTUDIER étudier", 5)]
    found = dict(map(tuple, spelling.count_words(spark.createDataFrame(rows, "text string, word int")).collect()))
    assert found == {"größeres": 3, "größeresgrößeres": 1, "Étudier": 1, "étudier": 1}
