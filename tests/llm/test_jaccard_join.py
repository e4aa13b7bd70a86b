"""The text join as a whole against comparing every two texts. All texts are made up for the tests."""

from __future__ import annotations

import random

from annuflow.llm import jaccard_join
from annuflow.llm.components import connected_components


def smallest_reachable(sets: dict[int, set]) -> dict[int, int]:
    """Per id the smallest id that links reach, found by comparing every two sets."""
    found = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((found[a], found[b]), reverse=True)
                found = {i: new if c == old else c for i, c in found.items()}
    return found


def shingle_set(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def texts_near_the_threshold(seed: int, groups: int) -> list[str]:
    """Texts, and copies of them in which some words are changed, dropped or added, around a similarity of 0.75."""
    dice = random.Random(seed)
    texts = []
    for _ in range(groups):
        words = [f"w{dice.randrange(400)}" for _ in range(dice.choice([3, 5, 8, 20, 60, 150]))]
        texts.append(" ".join(words))
        for _ in range(dice.randrange(6)):
            copy = list(words)
            for _ in range(dice.randrange(1 + len(words) // 25 + 1)):
                copy[dice.randrange(len(copy))] = f"w{dice.randrange(400)}"
            cut = dice.randrange(1 + len(words) // 6)
            texts.append(" ".join(copy[cut:] if dice.random() < 0.5 else copy + words[:cut]))
    return texts


def test_components_equal_comparing_all_pairs(spark):
    texts = dict(enumerate(texts_near_the_threshold(3, 120)))
    found = jaccard_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    wanted = smallest_reachable({i: shingle_set(t) for i, t in texts.items()})
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert len(set(wanted.values())) < len(texts) and {r.doc_id: r.n_shingles for r in found} == {i: len(shingle_set(t)) for i, t in texts.items()}


def test_a_quoted_passage_brings_few_texts_together(spark, monkeypatch):
    dice = random.Random(8)
    passage = " ".join(f"quoted{i}" for i in range(50))
    rows = [(i, " ".join(f"w{dice.randrange(10**6)}" for _ in range(100)) + " " + passage) for i in range(4_000)]
    clusters = []
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: clusters.append(links.distinct().count()) or connected_components(links))
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and clusters[0] < 100


def test_shingles_are_shuffled_once_to_be_counted(spark):
    texts = spark.createDataFrame([(i, "one two three four five") for i in range(3)], "member bigint, text string")
    sizes = texts.selectExpr("member", "1L AS n_shingles", "1L AS n_counted")
    keys = jaccard_join._meeting_keys(texts, sizes)
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(shingle") == 1 and sorted(r.member for r in keys.collect()) == [0, 1, 2]


def test_texts_that_are_like_no_other_stay_where_they_are(spark, monkeypatch):
    dice = random.Random(5)
    texts = [" ".join(f"w{dice.randrange(10**6)}" for _ in range(30)) for _ in range(2_000)]
    texts += texts[:20] + [text + " more" for text in texts[20:40]]
    moved, split = [], jaccard_join.split_by_key

    def counted(rows, key, listed):
        parts = split(rows, key, listed)
        moved.append(parts[0].count())
        return parts

    monkeypatch.setattr(jaccard_join, "split_by_key", counted)
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i < 2_000 else i - 2_000 for i in range(2_040)}
    assert len(moved) == 2 and 20 <= moved[0] < 300 and 40 <= moved[1] < 300
