"""Stages of the training-data pipeline on hand-built documents. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_only_possible_near_duplicates_are_moved(spark, monkeypatch):
    texts = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(500)]
    rows = [*enumerate(texts), (500, texts[3]), (501, texts[4] + " more"), (7, texts[7]), (None, "a text without an id"), (502, None)]
    moved, split = [], corpus_pipeline.split_by_key

    def counted(docs, key, listed):
        parts = split(docs, key, listed)
        moved.append(parts[0].count())
        return parts

    monkeypatch.setattr(corpus_pipeline, "split_by_key", counted)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect() if r.doc_id is not None) == sorted(
        (r for r in rows if r[0] not in (None, 500, 501)), key=lambda r: (r[0], r[1] or "")
    )
    assert kept.where("doc_id IS NULL").count() == 1 and 2 <= moved[0] < 150
