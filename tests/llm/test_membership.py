"""Splitting rows by a list of keys without shuffling them."""

from __future__ import annotations

from annuflow.llm.membership import split_by_key


def test_every_listed_row_is_found_and_few_others(spark):
    rows = spark.range(-5_000, 5_000).selectExpr("id AS doc_id", "concat('text ', id) AS text").union(spark.sql("SELECT NULL, 'no id'"))
    listed = spark.range(-5_000, 5_000, 10)
    possible, others = split_by_key(rows, "doc_id", listed)
    near, far = [r.doc_id for r in possible.collect()], [r.doc_id for r in others.collect()]
    assert set(range(-5_000, 5_000, 10)) <= set(near) and len(near) < 2_000
    assert len(near) + len(far) == 10_001 and {*near, *far} == {None, *range(-5_000, 5_000)} and possible.columns == rows.columns


def test_no_listed_key_leaves_all_rows(spark):
    possible, others = split_by_key(spark.range(100), "id", spark.range(0))
    assert possible.count() == 0 and others.count() == 100


def test_rows_are_not_shuffled(spark):
    for part in split_by_key(spark.range(1_000), "id", spark.range(10)):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(id" not in plan
