"""Updates of the extraction tables: same rows as a full run, work only for what changed. All uploads are made up."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from annuflow.plans.extraction import extract_product_features
from annuflow.session import new_run_dir
from annuflow.sources.tables import publish_table, read_table

DAY = dt.datetime(2026, 1, 1)


def frames(spark, uploads, removals=(), up=True):
    """Uploads as ``(day, name, text)``; removals name the entry and its day."""
    rows = [(i, 0, 1, name, "data:;base64," + base64.b64encode(text.encode()).decode(), DAY + dt.timedelta(days=day)) for i, (day, name, text) in enumerate(uploads)]
    clicks = [(i, entry, 0, "x", DAY + dt.timedelta(days=day)) for i, (entry, day) in enumerate(removals)]
    names = sorted({u[1] for u in uploads})
    parsed = [(f"/data/brochures/{n}", json.dumps({"document": {"elements": [{"content": f"text of {n}"}]}}), DAY) for n in names]
    calls = [(i, "document", f"/data/brochures/{n}", "m", DAY, json.dumps({"issue_ages": n}), None) for i, n in enumerate(names)]
    calls += [(99, "probe", None, "m", DAY, "hello" if up else None, None)]
    return (
        spark.createDataFrame(rows, "batch_id bigint, seq int, owner_id bigint, filename string, contents string, uploaded_at timestamp"),
        spark.createDataFrame(clicks, "removal_id bigint, batch_id bigint, seq int, filename string, requested_at timestamp"),
        spark.createDataFrame(parsed, "path string, parsed string, parsed_at timestamp"),
        spark.createDataFrame(calls, "call_id bigint, call_kind string, path string, endpoint string, called_at timestamp, result string, error_message string"),
    )


def changes(result):
    return {r.path.rsplit("/", 1)[1]: (r.change, r.extracted) for r in result.collect()}


def test_a_published_table_is_replaced_only_by_whole_rows(spark):
    name, where = "published_test_rows", new_run_dir(spark, "publish")
    publish_table(spark.range(5), name, where)
    earlier = spark.table(name)
    with pytest.raises(Exception, match="stopped"):
        publish_table(spark.range(3).withColumn("x", F.raise_error(F.lit("stopped"))), name, where)
    assert spark.table(name).count() == 5
    publish_table(spark.range(7), name, where)
    assert spark.table(name).count() == 7 and earlier.count() == 5
    spark.sql(f"DROP VIEW {name}")
