"""The whole extraction run on hand-built tables: stages, store contents and early stops."""

from __future__ import annotations

import os

from annuflow.plans.extraction import run_extraction

from .test_uploads import REMOVALS, UPLOADS, T

ENV = '{"document":{"elements":[{"content":"Guarantee period: 5 years"}]}}'
CALLS = "call_id long, call_kind string, path string, endpoint string, called_at timestamp, result string, error_message string"


def _tables(spark, probe_result):
    uploads = spark.createDataFrame(
        UPLOADS, "batch_id long, seq int, owner_id long, filename string, contents string, uploaded_at timestamp"
    )
    removals = spark.createDataFrame(REMOVALS, "removal_id long, batch_id long, seq int, filename string, requested_at timestamp")
    parse_results = spark.createDataFrame(
        [(f"/data/brochures/{n}", ENV, T[20]) for n in ("a.pdf", "g.pdf", "B.PDF")], "path string, parsed string, parsed_at timestamp"
    )
    calls = spark.createDataFrame(
        [
            (1, "document", "/data/brochures/a.pdf", "m", T[21], '{"guarantee_period": "5 years"}', None),
            (2, "document", "/data/brochures/g.pdf", "m", T[21], None, "timeout"),
            (3, "probe", None, "m", T[22], probe_result, None),
        ],
        CALLS,
    )
    return uploads, removals, parse_results, calls


def test_run_writes_held_files_and_all_stages(spark, tmp_path):
    report = run_extraction(spark, *_tables(spark, "ok"), str(tmp_path / "out"), str(tmp_path / "store"))
    assert [s[:3] for s in report.stages] == [
        ("validate", "invalid_batches", 2), ("store", "ok", 8), ("parsed", "ok", 2), ("probe", "ok", None),
        ("responses", "ok", 2), ("features", "ok", 1),
    ]
    assert sorted(os.listdir(tmp_path / "store")) == ["_hidden.pdf", "a.pdf", "empty.pdf", "g.pdf"]
    rows = report.tables["features"].collect()
    assert [(r.path, r.guarantee_period) for r in rows] == [("/data/brochures/a.pdf", "5 years")]


def test_run_stops_when_the_probe_fails(spark, tmp_path):
    report = run_extraction(spark, *_tables(spark, ""), str(tmp_path / "out"), str(tmp_path / "store"))
    assert report.stages[-1][:2] == ("probe", "no_response")
    assert "parsed" in report.tables and "responses" not in report.tables and not report.ok


def test_a_run_publishes_its_stage_tables(spark):
    from annuflow.plans.extraction import run_extraction
    from annuflow.session import new_run_dir
    from annuflow.sources.tables import read_table

    from .conftest import data_dir

    tables = [read_table(spark, data_dir("odd"), t) for t in ("uploads", "file_removals", "parse_results", "model_calls")]
    out = new_run_dir(spark, "publish-run")
    spark.sql("CREATE DATABASE IF NOT EXISTS published_run")
    report = run_extraction(spark, *tables, out, f"{out}/store", schema="published_run")
    rows = {stage: n for stage, _, n, _ in report.stages}
    for name in ("parsed", "responses", "features"):
        assert spark.table(f"published_run.{name}").count() == rows[name] > 0
    spark.sql("DROP DATABASE published_run CASCADE")
