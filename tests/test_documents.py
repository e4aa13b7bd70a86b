"""Envelope selection, text assembly, rejection reasons and buckets on hand-built rows."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import functions as F

from annuflow.operators import documents as docs

T0 = dt.datetime(2026, 1, 1)

ENVELOPES = {
    "/d/a.pdf": '{"metadata":{"version":"1.0"},"document":{"pages":[{"content":"A"},{"content":"B"}]}}',
    "/d/b.PDF": '{"document":{"pages":[{"content":"X"}],"elements":[{"content":"A"},{},{"content":"B"}]}}',
    "/d/c.png": '{"document":{"elements":[{"content":"A"},{"content":""},{"content":"B"}]}}',
    "/d/d.jpg": '{"metadata":{"version":"1.0"},"document":{"elements":[{"content":"A"}]}}',
    "/d/e.pdf": '{"error_status":"unreadable","document":{"elements":[{"content":"A"}]}}',
    "/d/f.pdf": '{"document":{"elements":[]}}',
    "/d/g.pdf": '{"document":{"elements":[{"content":null}]}}',
    "/d/h.pdf": '{"metadata":{"version":1.0},"document":{"elements":[{"content":"N"}],"pages":[{"content":"P"}]}}',
    "/d/i.pdf": '{"error_status":null,"document":{"elements":[{"content":"ok"}]}}',
    "/d/j.pdf": '{"error_status":[],"document":{"elements":[{"content":"A"}]}}',
    "/d/k.pdf": '{"document":{"elements":[{"content":"cut',
    "/d/l.docx": '{"document":{"elements":[{"content":"ignored"}]}}',
}


def _frame(spark):
    rows = [(p, e, T0) for p, e in ENVELOPES.items()]
    rows.append(("/d/a.pdf", ENVELOPES["/d/a.pdf"], T0))  # a logged copy
    return spark.createDataFrame(rows, "path string, parsed string, parsed_at timestamp")


def test_text_per_document(spark):
    got = {r.path: r.text for r in docs.parsed_documents(_frame(spark)).collect()}
    assert got == {
        "/d/a.pdf": "A\n\nB",
        "/d/b.PDF": "A\n\nB",
        "/d/c.png": "A\n\n\n\nB",
        "/d/h.pdf": "N",
        "/d/i.pdf": "ok",
    }


def test_rejection_reasons(spark):
    got = {r.path: (r.reason, r.error_status) for r in docs.parse_rejects(_frame(spark)).collect()}
    assert got == {
        "/d/d.jpg": ("no_items", None),
        "/d/e.pdf": ("error_status", "unreadable"),
        "/d/f.pdf": ("no_items", None),
        "/d/g.pdf": ("no_content", None),
        "/d/j.pdf": ("error_status", "[]"),
        "/d/k.pdf": ("invalid_json", None),
    }


def test_items_keep_positions_and_rebuild_text(spark):
    items = docs.document_items(_frame(spark))
    got = sorted((r.path, r.idx, r.content) for r in items.where(F.col("path") == "/d/b.PDF").collect())
    assert got == [("/d/b.PDF", 0, "A"), ("/d/b.PDF", 2, "B")]
    rebuilt = {}
    for r in sorted(items.collect(), key=lambda r: (r.path, r.idx)):
        rebuilt.setdefault(r.path, []).append(r.content)
    texts = {r.path: r.text for r in docs.parsed_documents(_frame(spark)).collect()}
    assert {p: "\n\n".join(c) for p, c in rebuilt.items()} == texts


def test_buckets_are_crc32_mod_n(spark):
    paths = ["/data/brochures/a.pdf", "/data/brochures/é ü.png", "x", ""]
    df = spark.createDataFrame([(p, "{}", T0) for p in paths], "path string, parsed string, parsed_at timestamp")
    got = {r.path: r.bucket for r in docs.path_buckets(df, 4).collect()}
    assert got == {p: zlib.crc32(p.encode("utf-8")) % 4 for p in paths}
    spread = docs.spread_by_path(df, 4)
    assert spread.rdd.getNumPartitions() == 4


def test_length_quantiles_within_rank_error(spark):
    texts = [("p%d" % i, "x" * (i % 97 + 1), T0) for i in range(2000)]
    parsed = spark.createDataFrame(texts, "path string, text string, parsed_timestamp timestamp")
    lengths = sorted(len(t[1]) for t in texts)
    for r in docs.text_length_quantiles(parsed).collect():
        exact = lengths[max(0, -(-int(r.quantile * len(lengths) * 1000) // 1000) - 1)]
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.chars]
        target = r.quantile * len(lengths)
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(lengths) + 1, (r, exact)


def test_text_parser_round_trip(spark):
    files = spark.createDataFrame(
        [("/d/a.pdf", "Product: A\nIssue ages: 0-80\fGuarantee period: 5 years\n".encode()),
         ("/d/b.pdf", b"\xff\xfe not text"), ("/d/c.pdf", "one page é".encode())],
        "path string, data binary",
    )
    env = docs.parse_text_files(files).withColumn("parsed_at", F.lit(T0))
    texts = {r.path: r.text for r in docs.parsed_documents(env).collect()}
    assert texts == {"/d/a.pdf": "Product: A\nIssue ages: 0-80\n\nGuarantee period: 5 years\n", "/d/c.pdf": "one page é"}
    rejects = {r.path: r.reason for r in docs.parse_rejects(env).collect()}
    assert rejects == {"/d/b.pdf": "error_status"}


def test_parser_plug_in_failures_become_envelopes(spark):
    def parser(blob):
        if blob.startswith(b"%PDF"):
            raise ValueError("encrypted")
        return '{"document":{"elements":[{"content":"%s"}]}}' % blob.decode()

    files = spark.createDataFrame([("/d/a.pdf", b"hello"), ("/d/b.pdf", b"%PDF-1.7")], "path string, data binary")
    env = docs.parse_with(files, parser).withColumn("parsed_at", F.lit(T0))
    assert {r.path: r.text for r in docs.parsed_documents(env).collect()} == {"/d/a.pdf": "hello"}
    assert {r.path: r.error_status for r in docs.parse_rejects(env).collect()} == {"/d/b.pdf": "ValueError: encrypted"}
