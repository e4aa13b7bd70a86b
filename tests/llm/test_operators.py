"""The operators on small tables with odd rows. All texts, pages and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from annuflow.llm import embedding_dedup, fertility, jaccard_join, language, licenses, packing, page_text, pieces, toxicity, warc
from annuflow.llm.components import connected_components
from annuflow.session import new_run_dir

DOCS = "doc_id bigint, text string, lang string, score double, component_id string"


def prose(seed: int, n: int, words: str = "alpha beta gamma delta house river stone cloud paper light") -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(words.split()) + dice.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 200)
    rows = [
        (5, long, "en"), (3, long, "en"), (9, long + " more words", "en"), (3, long, "en"), (1, None, None), (2, "", "en"), (4, "two words", "xx"),
        (6, "TWO words", None), (None, prose(2, 50), "en"), (7, prose(3, 40_000), "en"), (8, "!!! 123", "en"),
    ]
    return spark.createDataFrame([(*r, 1.0, "clash") for r in rows], DOCS)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (500, 400), (300, 400)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {300: 300, 400: 300, 500: 300}


def test_similar_documents(docs):
    found = sorted((r.doc_id or -1, r.component_id, r.n_shingles > 0) for r in jaccard_join.similar_documents(docs).collect())
    assert found == [(-1, None, True), (1, 1, False), (2, 2, False), (3, 3, True), (3, 3, True), (4, 4, True), (5, 3, True), (6, 4, True), (7, 7, True), (8, 8, True), (9, 3, True)]


def test_a_cluster_over_many_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 500)
    base = prose(5, 150).split()
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 40)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == 40 and {r.component_id for r in found} == {0}


def test_near_duplicate_vectors(spark):
    inf = float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, [0.0, 0.0], 1), (6, None, 1), (7, [1.0, None], 1),
        (8, [inf, 1.0], 1), (9, [1.0, 0.0], None), (10, [1.0, 0.0, 0.0], 1), (11, [0.0, 1.0], 1), (12, [2.0, 0.0], 1), (13, [], 1),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("cell", F.lit("clash"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(df).collect()}
    linked = {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 12: (3, 1, False)}
    assert found == {i: linked.get(i, (0, i, True)) for i in range(1, 14)}


def test_vectors_over_many_cells_and_blocks_match_brute_force(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(embedding_dedup, "PER_CELL", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    dice = np.random.default_rng(1)
    base = dice.normal(size=(120, 16))
    rows = np.concatenate([base + dice.normal(size=base.shape) * 0.2 for _ in range(4)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ~np.eye(len(unit), dtype=bool)
    df = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(df).collect()}
    total = near.sum()
    assert sum(found.values()) <= total and sum(found.values()) >= 0.99 * total


@pytest.mark.parametrize("varied,size", [(8, 256), (8, 768), (128, 128)])
def test_links_over_cell_borders_are_found_in_any_data(spark, monkeypatch, varied, size):
    import numpy as np

    monkeypatch.setattr(embedding_dedup, "PER_CELL", 150)
    dice = np.random.default_rng(4)
    plane = np.linalg.qr(dice.normal(size=(size, varied)))[0].T
    base = dice.normal(size=(750, varied)) @ plane
    rows = np.concatenate([base, base + dice.normal(size=(750, varied)) @ plane * 0.3])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    total = (unit @ unit.T >= 0.93).sum() - len(unit)
    df = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")
    found = sum(r.n_links for r in embedding_dedup.near_duplicates(df).collect())
    assert 0.98 * total <= found <= total


def test_vectors_are_sent_once_to_neighbouring_cells(spark, monkeypatch):
    import numpy as np

    sent, deal = [], embedding_dedup.block_pairs
    monkeypatch.setattr(embedding_dedup, "PER_CELL", 60)
    monkeypatch.setattr(embedding_dedup, "block_pairs", lambda cells, *rest: sent.append(cells.count()) or deal(cells, *rest))
    rows = [(i, r.tolist(), 1) for i, r in enumerate(np.random.default_rng(6).normal(size=(600, 16)))]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    assert found.count() == 600 and sent == [600]


def test_vectors_without_an_id_have_a_row_each(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (None, None, 1), (4, [1.0, 0.0], 1)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in found) == [(0, 0), (0, 2), (0, 2), (4, 2)]


def test_archives_give_every_page_back(spark):
    dice = random.Random(3)
    big = "".join(dice.choices("abc <>é", k=90_000))
    html = {1: None, 2: "", 3: "x" * 999, 4: "x" * 999, 5: "y" * 1000, 6: "y" * 1000, 7: big, 8: big, 9: big + "!"}
    rows = [(i, f"http://a.example/{i}", h) for i, h in html.items()] + [(9, "http://a.example/9", html[9])]
    folder = new_run_dir(spark, "warc-test")
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_payloads(archives, folder).collect()}
    refers_to = {5: 6, 7: 8}
    for i, h in html.items():
        data = (h or "").encode()
        kind = "revisit" if i in refers_to else "response"
        assert found[i] == (len(data), hashlib.sha1(data).hexdigest(), kind, refers_to.get(i), True)
    assert len(found) == len(html)


def test_text_operators_take_odd_rows(docs):
    n = docs.count()
    packed = packing.pack_documents(docs).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert [r.length for r in packed if r.doc_id in (1, 2)] == [1, 1]
    assert all(r.round_trip for r in pieces.encode_documents(docs).collect())
    assert licenses.scan_licenses(docs).count() == n
    judged = {r.doc_id: r for r in fertility.judge_texts(docs).collect()}
    assert judged[1].n_words == judged[2].n_words == 0 and judged[1].base_failed and judged[5].kept
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.learn_profiles(docs)).collect()}
    assert found[1] == found[2] == found[8] == "und" and found[5] == "en"


def test_operators_on_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    folder = new_run_dir(spark, "warc-test")
    assert page_text.learn_trees(pages) is None
    for result in (
        jaccard_join.similar_documents(none), packing.pack_documents(none), pieces.encode_documents(none), fertility.judge_texts(none),
        language.identify(none, language.labelled_profiles(none)), toxicity.score_toxicity(none, toxicity.Model(toxicity.examples_of(none, labels))),
        embedding_dedup.near_duplicates(vectors), page_text.extract_text(pages, None, ["page_id"]),
        warc.archived_payloads(warc.write_archives(pages, folder), folder), licenses.scan_licenses(none),
    ):
        assert result.count() == 0


def test_toxicity_learns_inflected_words(spark):
    rows = [(i, prose(i, 60) + (f" grobian{'usx'[i % 3]} " if i % 4 == 0 else " ") + prose(-i, 5), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.Model(toxicity.examples_of(table.drop("toxic"), table.drop("text")))
    new = spark.createDataFrame([(1, "you GROBIANE there"), (2, prose(7, 30)), (3, None), (4, "")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(new, model).collect()}
    assert [found[i].predicted for i in (1, 2, 3, 4)] == [1, 0, 0, 0] and found[1].nearest


def test_nearest_examples_equal_a_full_scan():
    import numpy as np

    dice = np.random.default_rng(2)
    vectors = []
    for _ in range(500):
        at = np.sort(dice.choice(40, dice.integers(1, 6), replace=False))
        weights = dice.random(len(at)) + 0.1
        vectors.append((at, weights / np.linalg.norm(weights)))
    dense = np.zeros((500, 40))
    for row, (at, weights) in zip(dense, vectors):
        row[at] = weights
    index = toxicity.BlockMaxIndex(vectors, 40)
    for at, weights in vectors[:60]:
        cosines = dense[:, at] @ weights
        wanted = np.lexsort((np.arange(500), -np.round(cosines, 9)))[:20]
        assert index.nearest(at, weights, 20)[0].tolist() == wanted[cosines[wanted] > 0].tolist()


def test_junk_in_a_rare_language_is_judged_by_its_script(spark):
    dice = random.Random(9)
    junk = " ".join("".join(dice.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=6)) for _ in range(300))
    rare = prose(1_000, 1_500)
    rows = [(i, prose(i, 1_450 + i), "en") for i in range(200)] + [(1_000, junk, "xx"), (1_001, junk + " a", None), (1_002, rare, "yy")]
    found = {r.doc_id: r.kept for r in fertility.judge_texts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert not found[1_000] and not found[1_001] and found[1_002]


def test_scripts_of_texts():
    texts = ["", "plain", "\u00e9t\u00e9 \u0142\u00f3d\u017a", "\u043f\u0440\u0438\u0432\u0435\u0442 ok", "\u4f60\u597d\u8bf4", "\u2019 \u2014"]
    assert [fertility.script_of(t) for t in texts] == [0, 0, 0, 4, 0x4E, 0]


def test_notices_in_a_very_long_text_are_counted_in_one_pass():
    import time

    start = time.monotonic()
    found = licenses.scan("mit license " * 80_000)
    assert found[:5] == (160_000, 80_000, 0, 159_998, "mit") and time.monotonic() - start < 5
