"""Values looked for in brochures, products named in questions, and the fate of uploads, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from annuflow.functions.features import FEATURES
from annuflow.operators import conversations as cv
from annuflow.operators import features as feat
from annuflow.operators import passages as ps
from annuflow.operators import uploads as up
from annuflow.operators.passages import best_passages

DAY = [dt.datetime(2026, 1, day) for day in range(1, 10)]


def _features(spark, text, **values):
    schema = "path string, input string, " + ", ".join(f"{n} {'array<string>' if is_list else 'string'}" for n, is_list in FEATURES)
    return spark.createDataFrame([("p", text, *(values.get(n) for n, _ in FEATURES))], schema)


def _checked(spark, text, **values):
    return {r.feature: (r["items"], r.found) for r in feat.source_checks(_features(spark, text, **values)).collect()}


def test_values_are_found_as_whole_words_or_equal_numbers(spark):
    text = "Premium $25,000\nfor 15  YEARS\tby Acme (A\\E+) Life"
    assert _checked(
        spark, text, minimum_premium="25000.0", guarantee_period="5 years", surrender_charge_schedule=" 15 years ",
        issuing_company=["ACME", "acme", None, " ", "(a\\e+)", "Other"], available_riders=[], death_benefit="",
    ) == {
        "minimum_premium": (1, 1), "guarantee_period": (1, 0), "surrender_charge_schedule": (1, 1), "issuing_company": (3, 2),
    }


def test_questions_name_whole_products_only(spark):
    products = spark.createDataFrame(
        [("flexpath 1", "a"), ("flexpath 10", "b"), ("été+", "c"), ("one two three four five six", "d"), ("+", "e")],
        "product string, path string",
    )
    asked = spark.createDataFrame(
        [
            (1, 1, "Is FlexPath 10 good?"), (1, 2, "flexpath 1, FLEXPATH 1 or xflexpath 10"), (1, 3, "aété+ or été+"),
            (1, 4, "one two three four five"), (1, 5, "(One two three four five six)"), (1, 6, " "), (1, 7, "flexpath  10"),
        ],
        "conv_id long, turn long, text string",
    )
    found = sorted((r.turn, r.path) for r in cv.named_products(asked, products).collect())
    assert found == [(1, "b"), (2, "a"), (3, "c"), (3, "e"), (5, "d")]


def test_only_words_that_may_begin_a_name_are_shuffled(spark, monkeypatch):
    asked = spark.createDataFrame([(1, i, f"Is Flex {i} good for w{i}?") for i in range(200)], "conv_id long, turn long, text string")
    products = spark.createDataFrame([("flex 7", "a"), ("flex 9", "b")], "product string, path string")
    moved, split = [], cv.split_by_key

    def counted(rows, key, listed):
        parts = split(rows, key, listed)
        moved.append((rows.count(), parts[0].count()))
        return parts

    monkeypatch.setattr(cv, "split_by_key", counted)
    assert sorted((r.turn, r.path) for r in cv.named_products(asked, products).collect()) == [(7, "a"), (9, "b")]
    assert len(moved) == 1 and moved[0][0] > 4_000 and 2 <= moved[0][1] < 1_000


def test_products_named_in_odd_rows(spark):
    products = spark.createDataFrame([("flex", "a"), ("flex", "a"), (None, "b"), ("fix", None)], "product string, path string")
    asked = spark.createDataFrame(
        [(1, 1, "Flex"), (1, 2, None), (1, 3, ""), (None, 4, "flex"), (1, 5, "flex, fix, flex"), (2, 6, "fix"), (2, 6, "fix")],
        "conv_id long, turn long, text string",
    )
    found = Counter((r.turn, r.product, r.path) for r in cv.named_products(asked, products).collect())
    assert found == {(1, "flex", "a"): 2, (5, "flex", "a"): 2, (5, "fix", None): 1, (6, "fix", None): 4}
    assert cv.named_products(asked, products.limit(0)).count() == cv.named_products(asked.limit(0), products).count() == 0


def test_texts_split_into_words_are_not_broadcast(spark):
    asked = spark.createDataFrame([(1, 1, "Is FlexPath good?")], "conv_id long, turn long, text string")
    products = spark.createDataFrame([("flexpath", "a")], "product string, path string")
    passages = spark.createDataFrame([("a", 0, "FlexPath is good."), ("a", 1, "Fees")], "path string, idx int, content string")
    named = cv.named_products(asked, products)
    best = best_passages(named.join(asked, ["conv_id", "turn"]), passages)
    assert [(r.path, r.idx, r.passage) for r in best.collect()] == [("a", 0, "FlexPath is good.")]
    joins = [line for df in (named, best) for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "HashJoin" in line]
    assert not [line for line in joins if any(f"[{key}#" in line for key in ("lookup", "path", "wording"))]


def test_only_words_asked_about_a_brochure_are_shuffled(spark, monkeypatch):
    passages = spark.createDataFrame(
        [(path, i, f"Fees {path}{i} " + " ".join(f"w{i}x{j}" for j in range(50))) for path in "ab" for i in range(20)],
        "path string, idx int, content string",
    )
    asked = spark.createDataFrame([(1, 1, "flex", "a", "Fees A7?")], "conv_id long, turn long, product string, path string, text string")
    moved, split = [], ps.split_by_key

    def counted(rows, key, listed):
        parts = split(rows, key, listed)
        moved.append((rows.count(), parts[0].count()))
        return parts

    monkeypatch.setattr(ps, "split_by_key", counted)
    assert sorted((r.place, r.idx) for r in best_passages(asked, passages).collect()) == [(1, 7), (2, 0), (3, 1)]
    assert len(moved) == 1 and moved[0][0] == 2080 and 21 <= moved[0][1] < 400


def test_passages_for_odd_rows(spark):
    asked = spark.createDataFrame(
        [
            (1, 1, "flex", "a", "Flex fees?"), (1, 1, "flex", "a", "Flex fees?"), (1, 2, "flex", "a", None), (1, 3, "flex", "a", "?!"),
            (1, 4, "flex", None, "fees"), (None, 5, "flex", "a", "FEES flex"), (1, 6, "flex", "z", "fees"),
        ],
        "conv_id long, turn long, product string, path string, text string",
    )
    passages = spark.createDataFrame(
        [
            ("a", 0, "Fees fees of Flex"), ("a", 1, None), ("a", 2, "..."), ("a", 3, "Other words"), ("a", None, "fees"), (None, 0, "fees"),
            ("b", 0, "Fees fees"), ("a", 4, "flex"), ("a", 4, "flex"),
        ],
        "path string, idx int, content string",
    )
    found = Counter((r.conv_id, r.turn, r.place, r.idx, round(r.score, 6)) for r in best_passages(asked, passages).collect())
    assert found == {(1, 1, 1, 4, 1.28757): 4, (1, 1, 2, 0, 1.110274): 2, (None, 5, 1, 4, 1.28757): 2, (None, 5, 2, 0, 1.110274): 1}
    assert best_passages(asked.limit(0), passages).count() == 0


def test_newest_brochure_of_a_product_wins(spark):
    parsed = spark.createDataFrame(
        [("a", "x\n product: Flex \nProduct: Other"), ("b", "PRODUCT:FLEX"), ("c", "Product: flex"), ("d", "no name"), ("e", "Product: ")],
        "path string, text string",
    )
    runs = spark.createDataFrame([("a", DAY[1]), ("b", DAY[2]), ("b", DAY[2]), ("c", DAY[2]), ("d", DAY[3]), ("e", DAY[3])], "path string, parsed_at timestamp")
    assert [tuple(r) for r in cv.product_brochures(parsed, runs).collect()] == [("flex", "c")]


def test_a_delete_removes_only_the_latest_write_before_it(spark):
    stored = [(1, 0, DAY[1]), (1, 1, DAY[1]), (2, 0, DAY[3]), (3, 0, DAY[5]), (4, 0, DAY[6])]
    outcomes = spark.createDataFrame(
        [(b, s, "a.pdf", t, "uploaded") for b, s, t in stored] + [(9, 0, "a.pdf", DAY[7], "failed"), (9, 1, "b.pdf", DAY[7], "uploaded")],
        "batch_id long, seq int, filename string, uploaded_at timestamp, status string",
    )
    deletes = spark.createDataFrame(
        [("a.pdf", DAY[1], True), ("a.pdf", DAY[2], True), ("a.pdf", DAY[5], True), ("a.pdf", DAY[8], False)],
        "filename string, requested_at timestamp, found boolean",
    )
    fates = {(r.batch_id, r.seq): r.fate for r in up.write_fates(outcomes, deletes).collect()}
    assert fates == {
        (1, 0): "replaced", (1, 1): "removed", (2, 0): "replaced", (3, 0): "removed", (4, 0): "held", (9, 1): "held",
    }
