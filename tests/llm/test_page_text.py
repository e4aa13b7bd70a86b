"""Main texts of made-up pages, laid out in ways that the sample pages are not."""

from __future__ import annotations

import random
import time

import pytest

from annuflow.llm import dom, page_text
from annuflow.sources.tables import read_table
from tests.conftest import data_dir

WORDS = "river stone cloud paper light house, garden winter. letter number market window. Yesterday people council, school report water".split()


def line(seed: int, n: int = 25) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) for _ in range(n))


A, B, C, D = (line(i, 40) for i in range(4))
MENU = "<nav class='menu'><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"
FOOT = "<footer>Copyright by us. All rights reserved.</footer>"
ROWS = [("Weight", "12 kg"), ("Height", "3 m"), ("Colour", "red")]
TABLE = "<table>" + "".join(f"<tr><th>{a}</th><td>{b}</td></tr>" for a, b in ROWS) + "</table>"
CELLS = [cell for row in ROWS for cell in row]
PAGES = {
    "article": (f"{MENU}<article><h1>Title of it</h1><p>{A}</p><p>{B}</p></article>{FOOT}", ["Title of it", A, B]),
    "table": (f"{MENU}<article><p>{A}</p>{TABLE}<p>{B}</p></article>{FOOT}", [A, *CELLS, B]),
    "plain divisions": (f"<div><div>{A}</div><div>{B}</div><div>{C}</div></div>", [A, B, C]),
    "plain with menu": (f"{MENU}<div><p>{A}</p><p>{B}</p><p>{C}</p></div>{FOOT}", [A, B, C]),
    "paragraphs alone": (f"<p>{A}</p><p>{B}</p>", [A, B]),
    "terms": (f"<main><p>{A}</p><dl><dt>Term</dt><dd>{B}</dd></dl><p>{C}</p></main>{FOOT}", [A, "Term", B, C]),
    "code": (f"<div class='content'><p>{A}</p><pre><code>let x = 1;</code></pre><p>{B}</p></div>{FOOT}", [A, "let x = 1;", B]),
    "comments": (f"<article><p>{A}</p><p>{B}</p></article><section class='comments'><h3>Comments</h3><p>{line(9, 12)}</p></section>", [A, B]),
    "sidebar": (f"<div class='wrapper'><main><p>{A}</p><p>{B}</p></main><aside class='sidebar'><p>{line(8, 9)}</p></aside></div>", [A, B]),
    "cookie notice": (f"<div class='cookie-notice'>We use cookies.</div><article><p>{A}</p><p>{C}</p></article><form class='search'>Search</form>", [A, C]),
}


@pytest.fixture(scope="module")
def texts(spark):
    trees = page_text.learn_trees(read_table(spark, data_dir("sf0.01"), "pages"))
    table = spark.createDataFrame([(name, html) for name, (html, _) in PAGES.items()], "page_id string, html string")
    return {r.page_id: r.text for r in page_text.extract_text(table, trees, ["page_id"]).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(texts, name):
    assert texts[name].split("\n\n") == PAGES[name][1]


def test_time_grows_in_step_with_the_page():
    def seconds(n: int) -> float:
        start = time.process_time()
        dom.Page("<span>" * n + "<div>x</div>" * n + "<blockquote>" * n + "</i>" * n).features()
        return time.process_time() - start

    seconds(1_000)
    assert seconds(40_000) < 10 * seconds(10_000) + 0.5
