"""Ids, packing, shingles, page text and archives on single values, against the libraries and plain versions."""

from __future__ import annotations

import io
import itertools
import os
import random

import numpy as np
import pytest

from annuflow.llm import byte_bpe, dom, fertility, language, licenses, packing, page_text, pieces, shingles, signature_tree, warc

ODD = [
    "", " ", "  two  spaces ", "\n\n a\tb\r\n", "it's I'll 'sfoo", "x²5 аж ﬁ", "日本語のテキスト。漢字", "🙂🙂 ok", "a" * 3000,
    "the" * 400, "<|endoftext|> <s> <0x0A>", "\x1c\x85  end", "    " * 20 + "return x",
]


def odd_texts(n: int) -> list[str]:
    dice = random.Random(4)
    parts = ["a", "é", " ", "  ", "\n", "'s", "5", "²", "ж", "漢", ",", ".", "\t", "the", "!!", "\x1c", " ", "🙂", "_", "ing"]
    return ODD + ["".join(dice.choices(parts, k=dice.randint(1, 40))) for _ in range(n)]


def test_byte_ids_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mark = "<|endoftext|>"
    texts = odd_texts(2000) + [mark, f"a {mark} b", f"{mark}{mark}", f"x{mark} {mark}  y\n", f" {mark}s {mark[:-1]}"]
    wanted = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert byte_bpe.encoder(byte_bpe.default_vocabulary())(texts) == wanted


def test_viterbi_ids_equal_the_library_and_decode_back():
    from sentencepiece import SentencePieceProcessor

    model = pieces.default_model()
    library = SentencePieceProcessor(model_file=model)
    texts = odd_texts(2000)
    found = [ids.tolist() for ids in pieces.encode(texts, model)]
    assert found == [library.encode(text) for text in texts]
    assert [pieces.decode(ids, model) for ids in found] == texts


def test_streaming_search_commits_before_the_end_and_holds_a_short_window():
    vocabulary = pieces.vocabulary_of(pieces.default_model())
    search, ids, longest = pieces.StreamingEncoder(vocabulary), [], 0
    text = "▁" + "theing" * 500
    for char in text:
        ids += search.feed(char)
        longest = max(longest, len(search.text))
    assert ids and longest <= 6 * vocabulary.longest
    assert ids + list(search.finish()) == pieces.encode([text[1:]], pieces.default_model())[0].tolist()


@pytest.mark.parametrize("room", [packing.Capacity(), packing.Capacity(documents=3), packing.Capacity(attention=2048 * 900)])
def test_packing_respects_every_capacity(room):
    dice = random.Random(1)
    lengths = np.array([dice.choice([1, 7, dice.randint(1, 900), 900]) for _ in range(3000)])
    bins, offsets = packing.best_fit(lengths, room)
    for number in range(bins.max() + 1):
        inside = np.flatnonzero(bins == number)
        inside = inside[np.argsort(offsets[inside])]
        assert (offsets[inside] == np.concatenate([[0], np.cumsum(lengths[inside])[:-1]])).all()
        assert lengths[inside].sum() <= room.tokens and len(inside) <= room.documents
        assert (lengths[inside] ** 2).sum() <= room.attention
    if room == packing.Capacity():
        assert bins.max() + 1 <= 11 / 9 * np.ceil(lengths.sum() / room.tokens) + 1


def test_linked_sets_connect_what_brute_force_connects():
    dice = random.Random(2)
    sets = [np.empty(0, np.uint64)]
    for _ in range(40):
        base = dice.sample(range(1 << 60), dice.choice([1, 4, 60, 300]))
        for _ in range(dice.choice([1, 2, 12])):
            kept = [x for x in base if dice.random() > 0.08] or base
            sets.append(np.unique(np.array(kept + dice.sample(range(1 << 60), dice.randint(0, 3)), np.uint64)))

    def parts(links):
        part = list(range(len(sets)))
        for a, b in links:
            part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
        return part

    def linked(a, b):
        both = len(np.intersect1d(a, b))
        return len(a) and 100 * both >= 75 * (len(a) + len(b) - both)

    wanted = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if linked(sets[a], sets[b])]
    assert parts(signature_tree.linked_sets(sets)) == parts(wanted)


def test_shingles_and_their_keys():
    assert len(shingles.shingles(None)) == len(shingles.shingles(" \n")) == len(shingles.shingles("")) == 0
    assert len(shingles.shingles("one two")) == 1 and len(shingles.shingles("a b c d e a b c d e")) == 5
    assert (shingles.shingles("A b C d e É") == shingles.shingles("a B c D E É")).all()
    assert shingles.shingles("a b c d e É")[0] != shingles.shingles("a b c d e é")[0] or len(shingles.shingles("a b c d e É")) == 2


def test_repeated_words_and_lines():
    words = list("abcdefgh") + ["x"] + list("abcdefgh")
    plain = lambda w: len({i + j for i in range(len(w) - 7) if sum(w[i : i + 8] == w[k : k + 8] for k in range(len(w) - 7)) > 1 for j in range(8)})
    dice = random.Random(5)
    for case in [words, ["a"] * 9, ["a"] * 8, [], *[dice.choices("ab", k=40) for _ in range(50)]]:
        assert fertility.repeated_words(case) == plain(case)
    assert fertility.duplicate_lines("a\n\n \na\nb\na") == 2


def test_licenses():
    full = "Copyright (c) 2020 A. Person. " + licenses.TEMPLATES["mit"].replace("<<beginOptional>>", "").replace("<<endOptional>>", "")
    assert licenses.scan(full)[5] == "mit" and licenses.scan(full.replace("persons", "people"))[5] == ""
    assert licenses.scan("Under the MIT-License, or the GNU General Public License, version 3. mit license")[:6] == (14, 3, 2, 12, "gpl,mit", "gpl,gpl-3.0,mit")
    assert licenses.scan("Licensed under CC BY-NC 4.0.")[4:6] == ("", "cc-by-nc")
    assert licenses.scan("submit license émit license")[1] == 0 and licenses.scan(None) == (0, 0, None, None, "", "", 0.0)
    some = licenses.compile_template("x", "a <<beginOptional>>b <<var;name=n;match=2>><<endOptional>> c")
    assert [some.accepts(t.encode().split(), 0) for t in ("a c", "a b c", "a b x y c", "a b x y z c", "a d c", "b c")] == [True, True, True, False, False, False]


def test_language_profiles_count_every_ngram_of_words():
    grams, counts = language.ngram_counts("ab, ab! 12")
    assert counts.sum() == 2 * (2 + 3 + 2) and len(grams) == 2 + 3 + 2
    assert len(language.ngram_counts("12 !?")[0]) == len(language.ngram_counts("")[0]) == 0


def test_pages_parse_whatever_the_markup():
    # The page is made up for the test.
    page = dom.Page('a<p>one<p>two <b>bold<br>x</b><script>"</p>"</script><!-- no --> &amp;<ul><li>i<li>ii</ul><div>tail <a href="1>2">l</a></p')
    assert page.text(np.ones(len(page.names), bool)) == "a\n\none\n\ntwo bold x\n\n&\n\ni\n\nii\n\ntail l</p"
    for html in ("", "<", "<p", "</p></p>", "<script>never closed", "<!-- open"):
        dom.Page(html).features()


def test_a_dropped_node_drops_all_below():
    parents = [-1, 0, 1, 1, 0]
    assert page_text.kept_nodes(parents, np.array([0.9, 0.1, 0.2, 0.6, 0.7])).tolist() == [True, False, False, False, True]
    assert page_text.kept_nodes(parents, np.array([0.9, 0.4, 0.9, 0.1, 0.2])).tolist() == [True, True, True, False, False]


@pytest.mark.parametrize("size", [0, 1, 999, 8192, 50_000])
def test_records_give_the_payload_back(size):
    payload = bytes(random.Random(size).randbytes(size))
    page = {"page_id": 7, "url": "http://a.example/x y", "payload": payload, "digest": "00" * 20, "refers_to": None}
    found = list(warc.records(io.BytesIO(b"".join(warc.page_records(page, "2026-01-01T00:00:00Z")))))
    assert warc.body_of(b"".join(block for _, block in found)) == payload
    assert [headers["warc-type"] for headers, _ in found] == ["response"] + ["continuation"] * (len(found) - 1)
    assert len(found) == 1 or found[-1][0]["warc-segment-total-length"] == str(sum(len(block) for _, block in found))
