"""Spelling variants: frequent forms of rarer words that differ from them by one letter.

The words form a trie whose nodes are the places where words part. A word starts with a state (word, position, node, no
edits) at each such node of its own path. One join with the edge table replaces or drops the letter there; further joins,
a level of the trie each, let the changed state go on as long as its letters agree. States that reach the end of a word
are neighbours. Two words that differ by one letter agree before or behind it in half of their letters at least, so a second
trie of the reversed words takes the edits in the first half, and no state starts near a root, where all words meet.
"""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuflow.llm.arrow import ddl, record_batch
from annuflow.llm.corpus import stored
from annuflow.session import prepare

#: Letters that words are made of.
LETTERS = "A-Za-zÀ-ÿ"
#: Follows each word in the trie; no letter.
END = "."
#: Different words that a task counts before it hands the counts on.
COUNTED = 200_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """``word, n``: how often each run of at least ``shortest`` letters occurs in all texts; A-Z count as a-z.

    Null texts have no words. Other columns are not read.
    """
    words = re.compile(f"[{LETTERS}]{{{shortest},}}")
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    fields = {"word": "string", "n": "bigint"}

    def count(batches):
        held = Counter()
        for batch in batches:
            for at in range(batch.num_rows):
                held.update(words.findall((batch.column(0)[at].as_py() or "").translate(lower)))
                if len(held) > COUNTED:
                    yield record_batch(list(held.items()), fields)
                    held.clear()
        yield record_batch(list(held.items()), fields)

    prepare(docs.sparkSession)
    return docs.select(F.col(text).cast("string")).mapInArrow(count, ddl(fields)).groupBy("word").agg(F.sum("n").alias("n"))


_PLACES = {"reversed": "boolean", "depth": "int", "node": "bigint", "next": "string"}


def _places(words: DataFrame) -> DataFrame:
    """Each word, read forwards and backwards, at every depth from its middle on: the trie node there and the next letter."""

    def walk(batches):
        for batch in batches:
            given = batch.column(0).to_pylist()
            texts = [w + END for w in given] + [w[::-1] + END for w in given]
            if not texts:
                continue
            joined = "".join(texts)
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
            sizes = np.array([len(t) for t in texts])
            starts = np.cumsum(sizes) - sizes
            powers, undo = (np.cumprod(np.full(len(codes), f, np.uint64)) for f in (_FACTOR, _UNDO))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes * codes + np.uint64(77)) * powers)])
            # Of two words that differ by a letter, the longer one has it in the second half of one of its readings.
            first = (sizes - 1 + np.repeat([0, 1], len(given))) // 2
            many = sizes - first
            text = np.repeat(np.arange(len(texts)), many)
            depth = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many) + first[text]
            begin = starts[text]
            node = (sums[begin + depth] - sums[begin]) * undo[begin]
            back = text >= len(given)
            node = (node ^ (node >> np.uint64(31))) * _FACTOR + back.astype(np.uint64)
            letters = pa.array(list(joined)).take(pa.array(begin + depth))
            columns = [pa.array(texts).take(pa.array(text)), batch.column(1).take(pa.array(text % len(given)))]
            made = [pa.array(back), pa.array(depth.astype(np.int32)), pa.array(node.view(np.int64)), letters]
            yield pa.RecordBatch.from_arrays(columns + made, ["text", "n", *_PLACES])

    return words.select("word", "n").mapInArrow(walk, ddl({"text": "string", "n": "bigint"} | _PLACES))


def _bit(letter: Column) -> Column:
    """One of 64 bits for a letter, so that a number can tell which letters follow a node."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(letter) % 64)


def _letter(text: str, at: Column) -> Column:
    return F.substring(text, at + 1, F.lit(1))


def _agrees(text: str, at: Column) -> Column:
    """Whether ``text`` goes on as the edge does behind its first letter."""
    return F.substring(text, at + 1, F.length("rest")) == F.col("rest")


def neighbours(words: DataFrame) -> DataFrame:
    """``word, near, n_near``: all pairs of ``words`` (``word, n``, no word twice) that differ by one letter, both ways round."""
    places = stored(_places(words), "places")
    parting = places.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.bit_or(_bit(F.col("next"))).alias("letters"))
    parting = parting.where("low < high").select("node", "letters")
    paths = places.join(parting, "node").groupBy("text", "n", "reversed").agg(
        F.array_sort(F.collect_list(F.struct("depth", "node", "letters"))).alias("path")
    )
    paths = stored(paths, "paths")

    # From each node of a path to the next one; the last edge of a word leads to its end.
    steps = F.transform("path", lambda p, i: F.struct(
        p["node"].alias("node"), p["depth"].alias("depth"), F.get("path", i + 1)["node"].alias("child"), F.get("path", i + 1)["letters"].alias("letters"),
        F.coalesce(F.get("path", i + 1)["depth"], F.length("text")).alias("to"),
    ))
    edges = paths.select("text", "n", F.inline(steps)).select(
        "node", _letter("text", F.col("depth")).alias("first"), F.substring("text", F.col("depth") + 2, F.col("to") - F.col("depth") - 1).alias("rest"),
        "child", "letters", F.when(F.col("child").isNull(), F.struct("text", "n")).alias("end"),
    )
    edges = stored(edges.groupBy("node", "first").agg(*(F.first(c).alias(c) for c in ("rest", "child", "letters", "end"))), "edges")

    # The edit: another letter in place of the next one, or none. Each pair is met once, from its smaller letter or longer word.
    states = paths.select("text", "n", "reversed", F.inline("path")).drop("letters")
    own, after = _letter("text", F.col("depth")), _letter("text", F.col("depth") + 1)
    replaced = (F.col("first") > own) & _agrees("text", F.col("depth") + 1)
    dropped = (F.col("first") == after) & (after != own) & _agrees("text", F.col("depth") + 2)
    moved = states.where(own != END).join(edges, "node").where(replaced | dropped)
    # Both may lead along the same edge; each is a state of its own.
    ways = F.filter(F.array(F.when(replaced, F.lit(1)), F.when(dropped, F.lit(2))), lambda w: w.isNotNull())
    moved = moved.withColumn("way", F.explode(ways)).select(
        "text", "n", "reversed", "child", "letters", "end", (F.col("depth") + F.col("way") + F.length("rest")).alias("at")
    )
    found = []
    while True:
        # States whose next letter doesn't follow their node end here.
        leads_on = F.col("letters").bitwiseAND(_bit(_letter("text", F.col("at")))) != 0
        moved = stored(moved.where(F.col("end").isNotNull() | leads_on).drop("letters"), "states")
        found.append(moved.where("end IS NOT NULL").select("text", "n", "reversed", "end"))
        open_states = moved.where("end IS NULL").select("text", "n", "reversed", "at", F.col("child").alias("node"), _letter("text", F.col("at")).alias("first"))
        if open_states.isEmpty():
            break
        moved = open_states.join(edges, ["node", "first"]).where(_agrees("text", F.col("at") + 1)).select(
            "text", "n", "reversed", "child", "letters", "end", (F.col("at") + 1 + F.length("rest")).alias("at")
        )
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)

    def word(text: str) -> Column:
        plain = F.rtrim(F.col(text), F.lit(END))
        return F.when(F.col("reversed"), F.reverse(plain)).otherwise(plain)

    pairs = pairs.select(word("text").alias("a"), F.col("n").alias("n_a"), word("end.text").alias("b"), F.col("end.n").alias("n_b")).distinct()
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n_near")).union(pairs.select("b", "a", "n_a"))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each of ``words`` (``word, n``) with the frequent form that it is probably a misspelling of.

    Returns ``word, n, n_near`` (words that differ by one inserted, deleted or replaced letter), ``form`` and ``form_n``
    (the most frequent of them, the smallest of equal ones, if it is at least ``times`` as frequent as the word; else
    null) and ``root`` (the last word reached by following forms, or the word itself).
    """
    words = stored(words.select("word", "n"), "words")
    best = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_near")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(judged, "forms")
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the number of forms followed.
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
