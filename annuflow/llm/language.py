"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order of frequency. A text gets the same
kind of list, and the language whose order differs least, summed over the text's n-grams, is chosen.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annuflow.llm.arrow import map_column, record_batch, slices, ddl
from annuflow.llm.corpus import bounded_sample, held_out
from annuflow.sources.tables import read_table

#: N-grams kept per profile and per text.
RANKS = 400
#: Labelled documents that profiles are learned from, at most about this many.
LEARNED_FROM = 50_000
#: N-grams of one to three letters are counted under 16-bit hashes.
CODES = 1 << 16
#: How much closer, in average ranks per n-gram, a language must be to count as twice as likely.
DOUBLING = 4.0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point, true for letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole text and how often each occurs. Runs of other characters are word ends."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint16), np.empty(0, np.int64)
    points = np.where(letter, points, 0)
    points = np.concatenate([[0], points[letter | np.concatenate([[True], letter[:-1]])], [0]]).astype(np.uint32)
    one = points * np.uint32(40503)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(7))) * np.uint32(31) + one[1:] + np.uint32(2)
    three = (two[:-1] ^ (two[:-1] >> np.uint32(5))) * np.uint32(37) + one[2:] + np.uint32(3)
    inside = points != 0
    grams = np.concatenate([one[inside], two[inside[:-1] | inside[1:]], three[inside[1:-1]]])
    grams = np.sort((grams ^ (grams >> np.uint32(16))).astype(np.uint16))
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; the smaller code first among equals."""
    order = counts * CODES + (CODES - 1 - grams.astype(np.int64))
    if len(order) > RANKS:
        order = order[np.argpartition(order, len(order) - RANKS)[len(order) - RANKS :]]
    return CODES - 1 - np.sort(order)[::-1] % CODES


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, list[int]]:
    """Per language, its n-grams by falling frequency. Rows without a language or text are ignored.

    Each task adds up the counts of its rows, so a language holding most rows is no larger a group than others.
    The result holds at most ``RANKS`` numbers per language.
    """
    fields = {"language": "string", "gram": "int", "n": "bigint"}

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, counts = ngram_counts(value)
                totals.setdefault(name, np.zeros(CODES, np.int64))[grams] += counts
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield record_batch([(name, g, n) for g, n in zip(found.tolist(), total[found].tolist())], fields)

    labelled = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    counted = labelled.mapInArrow(count, ddl(fields)).groupBy("language", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RANKS)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.language, r.rank)):
        profiles.setdefault(row.language, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every whole text.

    The score is the chosen language's share when each language counts half as much for every few ranks
    that the text's n-grams lie further out of place on average. A text that is null or has no letter, or any text
    when there are no profiles, gives ``und`` with score 0. Ties go to the name that sorts first.
    """
    names = sorted(profiles)
    places = np.full((len(names), CODES), RANKS, np.int32)
    for row, name in enumerate(names):
        places[row, profiles[name]] = np.arange(len(profiles[name]))

    def convert(values):
        rows = []
        for value in values:
            top = ranked(*ngram_counts(value or "")) if names else ()
            if not len(top):
                rows.append((UNKNOWN, 0.0))
                continue
            apart = np.abs(places[:, top] - np.arange(len(top))).mean(1)
            best = int(apart.argmin())
            rows.append((names[best], float(1 / np.exp2((apart[best] - apart) / DOUBLING).sum())))
        return rows

    return map_column(docs, [key], text, lambda: convert, {"lang_pred": "string", "score": "double"})


def labelled_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Profiles from about `LEARNED_FROM` of the ``docs`` (``doc_id, text, lang``) that name a language and are not held out."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull())
    return learn_profiles(bounded_sample(labelled, "doc_id", LEARNED_FROM))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    found = identify(docs, labelled_profiles(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
