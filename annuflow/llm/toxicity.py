"""Toxicity by the nearest labelled examples under exact TF-IDF cosine similarity.

Whole texts share thousands of everyday words with any other text, so texts are compared on telling terms
only: words and word beginnings that are significantly more frequent in toxic examples. The examples stand
in an inverted index cut into blocks. The largest weight of each term in each block bounds what any of
the block's examples can reach, so most blocks are never read, yet the nearest are exactly those of a full scan.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuflow.llm.arrow import ddl, map_column, record_batch, slices
from annuflow.llm.corpus import bounded_sample, held_out, stored
from annuflow.sources.tables import read_table

#: Labelled documents that are learned from, at most about this many.
LEARNED_FROM = 20_000
#: Telling terms kept, and the log-likelihood ratio that a term must reach: chance alone exceeds it about once in a
#: million terms.
TERMS, SIGNIFICANT = 4_000, 24.0
#: Examples per index block, and nearest examples that vote.
BLOCK, NEAREST = 64, 20
#: Weight of the overall toxic share among the votes; keeps a few distant examples from deciding.
PRIOR_WEIGHT = 1.0

LETTERS = re.compile(r"[^\W\d_]+")
HEAD = 4


def terms_of(word: str) -> set[str]:
    """A word (marked by a space at its end) and its first four, five and six letters, which inflected forms share."""
    return {word + " ", word[:HEAD], word[: HEAD + 1], word[: HEAD + 2]}


def copy_keys(text: str) -> list[int]:
    """Minimum hashes of the text's word triples; near copies nearly always have one in common."""
    words = text.lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    triples = codes if len(codes) < 3 else codes[:-2] * np.uint64(3) + codes[1:-1] * np.uint64(5) + codes[2:] * np.uint64(7)
    if not len(triples):
        return []
    factors = np.random.default_rng(3).integers(1, 1 << 62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return [int((triples * f).min().view(np.int64)) for f in factors]


def examples_of(docs: DataFrame, labels: DataFrame, limit: int = LEARNED_FROM) -> DataFrame:
    """Labelled texts (``doc_id, toxic, text``) outside the held-out fold, one of each group of near copies.

    ``labels`` (``doc_id, toxic``) is cut to about ``limit`` rows, so it is small enough to send to every task.
    """
    chosen = bounded_sample(labels.where(~held_out() & F.col("toxic").isin(0, 1)), "doc_id", limit)
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    found = texts.join(F.broadcast(chosen.select("doc_id", "toxic").dropDuplicates(["doc_id"])), "doc_id")
    keyed = map_column(
        found.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text", F.col("text").alias("whole")),
        ["doc_id", "toxic", "text"], "whole", lambda: lambda values: [(copy_keys(v),) for v in values], {"keys": "array<bigint>"},
    )
    held = stored(keyed, "examples")
    keys = held.select("doc_id", F.posexplode("keys"))
    later = keys.join(keys.groupBy("pos", "col").agg(F.min("doc_id").alias("first")), ["pos", "col"]).where("doc_id > first")
    return held.join(later.select("doc_id").distinct(), "doc_id", "left_anti").select("doc_id", "toxic", "text")


def telling_terms(examples: DataFrame) -> dict[str, float]:
    """The terms most typical of toxic examples, with their inverse document frequencies."""
    totals = {row.toxic: row["count"] for row in examples.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    fields = {"term": "string", "toxic": "bigint", "clean": "bigint"}

    def count(batches):
        seen = Counter(), Counter()
        for batch in slices(batches):
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(set().union(*map(terms_of, set(LETTERS.findall(text.lower())))))
        terms = list(seen[0] | seen[1])
        for at in range(0, len(terms), 50_000):
            yield record_batch([(t, seen[1][t], seen[0][t]) for t in terms[at : at + 50_000]], fields)

    counts = examples.select("toxic", "text").mapInArrow(count, ddl(fields)).groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum("clean").alias("b")
    )
    share = (F.col("a") + F.col("b")) / (toxic + clean)

    def part(seen, of):
        present = F.when(seen > 0, seen * F.log(seen / (of * share))).otherwise(0.0)
        absent = F.when(seen < of, (of - seen) * F.log((of - seen) / (of * (1 - share)))).otherwise(0.0)
        return present + absent

    scored = counts.where(F.col("a") * clean > F.col("b") * toxic * 3).withColumn(
        "ratio", 2 * (part(F.col("a"), F.lit(toxic)) + part(F.col("b"), F.lit(clean)))
    )
    top = scored.where(F.col("ratio") >= SIGNIFICANT).orderBy(F.desc("ratio"), "term").limit(TERMS).collect()
    return {row.term: float(np.log((toxic + clean + 1) / (row.a + row.b + 1)) + 1) for row in top}


class Weights:
    """TF-IDF vectors of whole texts over the telling terms, with length 1; no entry at all without such a term."""

    def __init__(self, terms: dict[str, float]):
        self.names = list(terms)
        self.place = {term: i for i, term in enumerate(self.names)}
        self.rarity = np.array([terms[t] for t in self.names])
        self.heads = {term.strip()[:HEAD] for term in terms}

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The positions of a text's terms and their weights."""
        heads, place = self.heads, self.place
        hits = [w for w in LETTERS.findall((text or "").lower()) if w[:HEAD] in heads]
        counts = Counter(place[t] for w in hits for t in terms_of(w) if t in place)
        at = np.array(sorted(counts), np.int64)
        weights = (1 + np.log([counts[i] for i in at.tolist()])) * self.rarity[at]
        return at, weights / np.linalg.norm(weights) if len(at) else weights


class BlockMaxIndex:
    """Labelled examples by term and block of examples, with each term's largest weight per block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size = len(vectors)
        blocks = -(-self.size // BLOCK)
        self.largest = np.zeros((terms, blocks))
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for example, (at, weights) in enumerate(vectors):
            block = example // BLOCK
            np.maximum.at(self.largest, (at, block), weights)
            for term, weight in zip(at.tolist(), weights.tolist()):
                examples, values = self.postings.setdefault((term, block), ([], []))
                examples.append(example % BLOCK)
                values.append(weight)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines, most similar first and earlier ones first among equals.

        Examples without a common term are left out."""
        bound = weights @ self.largest[at]
        found, cosines, least = np.empty(0, np.int64), np.empty(0), 0.0
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(found) == k and bound[block] < least - 1e-9:
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip(at.tolist(), weights.tolist()):
                if (term, block) in self.postings:
                    examples, values = self.postings[term, block]
                    sums[examples] += weight * np.array(values)
            new = np.flatnonzero(sums)
            found, cosines = np.append(found, new + block * BLOCK), np.append(cosines, sums[new])
            order = np.lexsort((found, -np.round(cosines, 9)))[:k]
            found, cosines = found[order], cosines[order]
            least = cosines[-1] if len(cosines) else 0.0
        return found, cosines


class Model:
    """What every task needs to score texts: telling terms, indexed examples and shares of toxic ones."""

    def __init__(self, examples: DataFrame):
        terms = telling_terms(examples)
        self.weights = weights = Weights(terms)
        fields = {"at": "array<int>", "tf_idf": "string"}

        def convert(values):
            return [(at.tolist(), tf_idf.tobytes().hex()) for at, tf_idf in map(weights.of, values)]

        found = stored(map_column(examples, ["doc_id", "toxic"], "text", lambda: convert, fields), "vectors")
        self.toxic_share = (found.where("toxic = 1").count() + 0.5) / (found.count() + 1)
        none = {row.toxic: row["count"] for row in found.where(F.size("at") == 0).groupBy("toxic").count().collect()}
        self.share_without = (none.get(1, 0) + 0.5) / (sum(none.values()) + 2)
        rows = sorted(found.where(F.size("at") > 0).collect(), key=lambda r: (r["at"], r.doc_id))
        self.ids = [r.doc_id for r in rows]
        self.toxic = np.array([r.toxic for r in rows], float)
        vectors = [(np.array(r["at"], np.int64), np.frombuffer(bytes.fromhex(r.tf_idf))) for r in rows]
        self.index = BlockMaxIndex(vectors, len(terms))

    def score(self, text: str | None) -> tuple[float, list[int], list[str]]:
        """The chance that a text is toxic, its three nearest examples and its telling terms.

        Each of the nearest examples votes with its squared cosine; the overall share votes with a fixed weight.
        Without a telling term the score is the toxic share of the examples that have none either."""
        at, weights = self.weights.of(text)
        if not len(at) or not self.index.size:
            return self.share_without, [], []
        found, cosines = self.index.nearest(at, weights, NEAREST)
        votes = cosines**2
        score = (votes @ self.toxic[found] + PRIOR_WEIGHT * self.toxic_share) / (votes.sum() + PRIOR_WEIGHT)
        strongest = at[np.argsort(-weights, kind="stable")[:5]].tolist()
        return float(score), [self.ids[i] for i in found[:3].tolist()], [self.weights.names[i].strip() for i in strongest]


def score_toxicity(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score, predicted, nearest, terms`` for every whole text.

    ``predicted`` is 1 for scores from 0.5; ``nearest`` and ``terms`` are the evidence: the keys of the closest
    examples and the text's most telling terms. A null or empty text has no evidence and a low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(values):
        return [(score, int(score >= 0.5), nearest, terms) for score, nearest, terms in map(shared.value.score, values)]

    fields = {"score": "double", "predicted": "int", "nearest": "array<bigint>", "terms": "array<string>"}
    return map_column(docs, [key], text, lambda: convert, fields)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = Model(examples_of(docs, read_table(spark, base_dir, "labels")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "nearest", "terms")
