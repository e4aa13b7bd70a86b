"""Hard negatives for anchor vectors: rows of other labels that score close below each of an anchor's positives.

All rows are scored against the anchors in blocks, twice. The first pass keeps each anchor's best rows of its own label,
the positives. A negative must score no higher than a share of the positive's score, so the positives' upper limits cut
the scores into slots that don't overlap. The second pass keeps the best few rows of each slot. A positive's window
is its own slot and all lower ones; merging their best rows from the top answers every window, however they overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annuflow.llm.arrow import ddl, record_batch
from annuflow.llm.corpus import stored
from annuflow.session import prepare

#: Anchors that a task scores together, vectors sent to it at once, and vectors that it goes through.
ANCHORS, TOGETHER, STRIPE = 256, 512, 1_000_000
#: Sums of products below this are exact in double precision.
_EXACT = 2.0**53
_BLOCK = {"block": "int", "size": "int", "members": "array<bigint>", "labels": "array<bigint>", "limits": "array<bigint>", "kind": "string", "values": "binary"}


class Best:
    """The ``keep`` highest scores of each group and whose they are; equal scores go by the smaller id."""

    def __init__(self, groups: int, keep: int):
        self.scores = np.full((groups, keep), np.iinfo(np.int64).min)
        self.members = np.full((groups, keep), np.iinfo(np.int64).max)
        self.filled = np.zeros((groups, keep), bool)

    def offer(self, groups: np.ndarray, scores: np.ndarray, members: np.ndarray) -> None:
        chosen = scores >= self.scores[groups, -1]
        groups, scores, members = groups[chosen], scores[chosen], members[chosen]
        touched = np.unique(groups)
        row, place = np.nonzero(self.filled[touched])
        groups = np.concatenate([groups, touched[row]])
        scores = np.concatenate([scores, self.scores[touched[row], place]])
        members = np.concatenate([members, self.members[touched[row], place]])
        order = np.lexsort((members, -scores, groups))
        groups, scores, members = groups[order], scores[order], members[order]
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        top = rank < self.scores.shape[1]
        at = groups[top], rank[top]
        self.scores[at], self.members[at], self.filled[at] = scores[top], members[top], True


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; those beyond 64 bits become the nearest 64-bit number."""
    most = float(np.abs(left.astype(float)).max(initial=0)) * float(np.abs(right.astype(float)).max(initial=0)) * left.shape[1]
    if most < _EXACT:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    bounds = np.iinfo(np.int64)
    return np.clip(left.astype(object) @ right.astype(object).T, bounds.min, bounds.max).astype(np.int64)


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` (``member, label, vector, limits``) as few rows of whole blocks, vectors as small integers."""

    def pack(batches):
        for batch in batches:
            names = batch.schema.names
            block, size = (batch.column(names.index(c)).to_numpy() for c in ("block", "size"))
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(size) != 0)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(block)]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                vectors = part.column(names.index("vector")).flatten().to_numpy()
                kind = next(k for k in ("<i2", "<i4", "<i8") if k == "<i8" or np.abs(vectors.astype(float)).max() <= np.iinfo(k).max)
                limits = part.column(names.index("limits")).flatten().to_pylist()
                members, labels = (part.column(names.index(c)).to_pylist() for c in ("member", "label"))
                row = int(block[begin]), int(size[begin]), members, labels, limits, kind, vectors.astype(kind).tobytes()
                yield record_batch([row], _BLOCK)

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("member"), F.lit(blocks)).cast("int")).withColumn("size", F.size("vector"))
    return dealt.repartition("block").sortWithinPartitions("block", "size").mapInArrow(pack, ddl(_BLOCK))


def _scan(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], make_state, fields: dict[str, str]) -> DataFrame:
    """Every block of anchors against every block of ``rows``, a stripe of rows after another within one task.

    ``make_state`` gets the anchors' ids, labels and limits and gives an object with ``see(products, ids, labels)`` and
    ``rows()``. Only a task's final rows leave it.
    """
    blocks, stripes = -(-counts[0] // ANCHORS) or 1, -(-counts[1] // STRIPE) or 1
    group = ["size", "anchor_block", "stripe"]
    kinds = {"size": "int", "anchor_block": "int", "stripe": "int", "role": "int"} | {k: v for k, v in _BLOCK.items() if k not in ("block", "size")}

    def scan(batches):
        key = state = held = None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if key != (key := tuple(row[g] for g in group)) or state is None:
                    if state:
                        yield record_batch(state.rows(), fields)
                    state = held = None
                vectors = np.frombuffer(row["values"], row["kind"]).reshape(-1, row["size"])
                members, labels = np.array(row["members"]), np.array(row["labels"])
                if row["role"] == 0:
                    # A block of anchors may come in several parts.
                    parts = [*(held or []), (vectors, members, labels, np.array(row["limits"], object).reshape(len(members), -1))]
                    held = parts
                    matrix, *about = (np.concatenate(p) for p in zip(*parts))
                    state = make_state(*about)
                elif state:
                    state.see(inner_products(matrix, vectors), members, labels)
        if state:
            yield record_batch(state.rows(), fields)

    columns = [c for c in kinds if c not in ("anchor_block", "stripe", "role")]
    sent = _packed(anchors, blocks).select(
        F.col("block").alias("anchor_block"), F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), F.lit(0).alias("role"), *columns
    ).unionByName(rows.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("anchor_block"), F.pmod("block", F.lit(stripes)).alias("stripe"), F.lit(1).alias("role"), *columns
    )).select(*kinds)
    return sent.repartition(*group).sortWithinPartitions(*group, "role").mapInArrow(scan, ddl(fields))


def _positives(keep: int):
    class Positives:
        def __init__(self, anchors, labels, limits):
            self.anchors, self.labels, self.best = anchors, labels, Best(len(anchors), keep)

        def see(self, products, members, labels):
            row, column = np.nonzero((self.labels[:, None] == labels) & (self.anchors[:, None] != members))
            self.best.offer(row, products[row, column], members[column])

        def rows(self):
            row, place = np.nonzero(self.best.filled)
            return list(zip(self.anchors[row].tolist(), self.best.members[row, place].tolist(), self.best.scores[row, place].tolist()))

    return Positives


def _slots(keep: int):
    class Slots:
        """``limits`` fall along each anchor's row; a score's slot is the number of limits that it doesn't exceed."""

        def __init__(self, anchors, labels, limits):
            self.anchors, self.labels, self.count = anchors, labels, limits.shape[1] + 1
            none = np.iinfo(np.int64).min
            self.limits = np.array([[none if x is None else x for x in row] for row in limits], np.int64)
            self.best = Best(len(anchors) * self.count, keep)

        def see(self, products, members, labels):
            slot = (products[:, :, None] <= self.limits[:, None]).sum(2)
            row, column = np.nonzero((slot > 0) & (self.labels[:, None] != labels))
            self.best.offer(row * self.count + slot[row, column], products[row, column], members[column])

        def rows(self):
            group, place = np.nonzero(self.best.filled)
            found = self.anchors[group // self.count], group % self.count, self.best.members[group, place], self.best.scores[group, place]
            return list(zip(*(f.tolist() for f in found)))

    return Slots


def _top(rows: DataFrame, keys: list[str], score: str, member: str, keep: int, rank: str = "place") -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), member)
    return rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= keep)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``least`` to ``most`` percent of the positive.

    ``vectors`` holds integer vectors; a score is the integer inner product with the anchor. Higher scores come
    first, equal ones by the smaller ``key``. An anchor's positives are its first rows of the same label but itself.
    Rows take no part if their key, label, vector or a component is null; an id that comes again counts once, and vectors
    of different lengths are never compared. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = prepare(vectors.sparkSession)
    rows = vectors.select(
        F.col(key).cast("bigint").alias("member"), F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<bigint>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.array().cast("array<bigint>").alias("limits"),
    ).where("member IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
    rows = stored(rows.dropDuplicates(["member"]), "vectors")
    anchors = rows.where("anchor")
    counts = anchors.count(), rows.count()
    blocks = stored(_packed(rows, -(-counts[1] // TOGETHER) or 1), "vector-blocks")

    fields = {"anchor_id": "bigint", "positive_id": "bigint", "positive_score": "bigint"}
    found = _scan(anchors, blocks, counts, _positives(positives), fields)
    best = stored(_top(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    # The highest score that a negative may have, exactly: percent of a positive score, rounded down.
    limit = F.floor(F.col("positive_score").cast("decimal(30,0)") * most / F.lit(100).cast("decimal(3,0)")).cast("bigint")
    limits = best.groupBy(F.col("anchor_id").alias("member")).agg(
        F.sort_array(F.collect_list(F.struct("place", limit.alias("limit")))).alias("held")
    )
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("held.limit", i))
    limited = anchors.drop("limits").join(limits.select("member", padded.alias("limits")), "member")
    fields = {"anchor_id": "bigint", "slot": "int", "negative_id": "bigint", "negative_score": "bigint"}
    slots = _top(_scan(limited, blocks, counts, _slots(negatives), fields), ["anchor_id", "slot"], "negative_score", "negative_id", negatives)

    window = best.join(slots.drop("place"), "anchor_id").where("slot >= place").drop("place")
    merged = _top(window, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives, "rank")
    enough = F.col("negative_score").cast("decimal(30,0)") * 100 >= F.col("positive_score").cast("decimal(30,0)") * least
    return merged.where(enough).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
