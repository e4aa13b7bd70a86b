"""Connected components of a link table, and splitting a large group into bounded block pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuflow.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Each step is a minimum per node, combined before
    the shuffle, and a join that adaptive execution can split for a node with very many links.
    Rows with a null end are ignored.
    """
    edges = stored(_ordered(links, "a", "b"), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _ordered(both.where("b > a").join(least, "a"), "b", "low")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = stored(_ordered(small.select("b", "low").union(least), "b", "low"), "links")


def _ordered(links: DataFrame, a: str, b: str) -> DataFrame:
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def block_pairs(members: DataFrame, key: list[str], weight: str, limit: int) -> DataFrame:
    """Copy each row to every pair of blocks it must be compared in; adds ``left_block, right_block, side``.

    A group (equal ``key``) whose summed ``weight`` is at most ``limit`` is one block. A larger one is
    dealt over blocks of about that weight, and every two of its blocks meet in one group of rows, so a
    task holds at most two blocks and no pair of rows is missed. ``side`` is 0 for rows of the left
    block, 1 for the right one; a block that meets itself has side 0 only. Only groups of several blocks are
    looked up; each has more than ``limit`` of the weight, so they are few and ``members`` need not be shuffled for it.
    """
    blocks = members.groupBy(*key).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("several")).where("several > 1")
    count = F.coalesce("several", F.lit(1))
    own = F.pmod(F.xxhash64("member"), count).cast("int")
    other = F.explode(F.sequence(F.lit(0), count - 1))
    dealt = members.join(F.broadcast(blocks), key, "left").withColumn("own_block", own).withColumn("other_block", other)
    return dealt.select(
        *members.columns,
        F.least("own_block", "other_block").alias("left_block"),
        F.greatest("own_block", "other_block").alias("right_block"),
        (F.col("own_block") > F.col("other_block")).cast("int").alias("side"),
    )


def grouped(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys`` (integers), from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        starts = [0, *cuts.tolist(), len(values)]
        for begin, end in zip(starts, starts[1:]):
            if last is not None and (values[begin] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = values[begin]
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find over positions 0 to n-1, each root being the smallest position of its set."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Unite the sets of ``i`` and ``j``; false if they were one already."""
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
