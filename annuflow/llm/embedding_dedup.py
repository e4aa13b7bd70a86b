"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products inside cells, one vector kept per group.

A vector is compared in its own cell and also visits the cells beyond whose border a near duplicate
may lie, so cell borders cost no links. Of two near vectors on either side of a border, one is at most half their
distance away from it, so that half is as far as visits go. Neighbouring cells form a region, which one task compares:
a vector is sent once to each region that it visits, not to each cell. Equal vectors are compared once, however many
copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuflow.llm.arrow import ddl, record_batch
from annuflow.llm.components import block_pairs, connected_components, grouped
from annuflow.llm.corpus import bounded_sample, stored
from annuflow.sources.tables import read_table

#: Vectors that the cell centres are fitted on, at most about this many.
FITTED_ON = 20_000
#: Vectors of one label that a cell should hold, and the most cells there can be.
PER_CELL, MOST_CELLS = 2_000, 1_024
#: Vectors that a task should hold, and their components (64 MB of floats); fewer vectors if they are long.
BLOCK, COMPONENTS = 262_144, 16_777_216
#: How many times its own vectors a region may hold with those that visit it.
VISITED = 5
#: A near duplicate differs from its twin by a short step. Its part towards another centre is rarely more than
#: this many standard deviations of a step in random direction; all cells nearer than that are visited.
DEVIATIONS = 4.0
#: Margins to a cell border that differ by no more than this count as equal.
TIE = 1e-12
#: Products of two vectors that are looked at together.
PRODUCTS = 4_194_304
#: Vectors from which the number of directions is worked out in which vectors vary, at most about this many.
MEASURED_ON = 2_000


def directions(vectors: DataFrame) -> float:
    """In how many directions ``vectors`` vary, weighted by how much: all dimensions if evenly, few if most are idle."""
    rows = np.array([r["vector"] for r in bounded_sample(vectors, "member", MEASURED_ON).select("vector").collect()])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    spread = np.linalg.svd(rows - rows.mean(0), compute_uv=False) ** 2
    return float(spread.sum() ** 2 / max((spread**2).sum(), 1e-300)) or 1.0


def cell_centres(vectors: DataFrame, cells: int) -> np.ndarray:
    """Unit centres of spherical k-means over ``vectors`` (``vector``, arrays of one length)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    fitted = KMeans(k=cells, seed=7, distanceMeasure="cosine", maxIter=10).fit(
        vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    )
    centres = np.array(fitted.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def cell_regions(spark: SparkSession, centres: np.ndarray, regions: int) -> np.ndarray:
    """Per cell the region it belongs to; cells of one region are neighbours."""
    if regions < 2:
        return np.zeros(len(centres), np.int32)
    rows = spark.createDataFrame([(c.tolist(),) for c in centres], "vector array<double>")
    return (centres @ cell_centres(rows, regions).T).argmax(1).astype(np.int32)


def assign_cells(vectors: DataFrame, centres: np.ndarray, region_of: np.ndarray, least: float, varied: float) -> DataFrame:
    """A row per vector and region: its nearest cell (``home``) and those ``cells`` of the region that it is compared in.

    ``varied`` is the number of directions that steps may take (see `directions`); with up to 16 of them no link is lost.
    """
    size = centres.shape[1]
    reach = math.sqrt(2 - 2 * least) * min(1.0, DEVIATIONS / math.sqrt(max(varied, 1.0)))
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    fields = {"region": "int", "home": "int", "cells": "array<int>"}

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit_rows(batch.column(batch.schema.get_field_index("vector")), size) @ centres.T
            home = near.argmax(1)
            best = near[np.arange(len(near)), home]
            row, cell = np.nonzero(best[:, None] - near <= reach / 2 * apart[home] + 2 * TIE)
            order = np.lexsort((region_of[cell], row))
            row, cell = row[order], cell[order].astype(np.int32)
            region = region_of[cell]
            first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (region[1:] != region[:-1])])
            cells = pa.ListArray.from_arrays(pa.array(np.r_[first, len(row)].astype(np.int32)), pa.array(cell))
            placed = batch.take(pa.array(row[first]))
            extra = [pa.array(region[first]), pa.array(home[row[first]].astype(np.int32)), cells]
            yield pa.RecordBatch.from_arrays(placed.columns + extra, batch.schema.names + list(fields))

    return vectors.mapInArrow(assign, ddl(kinds | fields))


def unit_rows(column: pa.ListArray, size: int) -> np.ndarray:
    return scaled(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def scaled(rows: np.ndarray) -> np.ndarray:
    """``rows`` as unit vectors in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_pairs(units: np.ndarray, side: np.ndarray, two_sided: bool, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of near rows, each once, in bounded parts; if ``two_sided``, only those whose rows are of different sides."""
    step = max(1, min(512, PRODUCTS // len(units)))
    for at in range(0, len(units), step):
        near = np.triu(units[at : at + step] @ units[at:].T >= least, 1)
        if two_sided:
            near &= side[at : at + step, None] != side[None, at:]
        i, j = np.nonzero(near)
        if len(i):
            yield i + at, j + at


def counted_here(i: np.ndarray, j: np.ndarray, units: np.ndarray, home: np.ndarray, cell: int, centres: np.ndarray) -> np.ndarray:
    """Which of the near pairs ``i, j`` in ``cell`` count there, so that each pair counts in one cell.

    Two vectors of one cell count at home, others where the one nearer to the border between their cells visits.
    """
    guest, host = np.where(home[i] == cell, j, i), np.where(home[i] == cell, i, j)
    others, column = np.unique(home, return_inverse=True)
    margin = units @ centres[others].T - (units @ centres[cell])[:, None]
    gap = margin[guest, column[guest]] + margin[host, column[guest]]
    nearer = (gap < -TIE) | ((np.abs(gap) <= TIE) & (home[guest] < cell))
    return (home[host] == cell) & ((home[guest] == cell) | nearer)


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, the first row of each row's connected part, after rows ``i`` were linked with rows ``j``."""
    while len(i):
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((up := root[root]) != root).any():
            root = up
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    return root


def _compare(cells: DataFrame, centres: np.ndarray | None, least: float) -> DataFrame:
    """Per vector and block pair: how many others it links with, and a vector of its connected part."""
    group = ["label", "size", "region", "left_block", "right_block"]
    fields = {"member": "bigint", "links": "bigint", "low": "bigint"}

    def compare(batches):
        for table in grouped(batches, group):
            table = table.combine_chunks()
            member, copies, home, side = (table[c].to_numpy() for c in ("member", "copies", "home", "side"))
            vectors = table["vector"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(len(member), -1)
            held = table["cells"].chunk(0)
            row = np.repeat(np.arange(len(member)), held.value_lengths().to_numpy())
            cell = held.flatten().to_numpy()
            order = np.argsort(cell, kind="stable")
            row, cell = row[order], cell[order]
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            two_sided = bool(side.any())
            links, root = np.zeros(len(member), np.int64), np.arange(len(member))
            for rows, at in zip(np.split(row, starts[1:]), cell[starts]):
                units = scaled(vectors[rows])
                for i, j in near_pairs(units, side[rows], two_sided, least):
                    if (home[rows] != at).any():
                        here = counted_here(i, j, units, home[rows], at, centres)
                        i, j = i[here], j[here]
                    i, j = rows[i], rows[j]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    root = unite(root, i, j)
            linked = np.flatnonzero(links)
            yield record_batch(list(zip(member[linked].tolist(), links[linked].tolist(), member[root[linked]].tolist())), fields)

    room = F.greatest(F.lit(1.0), F.col("size") * F.lit(BLOCK / COMPONENTS))
    dealt = block_pairs(cells.withColumn("room", room), ["label", "size", "region"], "room", BLOCK).drop("room")
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, ddl(fields))


def near_duplicates(
    vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row of ``vectors``.

    Rows link when their labels are equal and the cosine of their vectors is ``least`` or more. A null label
    or vector, an empty or zero vector, and one with a null or non-finite component link with nothing; so do
    vectors of different lengths. One row per component is kept, that with the smallest integer ``key``.
    """
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    rows = vectors.select(
        F.col(key).cast("bigint").alias("member"), F.col(label).cast("bigint").alias("label"),
        F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    same = ["same", "same_too"]
    usable = rows.where(fit).select(
        "*", F.size("vector").alias("size"),
        F.xxhash64("label", "vector").alias("same"), F.xxhash64(F.lit(1), "vector", "label").alias("same_too"),
    )
    groups = usable.groupBy(*same).agg(F.min("member").alias("first"), F.count("*").alias("copies"))
    owned = stored(usable.select("member", *same).join(groups, same).drop(*same), "owners")
    # One vector stands for each id, also where rows of one id differ.
    stands = groups.groupBy("first").agg(F.min(F.struct(*same, "copies")).alias("one")).select("first", "one.*")
    own = stored(
        usable.join(stands, same).where("member = first").dropDuplicates(same).select("member", "label", "size", "copies", "vector"),
        "vectors",
    )

    largest = own.groupBy("label", "size").count().orderBy(F.desc("count"), "size").first()
    alone_in_cell = [F.lit(0).alias("region"), F.lit(0).alias("home"), F.array(F.lit(0)).alias("cells")]
    if largest is None:
        centres, cells = None, own.select("*", *alone_in_cell)
    else:
        regular = own.where(F.col("size") == largest["size"])
        wanted = min(MOST_CELLS, max(2, math.ceil(largest["count"] / PER_CELL)))
        centres = cell_centres(bounded_sample(regular, "member", FITTED_ON), wanted)
        room = largest["count"] * max(1.0, largest["size"] * BLOCK / COMPONENTS)
        region_of = cell_regions(own.sparkSession, centres, min(len(centres), math.ceil(VISITED * room / BLOCK)))
        cells = assign_cells(regular, centres, region_of, least, directions(regular)).union(
            own.where(F.col("size") != largest["size"]).select("*", *alone_in_cell)
        )
    compared = stored(_compare(cells, centres, least), "near")
    links = compared.groupBy("member").agg(F.sum("links").alias("links")).withColumnRenamed("member", "first")
    parts = connected_components(compared.select(F.col("member").alias("a"), F.col("low").alias("b")))
    found = (
        owned.select("member", "first", "copies")
        .join(links, "first", "left")
        .join(parts.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "member",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first", "member").alias("component_id"),
        )
    )
    alone = rows.where(~fit).select(
        "member", F.lit(0).cast("bigint").alias("n_links"), F.col("member").alias("component_id")
    )
    return found.union(alone).select(
        F.col("member").alias(key), "n_links", "component_id", F.col("member").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_duplicates(read_table(spark, base_dir, "embeddings"))
