"""Documents whose word shingles overlap by three quarters or more, joined into components.

1. Every whole text is hashed into its set of shingles. Equal sets become one from here on.
2. Shingles are put in one order for all sets. Two sets that overlap by three quarters must share one of the first
   quarter of their shingles, so sets that share none there are never compared. Any order gives the same links. This one
   starts with the half of all shingles that have low hashes, rare ones first; only they need to be counted. A passage
   that many texts quote is common and comes late, so it brings together only texts that it fills by half or more.
3. Chains of sets that meet form clusters. Within a cluster the full sets are compared through a signature tree, which
   finds every link needed to connect what links connect. A cluster too large for a task is dealt over pairs of blocks.
4. The links' connected components are the result. No link is lost on the way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annuflow.llm.arrow import ddl, map_column, record_batch, slices
from annuflow.llm.components import block_pairs, connected_components, grouped
from annuflow.llm.corpus import stored
from annuflow.llm.membership import split_by_key
from annuflow.llm.shingles import shingles
from annuflow.llm.signature_tree import linked_sets
from annuflow.sources.tables import read_table

#: Shingles that one block of a large cluster may hold, 32 MB of hashes.
BLOCK = 4_000_000


def _fingerprint(values: list[str | None]) -> list[tuple]:
    found = map(shingles, values)
    return [(len(s), _counted(s), xxhash.xxh3_128_digest(s) if len(s) else None) for s in found]


def _counted(found: np.ndarray) -> int:
    """How many shingles of a set, lowest hash first, are counted: those in the lower half of all hashes, but at least
    the quarter by which sets meet."""
    return max(int(np.searchsorted(found, np.uint64(1 << 63))), len(found) // 4 + 1) if len(found) else 0


def _shingle_rows(texts: DataFrame) -> DataFrame:
    """``member, shingle``: a row per counted shingle of each text."""

    def spread(batches):
        for batch in slices(batches):
            for member, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py())
                found = found[: _counted(found)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), member)), pa.array(found)], ["member", "shingle"])

    return texts.select("member", "text").mapInArrow(spread, ddl({"member": "bigint", "shingle": "bigint"}))


def _meeting_keys(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """``member, shingle, early``: the shared shingles among the first quarter of each text's set.

    Of two sets that link, the larger one has a common shingle among its first n / 4 + 1, the smaller one even
    among its first n / 7 + 1; ``early`` marks the latter. Shingles of one text alone come first in the order and
    bring nobody together, so it is enough to know their number. A set with too few low hashes meets others by all
    that it has counted. Shingles are by far the most rows, so they are counted where they lie after a single shuffle.
    """
    held = F.count("*").over(Window.partitionBy("shingle"))
    shared = _shingle_rows(texts).withColumn("held", held).where("held > 1")
    ranked = shared.groupBy("member").agg(F.sort_array(F.collect_set(F.struct("held", "shingle"))).alias("common"))
    quarter = F.floor(F.col("n_shingles") / 4) + 1
    placed = ranked.join(sizes, "member").withColumn("alone", F.col("n_counted") - F.size("common"))
    first = F.greatest(quarter - F.col("alone"), F.lit(0)).cast("int")
    keys = placed.select("member", "n_shingles", "n_counted", "alone", F.posexplode(F.slice("common", F.lit(1), first)).alias("at", "key"))
    early = (F.col("alone") + F.col("at") <= F.floor(F.col("n_shingles") / 7)) | (F.col("n_counted") <= quarter)
    return keys.select("member", "key.shingle", early.alias("early"))


def _clusters(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """``node, component``: sets connected by shingles under which they meet; sets that meet none are left out."""
    keys = stored(_meeting_keys(texts, sizes), "keys")
    groups = keys.groupBy("shingle").agg(F.min("member").alias("low"), F.max("member").alias("high"), F.max("early").alias("early"))
    meeting = groups.where("early AND low < high").select("shingle", "low")
    return connected_components(keys.join(meeting, "shingle").select(F.col("member").alias("a"), F.col("low").alias("b")))


def _links(texts: DataFrame) -> DataFrame:
    """Links ``a, b`` among the texts (``member, component, weight, text``) of each component."""
    group = ["component", "left_block", "right_block"]

    def join(batches):
        for table in grouped(batches, group):
            members = table["member"].to_pylist()
            found = linked_sets([shingles(text.as_py()) for text in table["text"]])
            yield record_batch([(members[i], members[j]) for i, j in found], {"a": "bigint", "b": "bigint"})

    dealt = block_pairs(texts, ["component"], "weight", BLOCK).select(*group, "member", "text")
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(join, ddl({"a": "bigint", "b": "bigint"}))


def _without_copies(source: DataFrame, owned: DataFrame, own: DataFrame) -> DataFrame:
    """The texts (``member, text``) of the members in ``own``. Only those that may be copies are shuffled to find out."""
    copies = stored(owned.where("member <> first").select("member"), "copies")
    unsure, sure = split_by_key(source.where("member IS NOT NULL"), "member", copies)
    return sure.union(unsure.join(own.select("member"), "member").select(source.columns))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Two texts link when their sets of five-word shingles have a Jaccard similarity of 0.75 or more.
    ``component_id`` is the smallest integer ``key`` that links reach, the row's own included. Texts that
    are null or have no word link with nothing. Rows with a null key keep it and have their set's component;
    repeated rows give repeated results. Other columns are not read.
    """
    source = docs.select(F.col(key).cast("bigint").alias("member"), F.col(text).alias("text"))
    fields = {"n_shingles": "bigint", "n_counted": "bigint", "set_key": "binary"}
    prints = stored(map_column(source, ["member"], "text", lambda: _fingerprint, fields), "shingles")
    first = prints.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("member").alias("first"))
    owned = prints.join(first, "set_key", "left")
    own = owned.where("member = first").groupBy("member").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_counted").alias("n_counted"))
    clusters = stored(_clusters(_without_copies(source, owned, own), own), "clusters").withColumnRenamed("node", "member")
    clustered, _ = split_by_key(source, "member", clusters.select("member"))
    texts = clusters.join(own.select("member", F.col("n_shingles").alias("weight")), "member").join(clustered, "member")
    parts = connected_components(_links(texts)).withColumnRenamed("node", "first")
    return owned.join(parts, "first", "left").select(
        F.col("member").alias(key), "n_shingles", F.coalesce("component", "first", "member").alias("component_id")
    )


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return similar_documents(read_table(spark, base_dir, "documents"))
