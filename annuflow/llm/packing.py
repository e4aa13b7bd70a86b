"""Packing tokenized documents into training sequences by vector best-fit."""

from __future__ import annotations

import zlib
from bisect import insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from annuflow.llm.arrow import ddl, record_batch, slices
from annuflow.llm.byte_bpe import default_vocabulary, encoder
from annuflow.sources.tables import read_table

#: The id that ends every document.
END = b"\0\0\0\0"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each kind of room left over counts when bins are compared.

    ``attention`` limits the sum of squared piece lengths, the cost of attention inside documents. By
    default only ``tokens`` binds: no sequence can hold more pieces or cost more than that implies.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, longest: int, key: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of ``longest`` ids; only the first may be shorter.

    Returns ``key, piece, start, length, ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned
    32-bit numbers). A null text counts as empty and gives one piece with the end id alone. Repeated
    rows give repeated pieces. Texts are read whole; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    fields = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint"}
    fields |= {"ids": "binary"} if with_ids else {}

    def run(batches):
        encode = encoder(vocabulary)
        for batch in slices(batches):
            owners, rows = [], []
            for at, ids in enumerate(encode([value or "" for value in batch.column(1).to_pylist()])):
                ids += END
                total = len(ids) // 4
                start = 0
                for piece in range(-(-total // longest)):
                    stop = total - longest * (-(-total // longest) - piece - 1)
                    part = ids[4 * start : 4 * stop]
                    owners.append(at)
                    rows.append((piece, start, stop - start, zlib.crc32(part), part)[: len(fields)])
                    start = stop
            made = record_batch(rows, fields)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *made.columns], [key, *fields])

    return docs.select(key, text).mapInArrow(run, ddl({key: kind} | fields))


def best_fit(lengths: np.ndarray, room: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every piece, longest pieces first.

    A piece goes to the bin that has room for it in all three measures and whose weighted residual
    (the L1 norm of the room left, each measure as a share of its capacity) is least; else to a new bin.
    Open bins lie in one sorted list per number of free tokens, so the search starts at the tightest
    fit and ends once no looser bin can do better.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_tokens: list[list[tuple[float, int, int, int]]] = [[] for _ in range(room.tokens + 1)]
    per_token, per_document, per_cost = (
        w / c for w, c in zip(room.weights, (room.tokens, room.documents, room.attention))
    )
    filled = opened = 0  # filled: bit t is set if a bin has t free tokens
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        cost = length * length
        if length > room.tokens or cost > room.attention:
            raise ValueError(f"a piece of {length} tokens fits in no sequence")
        best, rest = None, filled >> length
        free = length - 1
        while rest:
            step = (rest & -rest).bit_length()
            free, rest = free + step, rest >> step
            if best and free * per_token >= best[0][0]:
                break
            for place, entry in enumerate(by_tokens[free]):
                if best and entry[0] >= best[0][0]:
                    break
                if entry[1] >= 1 and entry[2] >= cost:
                    best = entry, free, place
                    break
        if best:
            (_, documents, attention, number), free, place = best
            del by_tokens[free][place]
            if not by_tokens[free]:
                filled &= ~(1 << free)
        else:
            documents, attention, number, free = room.documents, room.attention, opened, room.tokens
            opened += 1
        bins[at], offsets[at] = number, room.tokens - free
        free, documents, attention = free - length, documents - 1, attention - cost
        if free and documents:
            score = free * per_token + documents * per_document + attention * per_cost
            insort(by_tokens[free], (score, documents, attention, number))
            filled |= 1 << free
    return bins, offsets


def pack(pieces: DataFrame, room: Capacity, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``room``, offsets leave no gaps.

    Pieces are first dealt evenly into partitions of the size that adaptive execution advises, and each
    is packed on its own, so at most a few sequences per partition stay part-filled. Columns that are
    already called ``sequence_id`` or ``offset`` are replaced. An empty table gives an empty result.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = {f.name: f.dataType.simpleString() for f in kept.schema.fields}

    def run(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        bins, offsets = best_fit(np.concatenate([b.column(b.schema.get_field_index(length)).to_numpy() for b in held]), room)
        bins += TaskContext.get().partitionId() << 40
        at = 0
        for b in held:
            end = at + b.num_rows
            extra = [pa.array(bins[at:end]), pa.array(offsets[at:end])]
            yield pa.RecordBatch.from_arrays(b.columns + extra, [*schema, "sequence_id", "offset"])
            at = end

    return kept.hint("rebalance").mapInArrow(run, ddl(schema | {"sequence_id": "bigint", "offset": "bigint"}))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, room: Capacity = Capacity()) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``) and pack them; one row per piece."""
    return pack(tokenized_pieces(docs, vocabulary or default_vocabulary(), room.tokens), room)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
