"""A positional inverted index over texts, and the places where the words of benchmark items stand in it.

1. Every text is cut into words. Texts are gathered into segments of some million words, and the words of a segment
   are numbered through, with a gap between two texts that no window can bridge. The index holds one row per segment
   and word: the sorted numbers at which the word stands. One more row per segment lists where its texts begin.
2. A search takes the lists of the items' words alone. In each segment a window of item words starts from its rarest
   word: every place of that word, less its offset in the window, may be where the window stands. The other words'
   lists, from the rarest on, leave the places at which all words are found.
3. A window is found exactly if every word is at its own place, and nearly if every word is at most ``SLACK`` places off.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuflow.llm.arrow import ddl, record_batch
from annuflow.llm.components import grouped
from annuflow.llm.corpus import stored
from annuflow.session import prepare
from annuflow.sources.tables import read_table

#: Consecutive item words that must stand together.
WINDOW = 10
#: Places by which each word of a near match may be off.
SLACK = 2
#: Words per segment of the index, and item words that are looked up together.
SEGMENT, BLOCK = 3_000_000, 200_000
#: Stands for the beginnings of texts among the words of a segment.
BEGINNINGS = 0
#: Candidate places that are checked at once.
AT_ONCE = 4_000_000

INDEX = {"segment": "bigint", "term": "bigint", "places": "array<int>", "owners": "array<bigint>", "lengths": "array<int>"}

_WORD = np.zeros(256, bool)
_WORD[ord("0") : ord("9") + 1] = _WORD[ord("a") : ord("z") + 1] = _WORD[ord("A") : ord("Z") + 1] = _WORD[128:] = True
_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes hashed at once.
_STRIDE = 1 << 16


def word_codes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit codes of the words in ``data`` (UTF-8), and how many of them each text has, given where it ends.

    A word is a run of letters A-Z and a-z, digits and characters beyond ASCII; A-Z count as a-z. A word's code is a
    polynomial of its bytes, taken from running sums over all bytes.
    """
    inside = _WORD[data]
    before = np.concatenate([[False], inside[:-1]])
    before[ends[:-1][ends[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[ends[ends > 0] - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.int64), counts
    powers, undo = (np.cumprod(np.full(_STRIDE, factor, np.uint64)) for factor in (_BASE, _UNDO))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    # Powers start anew in every stride; a word that reaches over the border is put together from its parts.
    codes = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), _STRIDE):
        part = data[at : at + _STRIDE]
        np.cumsum(_VALUE[part] * powers[: len(part)], out=sums[1 : len(part) + 1])
        first, last = np.searchsorted(stops, at, "right"), np.searchsorted(starts, at + len(part))
        low, high = np.maximum(starts[first:last], at) - at, np.minimum(stops[first:last], at + len(part)) - at
        here = (sums[high] - sums[low]) * undo[low]
        done = np.maximum(at - starts[first:last], 0)
        if last > first and done[0]:
            here[:1] *= np.uint64(pow(int(_BASE), int(done[0]), 1 << 64))
        codes[first:last] += here
    codes ^= codes >> np.uint64(32)
    codes *= _BASE
    codes ^= codes >> np.uint64(29)
    return codes.view(np.int64), counts


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, and where each ends; a null has none."""
    column = column.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[ends[0] : ends[-1]] if held is not None and len(held) else np.empty(0, np.uint8)
    return data, ends[1:] - ends[0]


def _lists(values: np.ndarray, cuts: np.ndarray, kind) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(cuts, len(values)).astype(np.int32)), pa.array(values.astype(kind)))


def _segment(number: int, codes: np.ndarray, counts: np.ndarray, owners: list) -> pa.RecordBatch:
    """The index rows of one segment."""
    begins = np.concatenate([[0], np.cumsum(counts + WINDOW)[:-1]]).astype(np.int64)
    places = np.arange(len(codes)) + np.repeat(WINDOW * np.arange(len(counts)), counts)
    order = np.argsort(codes, kind="stable")
    codes, places = codes[order], places[order]
    cuts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, np.int64)
    first = pa.array([begins.tolist()], pa.list_(pa.int32()))
    terms = np.concatenate([[BEGINNINGS], codes[cuts]])
    nothing = len(cuts)
    columns = [
        pa.array(np.full(len(terms), number)), pa.array(terms), pa.concat_arrays([first, _lists(places, cuts, np.int32)]),
        pa.concat_arrays([pa.array([owners], pa.list_(pa.int64())), pa.nulls(nothing, pa.list_(pa.int64()))]),
        pa.concat_arrays([pa.array([counts.tolist()], pa.list_(pa.int32())), pa.nulls(nothing, pa.list_(pa.int32()))]),
    ]
    return pa.RecordBatch.from_arrays(columns, list(INDEX))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of every whole text of ``docs``, written once.

    Columns: ``segment``, ``term`` (a word's code), ``places`` (sorted). The row of a segment whose term is
    ``BEGINNINGS`` holds for each of its texts where it begins, its integer ``key`` (null stays null) and its number
    of words. Null and empty texts have no words; repeated rows are texts of their own. Other columns are not read.
    """

    def index(batches):
        number = TaskContext.get().partitionId() << 32
        held, words = [], 0
        for batch in batches:
            # A few rows at a time, so that very long texts don't add up.
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                codes, counts = word_codes(*_texts(part.column(1)))
                held.append((codes, counts, part.column(0).to_pylist()))
                words += len(codes)
                if words >= SEGMENT:
                    yield _joined(number, held)
                    number, held, words = number + 1, [], 0
        if held:
            yield _joined(number, held)

    prepare(docs.sparkSession)
    rows = docs.select(F.col(key).cast("bigint").alias("owner"), F.col(text).cast("string").alias("text"))
    return stored(rows.mapInArrow(index, ddl(INDEX)), "phrase-index")


def _joined(number: int, held: list[tuple]) -> pa.RecordBatch:
    codes, counts, owners = zip(*held)
    return _segment(number, np.concatenate(codes), np.concatenate(counts), [o for part in owners for o in part])


def item_terms(items: DataFrame, key: str = "item_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The words of the items by block, and which items have which text.

    The first frame has one row per block and word, with the word's ``uses``: text, offset and the text's length. Equal texts
    are looked up once. A block holds about ``BLOCK`` words, so its rows stay small however many items there are. The
    second frame has ``item_text, item`` (the key as a string). Items without a word are left out.
    """
    fields = {"item_text": "bigint", "item": "string", "terms": "array<bigint>"}

    def cut(batches):
        for batch in batches:
            codes, counts = word_codes(*_texts(batch.column(2)))
            parts = np.split(codes, np.cumsum(counts)[:-1]) if len(counts) else []
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), [p.tolist() for p in parts])
            yield record_batch([r for r in rows if r[2]], fields)

    source = items.select(F.xxhash64(text).alias("item_text"), F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    known = stored(source.mapInArrow(cut, ddl(fields)), "items")
    texts = known.dropDuplicates(["item_text"]).withColumn("length", F.size("terms"))
    total = texts.agg(F.sum("length")).first()[0] or 0
    blocks = -(-total // BLOCK) or 1
    uses = F.struct("item_text", F.col("offset").cast("int").alias("offset"), "length").alias("use")
    terms = (
        texts.select(F.pmod(F.xxhash64("item_text"), F.lit(blocks)).cast("int").alias("block"), "item_text", "length", F.posexplode("terms").alias("offset", "term"))
        .groupBy("block", "term").agg(F.collect_list(uses).alias("uses"))
    )
    beginnings = terms.select("block").distinct().select("block", F.lit(BEGINNINGS).cast("bigint").alias("term"), F.lit(None).alias("uses"))
    return terms.unionByName(beginnings), known.select("item_text", "item")


def _windows(texts: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> dict[int, np.ndarray]:
    """Rows of the sorted item words at which a whole window begins, by the number of its words."""
    found = {}
    for words in np.unique(np.minimum(lengths, WINDOW)).tolist():
        starts = np.flatnonzero((np.minimum(lengths, WINDOW) == words) & (offsets + words <= lengths))
        starts = starts[starts + words <= len(texts)]
        last = starts + words - 1
        found[words] = starts[(texts[last] == texts[starts]) & (offsets[last] - offsets[starts] == words - 1)]
    return found


def find_windows(lists: list[np.ndarray], windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``windows`` stand: window, place of its first word, and whether every word is at its own place.

    ``windows`` names in each row the lists of consecutive words; each list is sorted. Words may be ``slack`` places off.
    """
    sizes = np.array([len(x) for x in lists])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    places = np.concatenate(lists).astype(np.int64)
    span = int(places.max(initial=0)) + 2 * WINDOW + 4 * slack + 4
    # One sorted array of all lists: list number first, then the place.
    keys = places + np.repeat(np.arange(len(lists)) * span, sizes) + WINDOW + 2 * slack
    order = np.argsort(sizes[windows], axis=1, kind="stable")
    totals = sizes[np.take_along_axis(windows, order[:, :1], 1)[:, 0]]
    found = []
    begin = 0
    while begin < len(windows):
        end = begin + max(1, int(np.searchsorted(np.cumsum(totals[begin:]), AT_ONCE, "right")))
        rarest = windows[np.arange(begin, end), order[begin:end, 0]]
        window = np.repeat(np.arange(begin, end), totals[begin:end])
        inside = np.arange(len(window)) - np.repeat(np.cumsum(totals[begin:end]) - totals[begin:end], totals[begin:end])
        start = places[np.repeat(cuts[rarest], totals[begin:end]) + inside] - order[window, 0]
        exact = np.ones(len(window), bool)
        for rank in range(1, windows.shape[1]):
            offset = order[window, rank]
            wanted = windows[window, offset] * span + start + offset + WINDOW + 2 * slack
            at = np.searchsorted(keys, wanted - slack)
            near = keys[np.minimum(at, len(keys) - 1)]
            kept = (at < len(keys)) & (near <= wanted + slack)
            own = keys[np.minimum(np.searchsorted(keys, wanted[kept]), len(keys) - 1)] == wanted[kept]
            window, start, exact = window[kept], start[kept], exact[kept] & own
        found.append((window, start, exact))
        begin = end
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, int),) * 2 + (np.empty(0, bool),)


MATCHES = {
    "segment": "bigint", "text_number": "int", "item_text": "bigint", "exact": "boolean", "first": "int", "last": "int",
}


def _spans(rows: np.ndarray) -> np.ndarray:
    """``rows`` (text, item, exact, first, last) with overlapping stretches of equal text, item and kind joined."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    if not len(rows):
        return rows
    fresh = np.concatenate([[True], (rows[1:, :3] != rows[:-1, :3]).any(1) | (rows[1:, 3] > rows[:-1, 4] + 1)])
    starts = np.flatnonzero(fresh)
    joined = rows[starts]
    joined[:, 4] = np.maximum.reduceat(rows[:, 4], starts)
    return joined


def search(index: DataFrame, terms: DataFrame, slack: int = SLACK) -> DataFrame:
    """Stretches of indexed texts in which windows of the items stand, exactly or nearly.

    ``terms`` come from `item_terms`. Returns ``segment, text_number`` (which text of the segment), ``item_text, exact``
    and ``first, last`` (words of the text, counted from 0); overlapping windows of one item are one stretch.
    """
    group = ["segment", "block"]

    def match(batches):
        for table in grouped(batches, group):
            term = table["term"].to_numpy()
            beginnings = np.flatnonzero(term == BEGINNINGS)
            lists = [x.values.to_numpy() for x in table["places"]]
            begins = lists[beginnings[0]]
            uses = table["uses"].combine_chunks()
            uses = uses.chunk(0) if isinstance(uses, pa.ChunkedArray) else uses
            flat = uses.flatten()
            words = np.repeat(np.arange(len(term)), np.diff(uses.offsets.to_numpy()))
            texts, offsets, lengths = (flat.field(i).to_numpy() for i in range(3))
            order = np.lexsort((offsets, texts))
            texts, offsets, lengths, words = texts[order], offsets[order], lengths[order], words[order]
            rows = []
            for size, starts in _windows(texts, offsets, lengths).items():
                if not len(starts):
                    continue
                window, place, exact = find_windows(lists, words[starts[:, None] + np.arange(size)], slack)
                if not len(window):
                    continue
                owner = np.searchsorted(begins, np.maximum(place, 0), "right") - 1
                first = np.maximum(place - begins[owner], 0)
                rows.append(np.stack([owner, texts[starts[window]], exact, first, place - begins[owner] + size - 1], 1))
            if rows:
                spans = _spans(np.concatenate(rows))
                columns = [np.full(len(spans), table["segment"][0].as_py()), *spans.T]
                made = [pa.array(c).cast(t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(made, list(MATCHES))

    lists = index.select("segment", "term", "places").join(terms, "term").select(*group, "term", "places", "uses")
    return lists.repartition(*group).sortWithinPartitions(*group).mapInArrow(match, ddl(MATCHES))


def find_benchmark(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its words that repeat ten or more consecutive words of an item.

    Returns ``key, n_words, n_hit`` (words inside such a window), ``n_items`` and ``items_sha256`` (the items with such
    windows; the digest is of their ids, sorted as strings and joined by commas), ``contaminated``, and ``n_near_items``,
    the items of which only a near match was found. An item of fewer words is one window. Texts that are null
    or have no words hold nothing; items without words are never found.
    """
    index = build_index(docs, key, text)
    terms, known = item_terms(items)
    found = stored(search(index, terms), "phrase-matches")
    place = ["segment", "text_number"]
    words = found.where("exact").select(*place, F.explode(F.sequence("first", "last")).alias("word")).distinct()
    hits = words.groupBy(*place).agg(F.count("*").alias("n_hit"))
    named = found.select(*place, "item_text", "exact").distinct().join(known, "item_text")
    named = named.groupBy(*place, "item").agg(F.max("exact").alias("exact"))
    items_of = named.groupBy(*place).agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("ids"), F.count_if(~F.col("exact")).alias("n_near_items")
    )
    texts = index.where(F.col("term") == BEGINNINGS).select("segment", F.posexplode(F.arrays_zip("owners", "lengths")).alias("text_number", "t"))
    none = F.lit(0).cast("bigint")
    return texts.join(hits, place, "left").join(items_of, place, "left").select(
        F.col("t.owners").alias(key), F.col("t.lengths").cast("bigint").alias("n_words"), F.coalesce("n_hit", none).alias("n_hit"),
        F.coalesce(F.size("ids").cast("bigint"), none).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), F.coalesce("n_near_items", none).alias("n_near_items"),
    )


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark."""
    return find_benchmark(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
