"""Quality rules: plain text rules, then how well a public tokenizer's vocabulary fits a text.

A tokenizer needs few tokens for ordinary text of a language it knows. Text in capitals, symbol soup,
broken encodings and word lists need more, use byte fallback or repeat the same few tokens. So three
measures are taken per text: characters per token, the share of byte-fallback tokens and the entropy of
the tokens. What is usual depends on language and length, so every band is learned from all texts of
the same language and about the same length, and only values far outside it are rejected. A language with few
texts of a length can't set a band of its own and is judged by that of its script, for that length or else for all lengths.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuflow.llm.arrow import map_column
from annuflow.llm.corpus import stored
from annuflow.llm.stretches import Stretches
from annuflow.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0d]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8

FIELDS = {
    "script": "int",
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_tokens": "bigint",
    "chars_per_token": "double",
    "byte_share": "double",
    "token_entropy": "double",
}


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of eight that the text holds twice or more, its first place included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def script_of(text: str) -> int:
    """The block of 256 code points that most letters of a text are from, related blocks counting as one; 0 is Latin."""
    if text.isascii():
        return 0
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    blocks = np.bincount(codes[(codes > 64) & (codes >> 8 != 0x20)] >> 8, minlength=0xD8)  # 0x20: dashes and quotation marks
    for first, last in ((0x00, 0x02), (0x4E, 0x9F), (0xAC, 0xD7)):  # Latin, Han, Hangul
        blocks[first], blocks[first + 1 : last + 1] = blocks[first : last + 1].sum(), 0
    return int(blocks.argmax())


def _measure(model_file: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])

    def work_out(new: list[str]):
        return (np.array(ids, "<u2").tobytes() for ids in model.encode([s[1:] for s in new], num_threads=1))

    # The space before a word opens a piece and no piece goes on past a word, so stretches can be encoded alone.
    tokens = Stretches(re.compile(" +[^ ]*"), work_out)

    def convert(values: list[str | None]) -> list[tuple]:
        texts = [value or "" for value in values]
        rows = []
        for text, packed in zip(texts, tokens.ids([" " + t for t in texts])):
            words, ids = WORD.findall(text), np.frombuffer(packed, "<u2")
            counts = np.bincount(ids)
            shares = counts[counts > 0] / max(1, len(ids))
            rows.append((
                script_of(text),
                len(words),
                sum(map(len, words)),
                sum(map(text.count, SYMBOLS)),
                duplicate_lines(text),
                repeated_words(words),
                len(ids),
                len(text) / max(1, len(ids)),
                float(byte[ids].mean()) if len(ids) else 0.0,
                float(-(shares * np.log2(shares)).sum()),
            ))
        return rows

    return convert


def measure_texts(docs: DataFrame, model_file: str, keys: list[str], text: str = "text") -> DataFrame:
    """The plain counts and the tokenizer's measures of every whole text; a null or empty text has zeros."""
    return map_column(docs, keys, text, lambda: _measure(model_file), FIELDS)


@dataclass(frozen=True)
class Band:
    """How far outside the quartiles of its group a measure may lie, in distances between the quartiles.

    ``None`` leaves that side open. ``least`` is the smallest distance used, so that a group of nearly
    equal texts doesn't reject a slightly different one.
    """

    below: float | None
    above: float | None
    least: float


BANDS = {
    "chars_per_token": Band(6.0, 6.0, 0.1),
    "byte_share": Band(None, 6.0, 0.01),
    "token_entropy": Band(3.0, None, 0.15),
}


#: Different texts that a group must have to set a band of its own.
FEWEST = 50


def band_limits(measured: DataFrame, group: list[str], rules: dict[str, Band]) -> DataFrame:
    """``texts`` and the lowest and highest accepted value of every measure per group; copies of a text count once."""
    quartiles = measured.select(*{*group, *FIELDS}).distinct().groupBy(*group).agg(
        F.count("*").alias("texts"),
        *(F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias(m) for m in rules)
    )
    limits = []
    for m, rule in rules.items():
        low, high = F.col(m)[0], F.col(m)[1]
        unit = F.greatest(high - low, F.lit(rule.least))
        limits.append((low - unit * F.lit(rule.below)).alias(f"{m}_low"))
        limits.append((high + unit * F.lit(rule.above)).alias(f"{m}_high"))
    return quartiles.select(*group, "texts", *limits)


def widening_bands(measured: DataFrame, rules: dict[str, Band]) -> DataFrame:
    """The limits for every language, script and length class: of the first group around it that has texts enough."""
    cells = ["language", "script", "length_class"]
    found = measured.select(cells).distinct()
    names = [f"{m}_{side}" for m in rules for side in ("low", "high")]
    levels = []
    for group in (["language", "length_class"], ["script", "length_class"], ["script"]):
        limits = band_limits(measured.where(~F.col("base_failed")), group, rules)
        if len(group) == 2:
            limits = limits.where(F.col("texts") >= FEWEST)
        levels.append("band_by_" + "_".join(group))
        found = found.join(limits.select(*group, F.struct(*names).alias(levels[-1])), group, "left")
    return found.select(*cells, F.coalesce(*levels).alias("band")).select(*cells, "band.*")


def judge_texts(
    docs: DataFrame,
    model_file: str | None = None,
    rules: dict[str, Band] = BANDS,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Every document's measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows. Other documents are
    kept unless a measure lies outside the band of their language (null is a group of its own) and length
    class (token counts within a factor of about 1.4); with under ``FEWEST`` texts there, the band of their script
    for that length counts, and with too few there, too, that of their script for all lengths. Bands cover all
    documents that pass the base rules. Repeated rows are judged alike; an empty table gives an empty result.
    """
    model = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source = docs.select(F.col(key).alias("doc_id"), F.col(language).alias("language"), F.col(text).alias("text"))
    judged = (
        stored(measure_texts(source, model, ["doc_id", "language"]), "fertility")
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("language", F.coalesce(F.col("language").cast("string"), F.lit("")))
        .withColumn("length_class", F.floor(2 * F.log2(F.col("n_tokens") + 1)).cast("int"))
    )
    # Written first: the few bands are then joined by their measured size, not by moving a whole language to one task.
    limits = stored(widening_bands(judged, rules), "bands")
    inside = F.lit(True)
    for m in rules:
        inside &= F.coalesce(F.col(m) >= F.col(f"{m}_low"), F.lit(True))
        inside &= F.coalesce(F.col(m) <= F.col(f"{m}_high"), F.lit(True))
    return judged.join(limits, ["language", "script", "length_class"], "left").select(
        F.col("doc_id").alias(key), *FIELDS, "base_failed", (~F.col("base_failed") & inside).alias("kept")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts for all documents."""
    return judge_texts(read_table(spark, base_dir, "documents"))
