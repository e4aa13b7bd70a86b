"""SentencePiece encoding by a streaming Viterbi search, and decoding.

A text is a path of pieces. At every character boundary the search keeps one backpointer: the only
piece that can end there. Which piece that is follows from the vocabulary's merge order: a path is what
merging would give exactly when each two neighbouring pieces, merged on their own, stay apart. So the ids
equal those of the library for the same model, while only the last few characters are held.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from annuflow.llm.arrow import map_column
from annuflow.llm.stretches import Stretches
from annuflow.sources.tables import read_table

SPACE = "▁"
NEVER = float("inf")

LATIN = "[A-Za-zÀ-ÖØ-öø-ʯ]"

#: Neighbouring pieces whose merging a Python worker remembers.
PAIRS = 2_000_000


class Neighbours(dict):
    """Remembers for pairs of pieces whether they stay apart."""

    def __init__(self, work_out):
        self.work_out = work_out

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= PAIRS:
            self.clear()
        self[pair] = found = self.work_out(*pair)
        return found


class Vocabulary:
    """The pieces of a model: ids, merge order, bytes for unknown characters, and where no piece can span."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.order = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids))
        self.suffixes = {p[i:] for p in self.ids for i in range(len(p))}
        self.text = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.text |= {i: bytes([b]) for b, i in self.bytes.items()}
        #: Pairs of characters that stand side by side in some piece; all paths meet between any others.
        self.joints = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        #: Per piece that merging can reach, its merges in order with the symbol at its left and right edge after each.
        self.left: dict[str, list[tuple[float, str]]] = {}
        self.right: dict[str, list[tuple[float, str]]] = {}
        for piece in self.ids:
            steps = self._merges(piece)
            if steps is not None:
                self.left[piece] = [(when, left) for when, left, _ in steps]
                self.right[piece] = [(when, right) for when, _, right in steps]
        self.apart = Neighbours(self._stay_apart)
        #: Where a text can be cut beforehand: before spaces and after words, if no piece spans such a place.
        latin = re.compile(LATIN).match
        words = all(b != SPACE and (latin(b) or not latin(a)) for a, b in self.joints - {SPACE * 2})
        self.stretch = re.compile(f"{SPACE}*(?:(?!{SPACE}|{LATIN}).)*{LATIN}*" if words else ".+", re.DOTALL)

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            when, at = min((self.order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if when == NEVER:
                return None
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            steps.append((when, symbols[0], symbols[-1]))
        return steps

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the text ``a + b`` gives the two pieces ``a`` and ``b``."""
        before, after = self.right.get(a, []), self.left.get(b, [])
        x, y = a[-1], b[0]
        i = j = 0
        while True:
            first = before[i][0] if i < len(before) else NEVER
            second = after[j][0] if j < len(after) else NEVER
            across = self.order.get(x + y, NEVER)
            if across < first and across <= second:
                return False
            if first == second == NEVER:
                return True
            if first <= second:
                x, i = before[i][1], i + 1
            else:
                y, j = after[j][1], j + 1


class StreamingEncoder:
    """Takes a text in parts and gives ids as soon as no later character can change them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.text = ""  # characters not yet committed
        self.ends: list[str | None] = [None]  # the piece that ends at each boundary of self.text

    def feed(self, part: str) -> Iterator[int]:
        """Extend the text by ``part`` (spaces already written as the space symbol) and give the ids that are settled."""
        known, ends = self.vocabulary, self.ends
        joints, suffixes, reachable, apart = known.joints, known.suffixes, known.right, known.apart
        for char in part:
            if self.text and self.text[-1] + char not in joints:
                yield from self._commit(len(self.text))
                ends = self.ends
            elif len(self.text) >= 4 * known.longest:
                yield from self._commit(self._meeting_point())
                ends = self.ends
            text = self.text = self.text + char
            last = char  # an unknown character never merges
            for start in range(len(text) - 1, -1, -1):
                piece = text[start:]
                if piece not in suffixes:
                    break
                if piece in reachable and (not start or apart[ends[start], piece]):
                    last = piece
                    break
            ends.append(last)

    def finish(self) -> Iterator[int]:
        yield from self._commit(len(self.text))

    def _meeting_point(self) -> int:
        """The last boundary that the paths to all boundaries a coming piece can start from have in common."""
        size = len(self.text)
        live = set(range(size - self.vocabulary.longest + 1, size + 1))
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(last - len(self.ends[last]))
        return live.pop()

    def _commit(self, end: int) -> Iterator[int]:
        pieces, at = [], end
        while at:
            pieces.append(self.ends[at])
            at -= len(self.ends[at])
        # The piece before the cut still decides what may follow it, so it stays unless nothing can span the cut.
        if end < len(self.text) and pieces:
            end -= len(pieces.pop(0))
        self.text, self.ends = self.text[end:], [None, *self.ends[end + 1 :]]
        for piece in reversed(pieces):
            found = self.vocabulary.ids.get(piece)
            if found is not None:
                yield found
            else:
                yield from (self.vocabulary.bytes.get(b, self.vocabulary.unknown) for b in piece.encode())


@lru_cache(maxsize=2)
def vocabulary_of(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> Stretches:
    vocabulary = vocabulary_of(model_file)

    def work_out(new: list[str]):
        for stretch in new:
            search = StreamingEncoder(vocabulary)
            yield array("i", [*search.feed(stretch), *search.finish()]).tobytes()

    return Stretches(vocabulary.stretch, work_out)


def encode(texts: list[str], model_file: str) -> list[np.ndarray]:
    """The ids of whole texts. Each stretch that no piece can leave is searched once and remembered."""
    packed = _encoder(model_file).ids([SPACE + text.replace(" ", SPACE) if text else "" for text in texts])
    return [np.frombuffer(ids, np.int32) for ids in packed]


def decode(ids: Iterable[int], model_file: str) -> str:
    """The text of ``ids``, without the space that encoding puts in front."""
    text = vocabulary_of(model_file).text
    return b"".join([text.get(i, b"") for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``key``, the ids of its whole text, their count and checksum, and whether decoding gives the text back.

    A null or empty text has no ids. ``ids_crc32`` is over little-endian 32-bit ids. Repeated rows
    give repeated results; other columns are not read.
    """
    model = model_file or default_model()

    def convert(values):
        texts = [value or "" for value in values]
        return [
            (ids, len(ids), zlib.crc32(ids), decode(ids.tolist(), model) == text)
            for text, ids in zip(texts, encode(texts, model))
        ]

    fields = {"ids": "array<int>", "n_ids": "bigint", "ids_crc32": "bigint", "round_trip": "boolean"}
    return map_column(docs, [key], text, lambda: convert, fields)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode_documents(read_table(spark, base_dir, "documents"))
