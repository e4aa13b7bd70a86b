"""Byte-level BPE ids of whole texts, remembering the ids of stretches seen before."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from annuflow.llm.stretches import Stretches

#: Where the vocabulary splits a text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Stretches after which the pattern above always splits: a Latin word that ASCII punctuation or white
#: space follows, else all up to a single space between two visible characters. So the ids of a text
#: are the ids of its stretches one after another.
STRETCH = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ʯ]+(?=[\t-\r -@\[-`{-~]|\Z)|(?:^\s*| )?\S*(?:(?:[^\S ]|\s(?=\s))\s*\S*|\s\Z)*"
)


#: Special tokens of the vocabulary, which the rank file leaves out, and their ids.
SPECIAL = {"<|endoftext|>": 50256}


def encoder(vocabulary: str, special: dict[str, int] = SPECIAL) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, each text's as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is a rank file: one base64 token and its id per line. A text is cut at the ``special`` tokens
    first; each becomes its own id, and what lies between two of them is encoded by itself.
    """
    plain = ordinary_encoder(vocabulary)
    if not special:
        return plain
    marks = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    codes = {token: np.array([number], "<u4").tobytes() for token, number in special.items()}

    def encode(texts: list[str]) -> list[bytes]:
        parts = [marks.split(text) for text in texts]
        ids = iter(plain([part for cut in parts for part in cut[::2]]))
        return [b"".join(codes[part] if i % 2 else next(ids) for i, part in enumerate(cut)) for cut in parts]

    return encode


@lru_cache(maxsize=2)
def ordinary_encoder(vocabulary: str) -> Callable[[list[str]], list[bytes]]:
    """As `encoder`, with special tokens as ordinary text."""
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)

    def work_out(new: list[str]) -> list[bytes]:
        """Encodes the new stretches as one text and cuts the ids where the stretches end."""
        joined = [i for i, s in enumerate(new) if s[:1] == " " and not s[1:2].isspace() and not s[-1].isspace()]
        found = [b""] * len(new)
        for i in set(range(len(new))).difference(joined):
            found[i] = np.array(coder.encode_ordinary(new[i]), "<u4").tobytes()
        ids = np.array(coder.encode_ordinary("".join([new[i] for i in joined])), "<u4")
        ends = np.cumsum([len(new[i].encode()) for i in joined])
        cuts = (4 * (np.searchsorted(np.cumsum(sizes[ids]), ends) + 1)).tolist()
        packed = ids.tobytes()
        for i, start, end in zip(joined, [0, *cuts], cuts):
            found[i] = packed[start:end]
        return found

    return Stretches(STRETCH, work_out).ids


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
