"""Ids of many texts from the ids of their stretches, each worked out once and remembered."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: Stretches that one Python worker remembers, about 200 MB. Later ones are worked out each time.
REMEMBERED = 1_000_000


class Stretches:
    """``split`` finds the stretches of a text; ``work_out`` gives the packed ids of a list of new ones."""

    def __init__(self, split: re.Pattern, work_out: Callable[[list[str]], Iterable[bytes]]):
        self.split, self.work_out = split, work_out
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Per text, the packed ids of its stretches one after another."""
        parts = [self.split.findall(text) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, self.work_out(new)))
        found = [b"".join(map(self.known.__getitem__, part)) for part in parts]
        for stretch in new if len(self.known) > REMEMBERED else [s for s in new if len(s) > 64]:
            del self.known[stretch]
        return found
