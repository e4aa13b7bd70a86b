"""Finding license notices by matching whole texts against template markup.

Templates use the markup in which license lists are published: text between ``<<beginOptional>>`` and
``<<endOptional>>`` may be missing, and ``<<var;name=...;match=N>>`` stands for up to N words of any
kind (names, years). Everything else is mandatory and must stand word for word. A template is compiled
into an automaton over words, which then runs from every place where its first words stand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from annuflow.llm.arrow import map_column
from annuflow.sources.tables import read_table

#: Short phrases that are always reported, each with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Labels and templates of notices. License texts are quoted from their public versions.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files <<beginOptional>>(the "Software")<<endOptional>>, to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
        substantial portions of the Software.""",
    "isc": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use
        this file except in compliance with the License.<<endOptional>>""",
    "gpl-3.0": """<<beginOptional>>GNU<<endOptional>> General Public License <<beginOptional>>as published by the Free
        Software Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>> version 3""",
    "gpl-2.0": """<<beginOptional>>GNU<<endOptional>> General Public License <<beginOptional>>as published by the Free
        Software Foundation<<endOptional>>; <<beginOptional>>either<<endOptional>> version 2""",
    "cc": """licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> Creative Commons
        <<var;name=terms;match=6>> License""",
    "cc-by": "licensed under <<beginOptional>>the<<endOptional>> CC BY <<var;name=version;match=1>> 0",
    "cc-by-sa": "licensed under <<beginOptional>>the<<endOptional>> CC BY-SA <<var;name=version;match=1>> 0",
    "cc-by-nc": "licensed under <<beginOptional>>the<<endOptional>> CC BY-NC <<var;name=version;match=1>> 0",
    "cc-by-nd": "licensed under <<beginOptional>>the<<endOptional>> CC BY-ND <<var;name=version;match=1>> 0",
    "all-rights-reserved": "Copyright <<var;name=holder;match=8>> All rights reserved",
}

#: Lower-cases A-Z and turns every ASCII character that is no digit or letter into a space; other bytes stay.
FOLD = bytes(b if b > 127 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
MARKUP = re.compile(r"<<(beginOptional|endOptional|var[^>]*)>>")


def words_of(text: str) -> list[bytes]:
    """The words of a text: runs of ASCII digits, ASCII letters (lower-cased) and all characters beyond ASCII."""
    return text.encode().translate(FOLD).split()


@dataclass(frozen=True)
class Automaton:
    """States 0 to n; ``steps[s]`` has the word that leads on to s + 1 (None: any word), ``jumps[s]`` states reached without one."""

    label: str
    steps: tuple[bytes | None, ...]
    jumps: tuple[tuple[int, ...], ...]
    mandatory: int

    def reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.jumps[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def first_words(self) -> set[bytes]:
        """The words a match can begin with."""
        return {self.steps[s] for s in self.reach({0}) if s < len(self.steps)}

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether a text that the template describes begins at word ``at``."""
        end, states = len(self.steps), self.reach({0})
        while states and end not in states and at < len(words):
            states = self.reach({s + 1 for s in states if self.steps[s] is None or self.steps[s] == words[at]})
            at += 1
        return end in states


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template. Optional text may be nested; a template must begin with mandatory or optional words."""
    steps: list[bytes | None] = []
    jumps: list[set[int]] = [set()]
    opened: list[int] = []
    mandatory = 0
    for i, part in enumerate(MARKUP.split(template)):
        if i % 2 == 0:
            found: list[bytes | None] = list(words_of(part))
            mandatory += 0 if opened else len(found)
        elif part == "beginOptional":
            opened.append(len(steps))
            continue
        elif part == "endOptional":
            jumps[opened.pop()].add(len(steps))
            continue
        else:
            found = [None] * int(re.search(r"match=(\d+)", part)[1])
            for s in range(len(steps), len(steps) + len(found)):
                jumps[s].add(len(steps) + len(found))
                jumps.append(set())
            steps += found
            continue
        steps += found
        jumps += [set() for _ in found]
    return Automaton(label, tuple(steps), tuple(tuple(sorted(j)) for j in jumps), mandatory)


@lru_cache(maxsize=4)
def _compiled(templates: tuple[tuple[str, str], ...]) -> dict[bytes, list[Automaton]]:
    """The automata by each word they can begin with."""
    by_word: dict[bytes, list[Automaton]] = {}
    for label, template in templates:
        automaton = compile_template(label, template)
        for word in automaton.first_words():
            by_word.setdefault(word, []).append(automaton)
    return by_word


def scan(text: str | None, templates: dict[str, str] = TEMPLATES) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one whole text (see `scan_licenses`)."""
    words = words_of(text or "")
    line = b" %s " % b" ".join(words)
    places, base, labels, matched = [], set(), set(), 0
    for phrase, label in PHRASES.items():
        wanted = b" %s " % phrase.encode()
        at, before, place = line.find(wanted), 0, 0
        while at >= 0:
            place += line.count(b" ", before, at)
            places.append(place)
            base.add(label)
            matched = max(matched, phrase.count(" ") + 1)
            at, before = line.find(wanted, at + 1), at
    for word, automata in _compiled(tuple(templates.items())).items():
        if b" %s " % word in line:
            at = -1
            for _ in range(words.count(word)):
                at = words.index(word, at + 1)
                for automaton in automata:
                    if automaton.label not in labels and automaton.accepts(words, at):
                        labels.add(automaton.label)
                        matched = max(matched, automaton.mandatory)
    first, last = (min(places), max(places)) if places else (None, None)
    score = matched / (matched + 2)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | labels)), score


FIELDS = {
    "n_words": "bigint",
    "n_base": "bigint",
    "first_word": "bigint",
    "last_word": "bigint",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
}


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The license notices of every whole text.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are the smallest and
    largest word position among them (null without any), ``base_labels`` their labels; ``labels`` adds
    those of the matched templates. ``score`` grows with the longest wording found word for word: n words
    give n / (n + 2), none 0. A null or empty text has no words. Repeated rows give repeated results.
    """
    return map_column(docs, [key], text, lambda: lambda values: [scan(v, templates) for v in values], FIELDS)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
