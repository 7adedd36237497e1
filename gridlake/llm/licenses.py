"""Licence notices found by templates that are compiled into token automata.

A template is the wording of a notice in a small markup: ``[words]`` may be
missing, ``{a-b}`` stands for a to b words of any kind (a name, a year), and
every other word is mandatory. Each template becomes a chain of states in one
automaton over words; a passage matches when all of its mandatory words stand
in their places. Case and punctuation don't matter.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from gridlake.llm.words import hash_words, lists, words_of

#: Short phrases that name a licence or a claim.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
#: Wording of common notices.
NOTICES = [
    ("apache-2.0", "[licensed] under the apache [software] license [version] 2 0"),
    ("apache-2.0", "www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "cc by nc [sa] [nd] [{1-1} 0]"),
    ("cc-by-sa", "cc by sa [{1-1} 0]"),
    ("cc0", "cc0 1 0 [universal]"),
    ("copyright", "copyright [c] {1-8} all rights reserved"),
    ("gpl-2.0", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3.0", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files {0-3} to deal in the software without restriction"),
    ("mit", "under the [terms of the] mit license"),
    ("mpl-2.0", "mozilla public license [version] [v] 2 0"),
]

RESULT = "struct<n_words: bigint, matches: array<struct<label: string, start: bigint, words: bigint>>>"
_ANY, _OTHER = -1, -2


class Automaton:
    """All templates as one automaton over word codes.

    ``steps[state]`` maps a word code (or _ANY) to the states that may follow,
    missing parts already skipped; ``accepts[state]`` lists the labels of
    templates that end there.
    """

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.codes: dict[str, int] = {}
        edges: list[list[tuple[int, int]]] = [[]]
        skips: list[list[int]] = [[]]
        ends: dict[int, str] = {}

        def state() -> int:
            edges.append([])
            skips.append([])
            return len(edges) - 1

        for label, markup in templates:
            at = state()
            skips[0].append(at)
            opened = []
            for part in re.findall(r"[\[\]]|\{\d+-\d+\}|[^\s\[\]{}]+", markup.lower()):
                if part == "[":
                    opened.append(at)
                elif part == "]":
                    skips[opened.pop()].append(at)
                elif part[0] == "{":
                    least, most = map(int, part[1:-1].split("-"))
                    free = [at]
                    for _ in range(most):
                        free.append(state())
                        edges[free[-2]].append((_ANY, free[-1]))
                    for early in free[least:-1]:
                        skips[early].append(free[-1])
                    at = free[-1]
                else:
                    following = state()
                    edges[at].append((self.codes.setdefault(part, len(self.codes)), following))
                    at = following
            ends[at] = label

        def reach(start: int) -> set[int]:
            seen, todo = {start}, [start]
            while todo:
                for x in skips[todo.pop()]:
                    if x not in seen:
                        seen.add(x)
                        todo.append(x)
            return seen

        closed = [reach(s) for s in range(len(edges))]
        self.accepts = [{ends[x] for x in c if x in ends} for c in closed]
        self.steps: list[dict[int, set[int]]] = [{} for _ in edges]
        for s, reached in enumerate(closed):
            for x in reached:
                for code, following in edges[x]:
                    self.steps[s].setdefault(code, set()).add(following)
        self.firsts = sorted(self.steps[0])

    def longest(self, codes: list[int], start: int) -> dict[str, int]:
        """By label, the number of words of the longest match that begins at ``start``."""
        found: dict[str, int] = {}
        states = {0}
        for at in range(start, len(codes)):
            code = codes[at]
            states = {y for s in states for key in (code, _ANY) for y in self.steps[s].get(key, ())}
            if not states:
                break
            for s in states:
                for label in self.accepts[s]:
                    found[label] = at + 1 - start
        return found


def license_matches(text: Column, templates: list[tuple[str, str]] | None = None) -> Column:
    """All matches of (label, markup) templates in each whole text, as a struct (n_words, matches).

    A match has its label, its first word (from 0) and its length in words; for
    a label and a start the longest counts. Overlapping matches all count. Null
    and empty texts have no words and no matches. Templates begin with a word.
    """
    automaton = Automaton(PHRASES + NOTICES if templates is None else templates)
    vocabulary = list(automaton.codes)

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        words = words_of(texts)
        known = hash_words(vocabulary)
        order = np.argsort(known)
        place = np.minimum(np.searchsorted(known[order], words.hashes), len(known) - 1)
        codes = np.where(known[order][place] == words.hashes, order[place], _OTHER)
        labels, starts, lengths, sizes = [], [], [], np.zeros(len(words), np.int64)
        begins = np.flatnonzero(np.isin(codes, automaton.firsts))
        of = np.searchsorted(words.first, begins, "right") - 1
        for text_at in np.unique(of):
            a, b = int(words.first[text_at]), int(words.first[text_at + 1])
            own = codes[a:b].tolist()
            for start in (begins[of == text_at] - a).tolist():
                for label, length in sorted(automaton.longest(own, start).items()):
                    labels.append(label)
                    starts.append(start)
                    lengths.append(length)
                    sizes[text_at] += 1
        found = pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], ["label", "start", "words"])
        return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), lists(found, np.concatenate([[0], np.cumsum(sizes)]))], ["n_words", "matches"])

    return scan(text)
