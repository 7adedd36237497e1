"""Passwords, keys and tokens in texts, found through an inverted index of trigrams.

Each rule is a regular expression. From it follows which runs of three bytes a
text must hold for a match to be possible, as a Boolean query: `gh[pu]_` needs
("ghp" and "hp_") or ("ghu" and "hu_"). Every batch of texts gets an index of
the trigrams that some rule asks for. A rule's postings are intersected and
united as its query says, and only the texts that remain are searched with the
expression itself. A rule without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from gridlake.llm.words import LOWER, lists, text_bytes

# The parse tree of the standard library's own expressions.
from re import _constants as parts, _parser as parser

RESULT = "array<struct<kind string, start long, end long>>"
#: Most literal texts into which a part of an expression is written out, and bytes that are indexed at once.
ALTERNATIVES = 64
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more; ``fold`` lets letters stand in either case."""

    kind: str
    pattern: str
    fold: bool = False
    group: int = 0
    least: int = 0

    @cached_property
    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.fold else 0))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.expression.finditer(text) if len(m[self.group]) >= self.least]


#: Assignments, access keys and long hexadecimal numbers.
BASE = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", fold=True, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Public formats of services' tokens, private keys, signed web tokens and logins in addresses.
SERVICES = [
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]{1,20} ){0,3}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s/:@]{1,200}:[^\s/@]{1,200}@"),
]


@dataclass(frozen=True)
class Query:
    """Texts that hold the trigram, or that all (any) of the parts find."""

    trigram: int | None = None
    all_of: tuple[Query, ...] = ()
    any_of: tuple[Query, ...] = ()

    def trigrams(self) -> set[int]:
        own = set() if self.trigram is None else {self.trigram}
        return own.union(*(part.trigrams() for part in self.all_of + self.any_of))


def _all(queries: Iterable[Query | None]) -> Query | None:
    """Every query at once; None stands for a query that all texts meet."""
    held = tuple(dict.fromkeys(q for q in queries if q is not None))
    return held[0] if len(held) == 1 else Query(all_of=held) if held else None


def _any(queries: Iterable[Query | None]) -> Query | None:
    held = tuple(dict.fromkeys(queries))
    return None if None in held else held[0] if len(held) == 1 else Query(any_of=held)


def _holds(text: str) -> Query | None:
    """The trigrams of a literal text; letters count as lower-case ones."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)].tolist()
    return _all(Query(a << 16 | b << 8 | c) for a, b, c in zip(data, data[1:], data[2:]))


def _joined(left: set[str], right: set[str] | None) -> set[str] | None:
    return None if right is None or len(left) * len(right) > ALTERNATIVES else {a + b for a in left for b in right}


def _literals(kind, value) -> set[str] | None:
    """All texts that a part of an expression matches, or None if they are many."""
    if kind is parts.LITERAL:
        return {chr(value)}
    if kind is parts.AT:
        return {""}
    if kind is parts.IN and all(k is parts.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is parts.BRANCH:
        own = [_sequence_literals(branch) for branch in value[1]]
        return None if None in own else set().union(*own)
    if kind is parts.SUBPATTERN:
        return _sequence_literals(value[3])
    if kind is parts.MAX_REPEAT and value[1] == 1:
        own = _sequence_literals(value[2])
        return own if own is None or value[0] else own | {""}
    return None


def _sequence_literals(sequence) -> set[str] | None:
    held: set[str] | None = {""}
    for kind, value in sequence:
        held = _joined(held, _literals(kind, value))
        if held is None:
            return None
    return held


def _mandatory(sequence) -> Query | None:
    """What every match of a sequence of parts holds: the trigrams of its literal stretches, and those of the parts between them."""
    found, held = [], {""}
    for kind, value in sequence:
        own = _literals(kind, value)
        longer = _joined(held, own)
        if longer is not None:
            held = longer
            continue
        found.append(_any(map(_holds, held)))
        held = {""} if own is None or len(own) > ALTERNATIVES else own
        if kind is parts.SUBPATTERN:
            found.append(_mandatory(value[3]))
        elif kind is parts.BRANCH:
            found.append(_any(_mandatory(branch) for branch in value[1]))
        elif kind is parts.MAX_REPEAT and value[0]:
            found.append(_mandatory(value[2]))
    return _all([*found, _any(map(_holds, held))])


def trigram_query(rule: Rule) -> Query | None:
    """The query that all texts with a match of the rule meet; None if that may be any text."""
    return _mandatory(parser.parse(rule.pattern, rule.expression.flags & ~re.IGNORECASE))


class TrigramIndex:
    """For each of the ``wanted`` trigrams, the sorted numbers of the texts that hold it."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray) -> None:
        data, starts = text_bytes(texts)
        self.size = len(starts) - 1
        found = [np.zeros(0, np.int64)]
        for begin in range(0, max(0, len(data) - 2), BLOCK_BYTES):
            low = LOWER[data[begin : begin + BLOCK_BYTES + 2]].astype(np.int32)
            codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
            at = np.flatnonzero(wanted[codes])
            text = np.searchsorted(starts, at + begin, "right") - 1
            whole = at + begin + 3 <= starts[text + 1]
            found.append(np.unique(codes[at[whole]].astype(np.int64) << 32 | text[whole]))
        pairs = np.unique(np.concatenate(found))
        codes, first = np.unique(pairs >> 32, return_index=True)
        self.postings = dict(zip(codes.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:])))

    def find(self, query: Query | None) -> np.ndarray:
        """Numbers of the texts that meet a query."""
        if query is None:
            return np.arange(self.size)
        if query.trigram is not None:
            return self.postings.get(query.trigram, np.zeros(0, np.int64))
        if query.any_of:
            return np.unique(np.concatenate([self.find(part) for part in query.any_of]))
        found = self.find(query.all_of[0])
        for part in query.all_of[1:]:
            if not len(found):
                break
            found = np.intersect1d(found, self.find(part), assume_unique=True)
        return found


def secrets(text: Column, rules: list[Rule] | None = None) -> Column:
    """The spans of all secrets in each whole text, as (kind, start, end) in characters, end exclusive.

    They come in order of their start, then of their rule. Spans of one rule
    don't overlap; those of several may. Null and empty texts have none.
    """
    used = BASE + SERVICES if rules is None else rules
    queries = [trigram_query(rule) for rule in used]
    needed = sorted(set().union(*(q.trigrams() for q in queries if q)))

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        wanted = np.zeros(1 << 24, bool)
        wanted[needed] = True
        index = TrigramIndex(texts, wanted)
        spans: dict[int, list[tuple[int, int, int]]] = {}
        for number, (rule, query) in enumerate(zip(used, queries)):
            for at in index.find(query).tolist():
                for start, end in rule.spans(texts[at].as_py() or ""):
                    spans.setdefault(at, []).append((start, number, end))
        sizes = np.zeros(len(texts), np.int64)
        rows = []
        for at in sorted(spans):
            sizes[at] = len(spans[at])
            rows += sorted(spans[at])
        kinds = pa.array([used[number].kind for _, number, _ in rows], pa.string())
        found = pa.StructArray.from_arrays([kinds, pa.array([r[0] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64())], ["kind", "start", "end"])
        return lists(found, np.concatenate([[0], np.cumsum(sizes)]))

    return scan(text)
