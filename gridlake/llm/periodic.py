"""Stretches of a text that repeat a few words over and over.

Suffixes of the word sequence are sorted, which gives for neighbours the number
of words that they have in common. In decreasing order of that number, classes
of suffixes are united, each with the ordered positions where its words stand.
Two positions that become neighbours in a class, no further apart than what
they have in common, begin a run: the words between them repeat. A run begins
where the word before it breaks the period, so each is found once.
"""

from __future__ import annotations

from bisect import bisect, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridlake.llm.words import lists

RESULT = "struct<n_words long, runs array<struct<start long, length long, period long>>, collapsed string>"
#: Words that are sorted together (more if one text has more).
HELD_WORDS = 400_000


def common_prefixes(codes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Links (words in common, position, position) that join all suffixes with ``least`` or more first words in common, longest first.

    ``codes`` are the words as numbers from 0, without gaps. Suffixes are sorted
    by their first 1, 2, 4, ... words; where a class of equal beginnings falls
    apart, its neighbouring parts are linked.
    """
    n = len(codes)
    counts = np.bincount(codes)
    rank = np.append((np.cumsum(counts) - counts)[codes], -1)
    levels, length = [rank], 1
    unsorted = np.flatnonzero(counts[codes] > 1)
    links = [np.zeros((3, 0), np.int64)]
    while len(unsorted):
        key = rank[unsorted] * (n + 2) + rank[np.minimum(unsorted + length, n)] + 1
        order = np.argsort(key)
        key, unsorted = key[order], unsorted[order]
        old, place = rank[unsorted], np.arange(len(order))
        opens = np.concatenate([[True], key[1:] != key[:-1]])
        opens_old = np.concatenate([[True], old[1:] != old[:-1]])
        rank = rank.copy()
        rank[unsorted] = old + np.maximum.accumulate(np.where(opens, place, 0)) - np.maximum.accumulate(np.where(opens_old, place, 0))
        if 2 * length > least:
            splits = np.flatnonzero(opens & ~opens_old)
            a, b = unsorted[splits - 1], unsorted[splits]
            common = np.full(len(splits), length)
            for k in range(len(levels) - 2, -1, -1):
                common += (levels[k][a + common] == levels[k][b + common]) << k
            links.append(np.stack([common, a, b])[:, common >= least])
        levels.append(rank)
        length *= 2
        alone = opens & np.append(opens[1:], True)
        unsorted = unsorted[~alone]
    found = np.concatenate(links, axis=1)
    return found[:, np.argsort(-found[0], kind="stable")].T.tolist()


def find_runs(codes: np.ndarray, times: int, least: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of ``least`` or more words that hold their period ``times`` times or more, in order."""
    parent: dict[int, int] = {}
    positions: dict[int, list[int]] = {}
    runs = []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    def neighbours(i: int, j: int, common: int) -> None:
        period = j - i
        if (times - 1) * period <= common and period + common >= least and (i == 0 or codes[i - 1] != codes[j - 1]):
            runs.append((i, period + common, period))

    # A run of period p has at least least - p and (times - 1) * p words in common with itself, p words on.
    for common, a, b in common_prefixes(codes, least - least // times):
        a, b = root(a), root(b)
        few, many = positions.pop(a, None) or [a], positions.pop(b, None) or [b]
        if len(few) > len(many):
            few, many, a, b = many, few, b, a
        for k, own in enumerate(few):
            at = bisect(many, own)
            if at < len(many) and (k + 1 == len(few) or few[k + 1] > many[at]):
                neighbours(own, many[at], common)
            if at and (k == 0 or few[k - 1] < many[at - 1]):
                neighbours(many[at - 1], own, common)
        if len(few) == 1:
            insort(many, few[0])
        else:
            many = sorted(many + few)
        parent[a], positions[b] = b, many
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_runs(text: Column, times: int = 4, least: int = 6) -> Column:
    """The periodic runs of each whole text and the text without their repeats, as a struct (n_words, runs, collapsed).

    Words end at ASCII white space and compare exactly. A run is a stretch of
    ``least`` words or more that repeats its first ``period`` words, the fewest
    possible, at least ``times`` times in all (the last time may be cut), and
    that can't be made longer. Runs are in order of start and period, and may
    overlap. ``collapsed`` has the words of the text, joined by single spaces,
    but for those that some run holds after its first period. Null and empty
    texts have no words.
    """

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        counts, collapsed, runs, sizes = [], [], [], []
        held: list[list[bytes]] = []
        codes: list[np.ndarray] = []
        known = words_held = 0

        def finish() -> None:
            nonlocal known, words_held
            firsts = np.cumsum([0] + [len(words) for words in held])
            own: dict[int, list[tuple[int, int, int]]] = {}
            for start, length, period in find_runs(np.concatenate(codes), times, least) if words_held else []:
                at = int(np.searchsorted(firsts, start, "right")) - 1
                own.setdefault(at, []).append((start - int(firsts[at]), length, period))
            for at, words in enumerate(held):
                found = own.get(at, [])
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept).tolist()]
                runs.extend(found)
                sizes.append(len(found))
                collapsed.append(b" ".join(words))
            held.clear()
            codes.clear()
            known = words_held = 0

        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            # Every text has numbers of its own, so that nothing repeats across texts.
            number = dict(zip(dict.fromkeys(words), count(known)))
            known += len(number)
            words_held += len(words)
            counts.append(len(words))
            held.append(words)
            codes.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
            if words_held > HELD_WORDS:
                finish()
        finish()
        columns = [pa.array([r[k] for r in runs], pa.int64()) for k in range(3)]
        found = lists(pa.StructArray.from_arrays(columns, ["start", "length", "period"]), np.concatenate([[0], np.cumsum(sizes)]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), found, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return scan(text)


def run_report(documents: DataFrame) -> DataFrame:
    """For each of ``documents`` (doc_id, text), its number of runs, the longest of them, and checksums of all runs and of the collapsed text."""
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found"))
    runs = F.col("found.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    rows = found.select("doc_id", "found", longest.alias("longest"))
    return rows.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"),
    )
