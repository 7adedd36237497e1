"""Benchmark passages in training documents, found through FM-indexes.

Every batch of documents is a shard with an index of its own: the word sequence
is sorted by suffixes, its Burrows-Wheeler transform goes into a wavelet matrix,
and all test phrases are searched backwards at once, word by word, by ranks.
Sampled suffix positions tell where the occurrences stand, and the occurrences
of a document are merged into spans to remove.

A phrase can only stand in a run of words that all occur in some phrase, so
only such runs are indexed. Results are the same as for an index of all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlake.llm.words import lists, running_hash, words_of
from gridlake.session import work_dir

WINDOW = 13
#: Most phrase words that are searched for in one pass over the documents; more phrases take more passes.
PASS_WORDS = 2_000_000
#: Windows in one piece of a long item.
PIECE_WINDOWS = 10_000
#: Most words in one index, and how far apart positions are sampled.
SHARD_WORDS = 1 << 20
SAMPLE = 8

RESULT = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


class FmIndex:
    """Search of a sequence of codes; code 0 separates runs and is in no phrase."""

    def __init__(self, codes: np.ndarray) -> None:
        codes = np.concatenate([codes, [0]]).astype(np.int64)
        n = len(codes)
        order = suffix_order(codes)
        before = codes[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.levels: list[tuple[np.ndarray, int]] = []
        left = before
        for bit in range(int(codes.max()).bit_length() - 1, -1, -1):
            ones = (left >> bit) & 1
            rank = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((rank, n - int(rank[-1])))
            left = np.concatenate([left[ones == 0], left[ones == 1]])
        # The walk to a sampled position never crosses a separator.
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.before, self.position = before, np.where(sampled, order, -1)

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code stands before a place of the transform."""
        low = np.zeros_like(at)
        for level, (ones, zeros) in enumerate(self.levels):
            bit = (code >> (len(self.levels) - 1 - level)) & 1 == 1
            at = np.where(bit, zeros + ones[at], at - ones[at])
            low = np.where(bit, zeros + ones[low], low - ones[low])
        return at - low

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For the phrases of ``length`` codes that begin at ``starts`` in ``text``: the phrase's number and the place of every occurrence."""
        alive = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.before), np.int64)
        for column in range(length - 1, -1, -1):
            code = text[starts[alive] + column].astype(np.int64)
            known = code < len(self.first) - 1
            alive, code, low, high = alive[known], code[known], low[known], high[known]
            low, high = self.first[code] + self.rank(code, low), self.first[code] + self.rank(code, high)
            some = high > low
            alive, low, high = alive[some], low[some], high[some]
        sizes = high - low
        rows = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        return np.repeat(alive, sizes), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        found = self.position[rows].copy()
        walking, steps = np.flatnonzero(found < 0), 0
        rows = rows[walking]
        while len(walking):
            steps += 1
            code = self.before[rows]
            rows = self.first[code] + self.rank(code, rows)
            there = self.position[rows]
            found[walking[there >= 0]] = there[there >= 0] + steps
            walking, rows = walking[there < 0], rows[there < 0]
        return found


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by doubling. Separators (0) differ by place, which ends comparisons there."""
    n = len(codes)
    breaks = np.flatnonzero(codes == 0)
    rank = codes + len(breaks)
    rank[breaks] = np.arange(len(breaks))
    order = np.argsort(rank, kind="stable")
    ranked, step = rank[order], 1
    heads = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    while True:
        alone = heads & np.concatenate([heads[1:], [True]])
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            return order
        own = order[open_]
        key = rank[own] * (n + 1) + rank[np.minimum(own + step, n - 1)]
        sorting = np.argsort(key, kind="stable")
        order[open_] = own[sorting]
        key = key[sorting]
        heads[open_[1:]] |= key[1:] != key[:-1]
        rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
        step *= 2


@dataclass
class Phrases:
    """Distinct windows of test items, by length, as places in the items' word codes, and the items that have each.

    Owners are item numbers in a row, and where those of each window begin (one more entry at the end).
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    windows: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]
    names: pa.Array

    @staticmethod
    def of(names: pa.Array, texts: pa.Array, window: int) -> Phrases:
        words = words_of(texts)
        vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        lengths = np.minimum(words.counts, window)
        windows, owners = {}, {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            runs = words.counts[own] - length + 1
            item = np.repeat(own, runs)
            start = np.arange(runs.sum()) + np.repeat(words.first[own] - (np.cumsum(runs) - runs), runs)
            _, one, which = np.unique(running_hash(words.hashes, start, start + length), return_index=True, return_inverse=True)
            order = np.argsort(which, kind="stable")
            windows[length] = start[one].astype(np.int32)
            owners[length] = item[order].astype(np.int32), np.searchsorted(which[order], np.arange(len(one) + 1))
        return Phrases(vocabulary, (codes + 1).astype(np.int32), windows, owners, names)

    def items(self, length: int, window: int) -> list[str]:
        """The names of the items that have a window; items without a name are left out."""
        item, first = self.owners[length]
        return self.names.take(pa.array(item[first[window] : first[window + 1]])).drop_null().to_pylist()


def occurrences(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(length, window numbers, first words) of all phrases in texts whose word hashes stand in a row."""
    if not phrases.windows or not len(hashes):
        return []
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    codes = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
    # Runs of known words, within texts.
    heads = np.ones(len(codes), bool)
    heads[1:] = codes[:-1] == 0
    heads[first[:-1][first[:-1] < len(codes)]] = True
    run = np.cumsum(heads & (codes > 0)) * (codes > 0)
    kept = np.flatnonzero((np.bincount(run) >= min(phrases.windows))[run] & (codes > 0))
    found = []
    overlap = max(phrases.windows) - 1
    for begin in range(0, len(kept), SHARD_WORDS):
        at = kept[begin : begin + SHARD_WORDS + overlap]
        gaps = np.flatnonzero(np.diff(run[at])) + 1
        places = np.insert(at, gaps, -1)
        index = FmIndex(np.insert(codes[at], gaps, 0))
        for length, starts in phrases.windows.items():
            which, where = index.search(phrases.codes, starts, length)
            found.append((length, which, places[where]))
    return found


def _pieces(items: DataFrame, window: int) -> DataFrame:
    """(item, text, n_words): ``items`` (item, text) cut so that every window stands whole in exactly one piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column(1))
            runs = np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
            of, first, last = [], [], []
            for row, n in enumerate(runs.tolist()):
                for begin in range(0, n, PIECE_WINDOWS):
                    of.append(row)
                    first.append(int(words.first[row]) + begin)
                    last.append(min(first[-1] + PIECE_WINDOWS + window - 1, int(words.first[row + 1])) - 1)
            texts = [words.data[words.starts[a] : words.ends[b]].tobytes().decode() for a, b in zip(first, last)]
            sizes = np.array(last, np.int64) - np.array(first, np.int64) + 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), pa.array(texts, pa.string()), pa.array(sizes)], ["item", "text", "n_words"])

    return items.mapInArrow(cut, "item string, text string, n_words long")


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW, into: str = "contamination") -> DataFrame:
    """Add a struct column (n_words, spans, items) to ``documents`` (text and any other columns).

    An occurrence is any run of ``window`` words of an item; an item of fewer
    words, but not none, counts as a whole. ``spans`` are the merged occurrences
    in words, from 0, end exclusive; ``items`` are the sorted distinct item_id of
    ``items`` (item_id, text), as text. Null texts have no words. An item without
    item_id marks words but isn't listed. ``into`` must be a name that the
    documents don't have.

    Each pass holds about PASS_WORDS words of items. Where they need several
    passes, what one has found is written to the shared folder before the next.
    """
    session = documents.sparkSession
    pieces = _pieces(items.select(F.col("item_id").cast("string").alias("item"), "text").where("length(text) > 0").distinct(), window)
    passes = max(1, -(-(pieces.agg(F.sum("n_words")).first()[0] or 0) // PASS_WORDS))
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    documents = documents.withColumn(into, nothing)
    folder = work_dir(session, "contamination") if passes > 1 else None
    for k in range(passes):
        part = pieces.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).select("item", "text").toArrow().combine_chunks()
        phrases = Phrases.of(_column(part, "item"), _column(part, "text"), window)
        documents = documents.withColumn(into, _search(phrases)(F.col("text"), F.col(into)))
        if k < passes - 1:
            documents.write.parquet(f"{folder}/{k}")
            documents = session.read.parquet(f"{folder}/{k}")
    return documents


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.string()), *(chunk.cast(pa.string()) for chunk in table[name].chunks)])


def _search(phrases: Phrases):
    @F.arrow_udf(RESULT)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        words = words_of(texts)
        n = len(words.hashes)
        change = np.zeros(n + 1, np.int64)
        names: list[set[str]] = [set(x) for x in earlier.field("items").to_pylist()]
        for at, spans in enumerate(earlier.field("spans").to_pylist()):
            for span in spans:
                change[words.first[at] + span["start"]] += 1
                change[words.first[at] + span["end"]] -= 1
        for length, which, where in occurrences(words.hashes, words.first, phrases):
            np.add.at(change, where, 1)
            np.add.at(change, where + length, -1)
            of = np.searchsorted(words.first, where, "right") - 1
            for text_at, window_at in np.unique(np.stack([of, which]), axis=1).T.tolist():
                names[text_at].update(phrases.items(length, window_at))
        hit = np.cumsum(change[:n]) > 0
        text_of = words.text_of
        opens, closes = hit.copy(), hit.copy()
        same = text_of[1:] == text_of[:-1]
        opens[1:] &= ~(hit[:-1] & same)
        closes[:-1] &= ~(hit[1:] & same)
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        of = text_of[starts]
        spans = pa.StructArray.from_arrays([pa.array(starts - words.first[of]), pa.array(ends - words.first[of])], ["start", "end"])
        first = np.searchsorted(of, np.arange(len(words) + 1))
        return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), lists(spans, first), pa.array([sorted(x) for x in names], pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return search
