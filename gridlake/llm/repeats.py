"""Removal of passages that stand in earlier documents, by winnowing over words.

Every run of ``min_words`` words is a window, wherever it begins. The smallest
hash of a few words in it is the window's mark. Equal windows have their mark at
the same place, so only texts that share a mark can share a window. Neighbouring
windows mostly have the same mark and are handled as one stretch. Stretches that
are equal as a whole are compared first. Where the same mark stands in unlike
stretches, a passage may begin or end inside, and their windows are compared one
by one. Every word that belongs to a window that stands somewhere earlier is
deleted, so matches are followed word by word to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlake.llm.joins import free_name, tidy
from gridlake.llm.words import NOT_SPACE, Words, running_hash, words_of
from gridlake.session import passing_dir, passing_shuffles, work_dir

MIN_WORDS = 50
#: Bits of the table that tells which stretches to compare by windows (8 MB). Stretches that share a bit cost time only.
PLACE_BITS = 26
_SPREAD = 0x9E3779B1


class Stretches:
    """Runs of neighbouring windows with the same mark, in all texts of a batch."""

    def __init__(self, words: Words, min_words: int) -> None:
        self.words, self.min_words = words, min_words
        size = max(1, min_words * 2 // 5)
        runs = np.maximum(words.counts - min_words + 1, 0)
        before = np.cumsum(runs) - runs
        windows = np.arange(runs.sum()) + np.repeat(words.first[:-1] - before, runs)
        grams = np.arange(max(0, len(words.hashes) - size + 1))
        hashes = running_hash(words.hashes, grams, grams + size)
        # The last of the smallest hashes among the grams of each window.
        best, span, wanted = grams, 1, min_words - size + 1
        while len(windows) and span < wanted:
            step = min(span, wanted - span)
            left, right = best[:-step], best[step:]
            best = np.where(hashes[right] <= hashes[left], right, left)
            span += step
        best = best[windows]
        heads = np.ones(len(best), bool)
        heads[1:] = best[1:] != best[:-1]
        at = np.flatnonzero(heads)
        self.first = windows[at]
        self.sizes = np.diff(np.append(at, len(best)))
        self.marks = hashes[best[at]]
        self.text = np.searchsorted(words.first, self.first, "right") - 1
        self.start = self.first - words.first[self.text]

    def contents(self) -> np.ndarray:
        """A hash of all words of each stretch."""
        return running_hash(self.words.hashes, self.first, self.first + self.sizes + self.min_words - 1)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first word and hash of each window of the chosen stretches."""
        sizes = self.sizes[chosen]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = np.repeat(self.first[chosen], sizes) + within
        return np.repeat(self.text[chosen], sizes), np.repeat(self.start[chosen], sizes) + within, running_hash(self.words.hashes, first, first + self.min_words)


def _places(stretches: DataFrame) -> np.ndarray:
    """A table of bits (32 in a value) with those of all ``stretches`` (row_key, start) set."""
    cell = F.col("row_key").bitwiseXOR(F.col("start").cast("long") * F.lit(_SPREAD)).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    bits = stretches.select(cell.alias("cell")).groupBy(F.shiftright("cell", 5).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(cell & 31 AS int)))").alias("bits")).toArrow()
    out = np.zeros(1 << (PLACE_BITS - 5), np.uint32)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out


def _later(found: DataFrame, key: str, first: DataFrame) -> DataFrame:
    """(row_key, start, size) of what has its ``key`` in ``first`` (key, place) at another place."""
    place = F.struct("doc_id", "row_key", "start")
    return found.join(first.select(key, "place"), key).where(~place.eqNullSafe(F.col("place"))).select("row_key", "start", "size")


def repeated_windows(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row_key, runs): for each text (doc_id, row_key, text), where windows begin that stand somewhere earlier.

    ``runs`` has the first word of the first window, from 0, and the number of
    neighbouring windows. Earlier is a smaller doc_id, or a place further up in
    the same text.
    """
    session = documents.sparkSession
    stored = work_dir(session, "line-repeats")
    with passing_dir(session, "stretches") as folder, passing_shuffles(session):
        _repeated_windows(documents, min_words, folder).write.parquet(stored)
    return session.read.parquet(stored)


def _repeated_windows(documents: DataFrame, min_words: int, folder: str) -> DataFrame:
    """What ``repeated_windows`` returns, not yet computed; its intermediate tables are in ``folder``."""
    session = documents.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return session.read.parquet(f"{folder}/{name}")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = Stretches(words_of(batch.column(2)), min_words)
            text = pa.array(own.text)
            columns = [batch.column(0).take(text), batch.column(1).take(text), pa.array(own.start.astype(np.int32)), pa.array(own.sizes.astype(np.int32)), pa.array(own.marks.view(np.int64)), pa.array(own.contents().view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "start", "size", "mark", "content"])

    place = F.min(F.struct("doc_id", "row_key", "start")).alias("place")
    found = saved(documents.mapInArrow(tidy(stretches), "doc_id long, row_key long, start int, size int, mark long, content long"), "stretches")
    marks = found.groupBy("mark").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("unlike")).where("n > 1")
    shared = saved(found.join(saved(marks.drop("n"), "marks"), "mark").drop("mark"), "shared")
    first = saved(shared.groupBy("content").agg(place, F.count("*").alias("n"), F.first("unlike").alias("unlike")), "first")
    chosen = _places(first.where("unlike").select("place.row_key", "place.start"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = Stretches(words_of(batch.column(2)), min_words)
            cell = (batch.column(1).to_numpy()[own.text] ^ (own.start * _SPREAD)) & ((1 << PLACE_BITS) - 1)
            text, start, content = own.windows(np.flatnonzero((chosen[cell >> 5] >> (cell & 31).astype(np.uint32)) & 1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(content.view(np.int64))], ["doc_id", "row_key", "start", "content"])

    single = saved(documents.mapInArrow(tidy(windows), "doc_id long, row_key long, start int, content long"), "windows").withColumn("size", F.lit(1))
    first_windows = saved(single.groupBy("content").agg(place, F.count("*").alias("n")).where("n > 1"), "first-windows")
    later = _later(shared, "content", first.where("n > 1")).union(_later(single, "content", first_windows))
    return later.groupBy("row_key").agg(F.collect_set(F.struct("start", "size")).alias("runs"))


def _bounds(words: Words) -> np.ndarray:
    """Where the bytes of each word begin, with what stands before it after white space; one more entry at the end.

    A text's first word has all that stands before it, and its last word all that follows.
    """
    spaces = ~NOT_SPACE[words.data]
    gaps = np.flatnonzero(spaces & ~np.concatenate([[False], spaces[:-1]]))
    after = np.append(np.flatnonzero(spaces & ~np.concatenate([spaces[1:], [False]])) + 1, len(words.data))
    next_gap = np.searchsorted(gaps, np.concatenate([[0], words.ends[:-1]]))
    out = np.append(np.minimum(words.starts, after[next_gap]), len(words.data))
    heads = words.first[:-1][words.counts > 0]
    out[heads] = words.text_starts[:-1][words.counts > 0]
    return out


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS, into: str = "kept_text") -> DataFrame:
    """``documents`` (doc_id, text and any other columns) with the column ``into``: the text without repeated runs.

    A run of ``min_words`` words or more is deleted where it stands in a document
    of a smaller doc_id, or further up in the same one; it may begin and end
    inside a sentence. Case, punctuation and white space don't count. Rows with
    equal id and text count as one document and keep the same text. Null and
    short texts stay as they are.
    """
    key = F.xxhash64("doc_id", "text")
    repeats = repeated_windows(documents.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("row_key"), "text"), min_words)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        changed = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        own = texts.take(pa.array(changed))
        words = words_of(own)
        bounds = _bounds(words)
        out: list[str | None] = [None] * len(texts)
        for at, row in enumerate(changed.tolist()):
            a, b = int(words.first[at]), int(words.first[at + 1])
            change = np.zeros(b - a + 1, np.int64)
            found = runs[row].values
            start, size = found.field("start").to_numpy(), found.field("size").to_numpy()
            np.add.at(change, start, 1)
            np.add.at(change, start + size + min_words - 1, -1)
            # Kept runs of words, between the places where deletion starts and ends.
            gone = np.concatenate([[True], np.cumsum(change[:-1]) > 0, [True]])
            edges = (np.flatnonzero(gone[1:] != gone[:-1]) + a).reshape(-1, 2)
            end = int(words.text_starts[at + 1])
            out[row] = b"".join(words.data[bounds[i] : bounds[j] if j < b else end].tobytes() for i, j in edges.tolist()).decode()
        return pa.array(out, pa.string())

    row_key, runs = free_name("row_key", documents), free_name("repeated_runs", documents)
    joined = documents.withColumn(row_key, key).join(repeats.select(F.col("row_key").alias(row_key), F.col("runs").alias(runs)), row_key, "left")
    # Filters on the result stay behind this step: moved before it, they would run it a second time, in more Python workers.
    changed = cut.asNondeterministic()(F.when(F.col(runs).isNotNull(), F.col("text")), F.col(runs))
    return joined.withColumn(into, F.coalesce(changed, F.col("text"))).drop(row_key, runs)
