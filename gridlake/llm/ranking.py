"""The documents that fit a set of texts best, by their common words.

Every task builds an inverted index of its documents, for the terms of the
queries only. A query's terms are taken one after the other, the rarest first,
and each document that holds one gets an accumulator. Once the terms that are
left can't lift a new document to the score that the last of the best has by
now, no more accumulators are made, and only those that exist are updated. The
scores of the best documents are therefore exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gridlake.llm.words import Words, words_of
from gridlake.session import work_dir

#: Characters of queries that are answered in one pass over the documents, about; they and their terms are on every machine.
PASS_CHARS = 4_000_000
#: Postings (12 bytes each) that a task holds before it ranks their documents.
SHARD_POSTINGS = 4_000_000


def _places(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that are among the sorted ``terms``: their places there and their texts."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[at] == words.hashes
    return at[known], words.text_of[known]


def corpus_statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, words in all, and for each of the sorted ``terms`` the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            words = words_of(batch.column(0))
            at, text = _places(words, terms)
            sums[:-2] += np.bincount(np.unique(at * len(words) + text) // max(1, len(words)), minlength=len(terms))
            sums[-2:] += np.count_nonzero(words.counts), len(words.hashes)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "n"])

    counted = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(len(terms) + 2, np.int64)
    sums[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class Shard:
    """An inverted index of some documents: for each term, its documents and what the term adds to their scores."""

    def __init__(self, postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]], lengths: np.ndarray, weights: np.ndarray) -> None:
        at, document, often = (np.concatenate(x) for x in zip(*postings))
        order = np.lexsort((document, at))
        at, self.documents, often = at[order], document[order], often[order].astype(np.int64)
        self.gains = weights[at] * (1_000_000_000 * often // (1000 * often + 20 * lengths[self.documents]))
        self.first = np.searchsorted(at, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, at, self.gains)
        self.size = len(lengths)

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores of all that can be among the ``k`` best; ``terms`` are in order, the rarest first.

        ``least`` is a score that the last of the best has at any rate.
        """
        terms = terms[self.most[terms] > 0]
        left = np.cumsum(self.most[terms][::-1])[::-1]
        scores = np.zeros(self.size, np.int64)
        survivors = None
        for term, possible in zip(terms.tolist(), left.tolist()):
            a, b = self.first[term], self.first[term + 1]
            documents, gains = self.documents[a:b], self.gains[a:b]
            if survivors is None and possible < least:
                survivors = np.flatnonzero(scores)
            if survivors is None:
                scores[documents] += gains
                held = scores[scores > 0]
                if len(held) >= k:
                    least = max(least, int(np.partition(held, len(held) - k)[len(held) - k]))
            elif len(survivors):
                at = np.minimum(np.searchsorted(documents, survivors), len(documents) - 1)
                found = documents[at] == survivors
                scores[survivors[found]] += gains[at[found]]
        found = np.flatnonzero(scores >= max(least, 1))
        return found, scores[found]


class Best:
    """The ``k`` best documents of one query so far: higher scores first, then smaller ids, null ids last."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores, self.ids, self.unnamed = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 0

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        scores, ids, unnamed = np.append(self.scores, scores), np.append(self.ids, ids), np.append(self.unnamed, unnamed)
        order = np.lexsort((ids, unnamed, -scores))[: self.k]
        self.scores, self.ids, self.unnamed = scores[order], ids[order], unnamed[order]


def _rank_pass(documents: DataFrame, queries: list[str | None], k: int) -> DataFrame:
    """The best documents of each task for each query, as (query, doc_id, score)."""
    words = words_of(pa.array(queries, pa.string()))
    terms = np.unique(words.hashes)
    n_documents, n_words, holding = corpus_statistics(documents, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
    own = [np.unique(np.searchsorted(terms, words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
    own = [x[np.argsort(holding[x], kind="stable")] for x in own]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in own]
        postings, lengths, ids, unnamed = [], [], [], []

        def finish() -> None:
            if not postings:
                return
            shard = Shard(postings, np.concatenate(lengths), weights)
            names, missing = np.concatenate(ids), np.concatenate(unnamed)
            for held, query in zip(best, own):
                found, scores = shard.best(query, k, held.least)
                if len(found):
                    held.add(scores, names[found], missing[found])
            for part in (postings, lengths, ids, unnamed):
                part.clear()

        size = documents_held = 0
        for batch in batches:
            found = words_of(batch.column(1))
            at, text = _places(found, terms)
            pairs, often = np.unique(at * max(1, len(found)) + text, return_counts=True)
            at, text = np.divmod(pairs, max(1, len(found)))
            postings.append((at.astype(np.int32), (text + documents_held).astype(np.int32), often.astype(np.int32)))
            lengths.append(50 + 50 * found.counts * n_documents // max(1, n_words))
            ids.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            unnamed.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
            size, documents_held = size + len(at), documents_held + len(found)
            if size > SHARD_POSTINGS:
                finish()
                size = documents_held = 0
        finish()
        query = np.repeat(np.arange(len(own)), [len(b.scores) for b in best])
        columns = [np.concatenate([getattr(b, name) for b in [Best(k), *best]]) for name in ("ids", "unnamed", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(columns[0], mask=columns[1]), pa.array(columns[2])], ["query", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rank, "query long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """For each of ``queries`` (item_id, text), the ``k`` documents (doc_id, text) with the highest scores: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A term counts the more, the fewer documents hold it and the
    more often it occurs in a document of the same length; a query's repeated
    terms count once. Equal scores are in order of doc_id, nulls last. Queries
    and documents without terms find nothing and aren't found. Repeated
    documents are ranked each; queries that are equal in id and text are
    answered once, and those that share only their id apart from each other.
    """
    spark = documents.sparkSession
    queries = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = queries.agg(F.sum(F.length("text"))).first()[0]
    passes = 1 + (size or 0) // PASS_CHARS
    folder = work_dir(spark, "rankings")
    id_type = queries.schema["item_id"].dataType
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = []
    for number in range(passes):
        # Each pass takes a share of the queries by their hash, so that no more than that is ever on the driver.
        share = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(share)], f"query long, item_id {id_type.simpleString()}")
        ranked = _rank_pass(documents, [row[1] for row in share], k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")
        if passes > 1:
            result.write.parquet(f"{folder}/{number}")
            result = spark.read.parquet(f"{folder}/{number}")
        found.append(result)
    return reduce(DataFrame.union, found)
