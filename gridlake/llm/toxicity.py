"""Toxicity scores from the most similar labelled examples.

Words that tell toxic from clean examples make up the vocabulary; documents are
TF-IDF vectors over it. The examples stand in an inverted index whose postings
are cut into blocks with the greatest weight of each. A document looks at blocks
in the order of what they could bring at most, and stops when no other block can
hold a nearer example, so the neighbours are exact. Their votes, weighted by
nearness, are calibrated on the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridlake.llm.words import words_of

#: Bound of the sample of labelled documents, and of the vocabulary learnt from it.
EXAMPLES = 8000
TERMS = 2000
NEIGHBOURS = 15
BLOCK = 64
#: Chi-squared statistic that a word's association with the labels must reach.
MIN_ASSOCIATION = 20.0

RESULT = "struct<score: double, evidence: array<struct<doc_id: bigint, toxic: int, similarity: double>>>"


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of the vocabulary's words in all texts, sorted by text."""
    words = words_of(texts)
    if not len(vocabulary):
        return (np.zeros(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == words.hashes)
    pairs, counts = np.unique(words.text_of[known] * len(vocabulary) + place[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


def informative_terms(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Sorted hashes of the words whose presence depends on the label."""
    words = words_of(texts)
    all_terms, codes = np.unique(words.hashes, return_inverse=True)
    pairs = np.unique(words.text_of * (len(all_terms) + 1) + codes)
    text, term = pairs // (len(all_terms) + 1), pairs % (len(all_terms) + 1)
    n, n1 = len(toxic), int(toxic.sum())
    df = np.bincount(term, minlength=len(all_terms))
    df1 = np.bincount(term, weights=toxic[text], minlength=len(all_terms))
    expected = df * n1 / max(n, 1)
    spread = expected * (1 - n1 / max(n, 1)) * (1 - df / max(n, 1))
    association = np.where((df >= 3) & (spread > 0), (df1 - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    best = np.argsort(-association, kind="stable")[:TERMS]
    return np.sort(all_terms[best[association[best] >= MIN_ASSOCIATION]])


@dataclass
class Examples:
    """Unit vectors of labelled documents in an inverted index with block maxima."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    #: Example and weight of all postings by term, and where each block of each term begins.
    rows: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray
    #: Calibrated score by tenth of the vote, and of texts without a word of the vocabulary.
    calibration: np.ndarray
    plain: float

    @staticmethod
    def learn(ids: np.ndarray, texts: pa.Array, toxic: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray) -> Examples:
        text, term, count = term_counts(texts, vocabulary)
        weight = (1 + np.log(count)) * idf[term]
        weight = weight / np.sqrt(np.bincount(text, weight**2, minlength=len(toxic)))[text]
        used, row = np.unique(text, return_inverse=True)
        plain = np.setdiff1d(np.arange(len(toxic)), used)
        order = np.argsort(term, kind="stable")
        blocks = -(-len(used) // BLOCK)
        starts = np.searchsorted(term[order] * blocks + row[order] // BLOCK, np.arange(len(vocabulary) * blocks + 1))
        maxima = np.zeros((len(vocabulary), blocks))
        np.maximum.at(maxima, (term, row // BLOCK), weight)
        prior = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
        out = Examples(vocabulary, idf, ids[used], toxic[used], row[order], weight[order], starts, maxima, np.arange(10) / 10 + 0.05, float((toxic[plain].sum() + prior) / (len(plain) + 1)))
        bounds = np.searchsorted(text, np.append(used, len(toxic)))
        votes = np.array([out.vote(*out.nearest(term[a:b], weight[a:b], but=i)) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))])
        if len(votes):
            tenth = np.minimum((votes * 10).astype(int), 9)
            n, hits = np.bincount(tenth, minlength=10), np.bincount(tenth, toxic[used], minlength=10)
            out.calibration = np.maximum.accumulate((hits + 2 * out.calibration) / (n + 2))
        return out

    def nearest(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines, nearest first. Among equals, those of blocks with higher maxima come first."""
        bound = np.round(weights @ self.maxima[terms], 12)
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(found) == NEIGHBOURS and bound[block] <= scores[-1]:
                break
            cosine = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                at = term * self.maxima.shape[1] + block
                a, b = self.starts[at], self.starts[at + 1]
                cosine[self.rows[a:b] - block * BLOCK] += weight * self.weights[a:b]
            some = np.flatnonzero(cosine)
            some = some[some + block * BLOCK != but]
            found, scores = np.concatenate([found, some + block * BLOCK]), np.concatenate([scores, np.round(cosine[some], 12)])
            best = np.argsort(-scores, kind="stable")[:NEIGHBOURS]
            found, scores = found[best], scores[best]
        return found, scores

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        weight = 1 / (1.1 - np.minimum(cosine, 1))
        return float(weight @ self.toxic[found] / weight.sum()) if len(found) else 0.0

    def score(self, vote: float) -> float:
        return float(self.calibration[min(int(vote * 10), 9)])


def learn(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Examples from ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) cover; word frequencies are those of all documents of ``documents``.

    At most about ``examples`` labelled documents are taken, by a hash of their id.
    Of several labels of a document the highest counts.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, examples / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < share * 1_000_000)
    sample = documents.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").toArrow()
    texts, toxic = sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.int64)
    vocabulary = informative_terms(texts, toxic)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            total += np.bincount(term_counts(batch.column(0), vocabulary)[1], minlength=len(vocabulary))
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary)), pa.int32()), pa.array(np.concatenate([[n], total]))], ["term", "n"])

    sums = documents.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(vocabulary) + 1)
    for row in sums:
        frequency[row["term"] + 1] = row["n"]
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1
    return Examples.learn(sample["doc_id"].to_numpy(), texts, toxic, vocabulary, idf)


def toxicity(text: Column, examples: Examples) -> Column:
    """The score of each whole text, and the nearest examples as evidence, as a struct (score, evidence).

    Texts without a word of the vocabulary, null and empty ones included, have
    no evidence and the share of toxic examples among such texts as their score.
    """

    @F.arrow_udf(RESULT)
    def rate(texts: pa.Array) -> pa.Array:
        at, term, count = term_counts(texts, examples.vocabulary)
        scores, evidence = np.full(len(texts), examples.plain), [[] for _ in range(len(texts))]
        weight = (1 + np.log(count)) * examples.idf[term]
        used, starts = np.unique(at, return_index=True)
        known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}  # many texts have the same few words of the vocabulary
        for row, a, b in zip(used.tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)]):
            unit = weight[a:b] / np.sqrt((weight[a:b] ** 2).sum())
            key = term[a:b].tobytes() + unit.tobytes()
            if key not in known:
                known[key] = examples.nearest(term[a:b], unit)
            found, cosine = known[key]
            scores[row] = examples.score(examples.vote(found, cosine))
            evidence[row] = [{"doc_id": i, "toxic": t, "similarity": c} for i, t, c in zip(examples.ids[found].tolist(), examples.toxic[found].tolist(), cosine.tolist())]
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, kind)], ["score", "evidence"])

    return rate(text)
