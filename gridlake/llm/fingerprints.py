"""Document fingerprints of the terms that are neither common nor rare.

A term counts when its inverse document frequency lies in a band. The lexicon is
drawn into many random subsets; for each, the sorted distinct terms of a
document that belong to it are hashed. Documents share a subset's hash exactly
when they agree on all of its terms, so the share of equal hashes tells how much
two documents have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridlake.llm.words import distinct_per_text, mix, sums_by_text, words_of

#: Share of the greatest possible inverse document frequency between which terms count.
IDF_BAND = (0.1, 0.95)
#: Random subsets in four levels: a term belongs to one with a chance of 1/8, 1/32, 1/128 or 1/512.
SUBSETS = 48
#: Texts that are hashed at once.
SLICE = 500
#: Terms of documents that are held before they are counted.
COUNTED_TERMS = 2_000_000


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(texts)
    return distinct_per_text(words.hashes, words.first)


def terms_in_band(documents: DataFrame, band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """The sorted hashes of the terms with an inverse document frequency inside ``band``, over all ``documents`` (text).

    Every term is counted on its own, so the band means the same in a corpus of any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(terms(batch.column(0))[0])
            if sum(map(len, held)) >= COUNTED_TERMS:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["term", "n"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).to_numpy().tobytes()], pa.binary())], ["terms"])

    n = max(1, documents.count())
    # The counts are not needed again, so their shuffle leaves the disks at once.
    conf, cleanup = documents.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        counts = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        share = F.log(F.lit(float(n)) / F.col("n")) / float(np.log(max(2, n)))
        found = counts.where(share.between(*band)).select("term").mapInArrow(packed, "terms binary").collect()
    finally:
        conf.set(cleanup, before)
    return np.sort(np.frombuffer(b"".join(r["terms"] for r in found), np.uint64))


def fingerprint(text: Column, in_band: np.ndarray, subsets: int = SUBSETS) -> Column:
    """The fingerprint of each whole text: for each subset 8 hex digits, zeros if no term belongs to it.

    Equal texts have equal fingerprints. Null and empty texts, and texts without
    a term in the band, have zeros only. ``in_band`` are sorted hashes of terms.
    """
    masks = np.repeat(np.array([7, 31, 127, 511], np.uint64), subsets // 4)
    seeds = mix(np.arange(1, subsets + 1, dtype=np.uint64))

    def hashes(texts: pa.Array) -> pa.Array:
        values, first = terms(texts)
        kept = in_band.take(np.searchsorted(in_band, values), mode="clip") == values if len(in_band) else np.zeros(len(values), bool)
        first = np.concatenate([[0], np.cumsum(kept)])[first]
        values = values[kept]
        out = np.zeros((len(first) - 1, subsets), np.uint32)
        for k in range(subsets):
            drawn = mix(values ^ seeds[k])
            chosen = np.flatnonzero(drawn & masks[k] == 0)
            # A sum of mixed hashes stands for the sorted set of distinct terms.
            out[:, k] = mix(sums_by_text(drawn[chosen], np.searchsorted(chosen, first))) >> np.uint64(32)
        text = out.astype(">u4").tobytes().hex()
        return pa.array([text[i : i + 8 * subsets] for i in range(0, len(text), 8 * subsets)], pa.string())

    @F.arrow_udf("string")
    def in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(hashes(texts.slice(k, SLICE)) for k in range(0, len(texts), SLICE))])

    return in_slices(text)


def likeness(one: Column, other: Column, subsets: int = SUBSETS) -> Column:
    """The share of equal hashes among the subsets to which either document has a term; 1 for equal fingerprints.

    It is taken by level, and the highest share of a level with at least a
    quarter of its subsets in use counts: long documents differ in nearly all
    large subsets, and short ones have no terms in most small ones.
    """
    size = subsets // 4
    part = lambda c, i: F.substring(c, i * 8 + 1, F.lit(8))
    shares = []
    for level in range(4):
        places = F.sequence(F.lit(level * size), F.lit((level + 1) * size - 1))
        used = F.size(F.filter(places, lambda i: (part(one, i) != "00000000") | (part(other, i) != "00000000")))
        equal = F.size(F.filter(places, lambda i: (part(one, i) != "00000000") & (part(one, i) == part(other, i))))
        shares.append(F.when(used >= size // 4, equal / used).otherwise(0.0))
    return F.when(one == other, F.lit(1.0)).otherwise(F.greatest(*shares))


def with_next(documents: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each document (doc_id, text, fingerprint) with next_text and next_fingerprint of the next one by doc_id; after the last comes the first.

    Documents go to ranges of doc_id, and the first document of each range also
    goes to the range before it, so every range is worked through on its own.
    Null ids come first. Documents of one id are ordered by text.
    """
    session = documents.sparkSession
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "fingerprint")
    n = partitions or int(session.conf.get("spark.sql.shuffle.partitions"))
    found = documents.approxQuantile("doc_id", [i / n for i in range(n)], 0.2 / n) if n > 1 else []
    # Quantiles are rounded to doubles; each range starts at the smallest id that is really in it.
    cuts = np.array(sorted({min(int(x), (1 << 63) - 1) for x in found}), np.int64)

    @F.arrow_udf("int")
    def rough(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), "right"), pa.int32())

    least = documents.select("doc_id", rough("doc_id").alias("range")).groupBy("range").agg(F.min("doc_id").alias("start")).collect()
    starts = np.array(sorted(r["start"] for r in least) or [0], np.int64)

    @F.arrow_udf("array<int>")
    def ranges(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(starts, ids.to_numpy(zero_copy_only=False), "right") - 1
        heads = starts[own] == ids.to_numpy(zero_copy_only=False)
        return pa.array([[a, (a - 1) % len(starts)] if head else [a] for a, head in zip(own.tolist(), heads.tolist())], pa.list_(pa.int32()))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for k in range(0, whole.num_rows, SLICE):
                batch = whole.slice(k, SLICE)
                batch = batch if last is None else pa.concat_batches([last, batch])
                last = batch.slice(batch.num_rows - 1)
                place, guest = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                own = np.flatnonzero((place[1:] == place[:-1]) & (guest[:-1] == 0))
                these, those = batch.take(pa.array(own)), batch.take(pa.array(own + 1))
                yield pa.RecordBatch.from_arrays([*these.columns[2:], *those.columns[3:]], ["doc_id", "text", "fingerprint", "next_text", "next_fingerprint"])

    spread = documents.withColumn("places", ranges("doc_id")).select("doc_id", "text", "fingerprint", F.posexplode("places").alias("guest", "place"))
    ordered = spread.repartition(n, "place").sortWithinPartitions("place", "guest", "doc_id", "text").select("place", "guest", "doc_id", "text", "fingerprint")
    return ordered.mapInArrow(follow, "doc_id long, text string, fingerprint string, next_text string, next_fingerprint string").withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 62))))
