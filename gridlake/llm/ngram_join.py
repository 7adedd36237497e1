"""Documents that share most of their word n-grams, joined through prefix trees.

A document is its set of distinct n-grams. The n-grams are dealt into segments
by their hash, a few more than the n-grams in which two sets that are alike can
differ, so such sets have whole segments in common. Only sets that share one of
their fullest segments come together, in clusters of similar sizes; a passage
that unlike documents share seldom fills a segment. Each cluster's sets go into
a prefix tree, in one order for the whole corpus. A set walks down the tree with
the overlap that sets of a branch have in common, and leaves a branch when what
remains of it can't bring enough overlap. A set isn't looked up if it is linked
already with the one that most others resemble, so large groups of near copies
don't cost a comparison of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlake.llm.components import components
from gridlake.llm.frequencies import cells, document_frequencies
from gridlake.llm.joins import small, tidy
from gridlake.llm.words import NOT_SPACE, distinct_per_text, lists, mix, shingles, sums_by_text, words_of
from gridlake.session import passing_dir, passing_shuffles, work_dir

#: Most n-grams (8 bytes each) in one block of a cluster; two blocks meet in a task.
BLOCK_NGRAMS = 1_000_000
#: Most candidate documents or shared segments (about 50 bytes each) that are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Signatures are compared in so many parts, one after the other: those of all documents together take more disk than the texts.
SIGNATURE_PARTS = 4


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text; the words are lower-cased and end at white space."""
    return distinct_per_text(*shingles(words_of(texts, NOT_SPACE), n))


def _ordered(values: np.ndarray, first: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Sets in the corpus-wide order: level of frequency, then hash."""
    values = (levels[cells(values)] << np.uint64(58)) | (values >> np.uint64(6))
    sizes = np.diff(first)
    return values[np.lexsort((values, np.repeat(np.arange(len(sizes)), sizes)))].astype(np.int64)


def _heads(first: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Places of the first ``taken`` values of each set."""
    at = np.cumsum(taken) - taken
    return np.arange(taken.sum()) + np.repeat(first[:-1] - at, taken)


def size_classes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Classes of set sizes, such that sets that are alike are in the same class or in neighbouring ones."""
    return np.floor(np.log(np.maximum(sizes, 1)) / _class_width(percent)).astype(np.int64)


def _class_width(percent: int) -> float:
    return math.log(100 / percent) + 1e-6


def signatures(values: np.ndarray, first: np.ndarray, rooms: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of which two sets in the same room share at least one if they are alike and the smaller one's size class is the room's.

    ``values`` are the sorted n-grams of all sets in a row. Two such sets differ
    in at most d n-grams, so of their segments at most d differ. In an order with
    the fullest segments first, their first d + 1 then have one in common. A set
    with d or fewer segments that hold anything gives its first n-grams as well:
    two such sets could have only empty segments in common.
    """
    sizes = np.diff(first)
    largest = np.exp((rooms + 1) * _class_width(percent)).astype(np.int64)
    differ = (100 - percent) * largest // percent
    segments = differ + differ // 4 + 1
    begins = np.cumsum(segments) - segments
    place = np.repeat(begins, sizes) + (((values >> np.uint64(32)) * np.repeat(segments, sizes).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    held = np.bincount(place, minlength=int(segments.sum()))
    ends = np.concatenate([[0], np.cumsum(held)])
    salt = mix((rooms + 2).astype(np.uint64))
    names = mix(sums_by_text(mix(values), ends) + np.repeat(salt, segments))
    set_of = np.repeat(np.arange(len(sizes)), segments)
    order = np.lexsort((names, -held, set_of))
    order = order[_heads(np.append(begins, len(order)), differ + 1)]
    order = order[held[order] > 0]
    found, owner = names[order], set_of[order]

    sparse = (np.bincount(owner, minlength=len(sizes)) <= differ) & (sizes > 0)
    if sparse.any():
        few, their = values[np.repeat(sparse, sizes)], sizes[sparse]
        at = np.concatenate([[0], np.cumsum(their)])
        taken = their + (-percent * their) // 100 + 1
        heads = _ordered(few, at, levels)[_heads(at, taken)].astype(np.uint64)
        found = np.concatenate([found, mix(heads ^ np.repeat(salt[sparse], taken))])
        owner = np.concatenate([owner, np.repeat(np.flatnonzero(sparse), taken)])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found.astype(np.int64), np.searchsorted(owner, np.arange(len(sizes) + 1))


class SetTree:
    """A prefix tree of sets. Each set owns the part of its path that it doesn't share with the sets before it."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        # Frequent n-grams first: near copies then share long paths.
        codes = np.split((len(self.values) - 1 - codes).astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.sets = [c[::-1] for c in codes]
        self.order = np.array(sorted(range(len(sets)), key=[c.astype(">u4").tobytes() for c in self.sets].__getitem__))
        ordered = [self.sets[i] for i in self.order]
        shared, parents, depth, path = [0], [-1], [0], [0]
        for i in range(1, len(ordered)):
            a, b = ordered[i - 1], ordered[i]
            m = min(len(a), len(b))
            differ = np.flatnonzero(a[:m] != b[:m])
            shared.append(int(differ[0]) if len(differ) else m)
            while path and shared[path[-1]] >= shared[i]:
                path.pop()
            parents.append(path[-1] if path else -1)
            depth.append(depth[parents[i]] + 1 if path else 0)
            path.append(i)
        self.shared, self.parents = np.array(shared), np.array(parents)
        depth = np.array(depth)
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
        self.total = self.sizes[self.order]
        self.least, self.most, self.last = self.total.copy(), self.total.copy(), np.arange(len(ordered))
        for i in range(len(ordered) - 1, -1, -1):
            if parents[i] >= 0:
                self.least[parents[i]] = min(self.least[parents[i]], self.least[i])
                self.most[parents[i]] = max(self.most[parents[i]], self.most[i])
                self.last[parents[i]] = max(self.last[parents[i]], self.last[i])
        self.own = self.total - self.shared
        self.starts = np.cumsum(self.own) - self.own
        self.flat = np.concatenate([s[k:] for s, k in zip(ordered, shared)])
        # The rare ends of the paths, twice as long as what a set may lack in all: most unlike sets fail on them alone.
        self.ends = np.minimum(self.total, 2 * (self.total + (-percent * self.total) // 100 + 1))
        rare = np.concatenate([s[-k:] for s, k in zip(ordered, self.ends.tolist())])
        by_value = np.argsort(rare, kind="stable")
        self.rare, self.rare_in = rare[by_value], np.repeat(np.arange(len(ordered), dtype=np.int32), self.ends)[by_value]
        self.marked, self.so_far = np.zeros(len(self.values), bool), np.zeros(len(self.flat), np.int32)

    def enough(self, overlap: np.ndarray, size: int, others: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size + others)

    def hopeful(self, own: np.ndarray) -> np.ndarray:
        """The branches with a set whose rare end leaves room for enough overlap with the set ``own``."""
        size, first = len(own), np.searchsorted(self.rare, own)
        hits = np.searchsorted(self.rare, own, "right") - first
        at = np.arange(hits.sum()) + np.repeat(first - (np.cumsum(hits) - hits), hits)
        missing = self.ends - np.bincount(self.rare_in[at], minlength=len(self.ends))
        some = np.concatenate([[0], np.cumsum(self.enough(np.minimum(self.total - missing, size), size, self.total))])
        return some[self.last + 1] > some[:-1]

    def like(self, query: int) -> np.ndarray:
        """All sets that have enough in common with one of them, itself included."""
        marked, so_far = self.marked, self.so_far  # so_far: overlap within own parts, that element included
        marked[self.sets[query]] = True
        size = int(self.sizes[query])
        hopeful = self.hopeful(self.sets[query])
        base, alive = np.zeros(len(self.order), np.int64), np.zeros(len(self.order), bool)
        found = []
        for level, nodes in enumerate(self.levels):
            overlap = np.zeros(len(nodes), np.int64)
            if level:
                nodes = nodes[alive[self.parents[nodes]]]
                above = self.parents[nodes]
                overlap = base[above] + so_far[self.starts[above] + self.shared[nodes] - self.shared[above] - 1]
            possible = overlap + np.minimum(self.most[nodes] - self.shared[nodes], size - overlap)
            kept = hopeful[nodes] & self.enough(possible, size, self.least[nodes])
            nodes, overlap = nodes[kept], overlap[kept]
            if not len(nodes):
                break
            base[nodes], alive[nodes] = overlap, True
            lengths = self.own[nodes]
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(self.starts[nodes] - (ends - lengths), lengths)
            running = np.concatenate([[0], np.cumsum(marked[self.flat[at]])])
            so_far[at] = running[1:] - np.repeat(running[ends - lengths], lengths)
            full = overlap + running[ends] - running[ends - lengths]
            found.append(nodes[self.enough(full, size, self.total[nodes])])
        marked[self.sets[query]] = False
        return self.order[np.concatenate(found)] if found else np.zeros(0, np.int64)


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each of some distinct sets, the first set of its component."""
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = SetTree(sets, percent)
    common = np.bincount(np.concatenate(tree.sets), minlength=len(tree.values))
    centrality = np.array([common[s].mean() for s in tree.sets])
    queue = np.argsort(-centrality, kind="stable").tolist()
    hub, parts = queue[0], len(sets)
    for query in queue:
        # Of two sets that are linked, at least one is looked up, unless both belong to the hub's component.
        if parts == 1 or query != hub and root(query) == root(hub):
            continue
        for other in tree.like(query).tolist():
            a, b = root(query), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                parts -= 1
    return [root(i) for i in range(len(sets))]


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of each of ``documents`` (doc_id, text): doc_id, text_key, n_shingles, component_id, group_key.

    Two documents link when their sets of word n-grams have a Jaccard likeness
    of ``percent`` / 100 or more; component_id is the smallest doc_id that links
    lead to. A document of fewer than n words has its whole sequence as its only
    n-gram. Without words it has no n-grams, links with nothing and is its own
    component. Repeated rows are kept. Null ids never name a component that has
    another id. text_key is the xxhash64 of the text, and group_key is equal
    within a component (null without words). N-grams and sets are compared by 58- and 64-bit hashes.
    """
    session = documents.sparkSession
    stored = work_dir(session, "near-duplicates")
    with passing_dir(session, "ngram-sets") as folder, passing_shuffles(session):
        _near_duplicates(documents, n, percent, folder).write.parquet(stored)
    return session.read.parquet(stored)


def _near_duplicates(documents: DataFrame, n: int, percent: int, folder: str) -> DataFrame:
    """What ``near_duplicates`` returns, not yet computed; its intermediate tables are in ``folder``."""
    session = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    counts = document_frequencies(documents.select("text"), lambda texts: ngram_sets(texts, n)[0])
    levels = np.log2(1 + counts / (1 + counts.mean())).astype(np.uint64) * np.uint64(2)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = ngram_sets(batch.column(1), n)
            sizes = np.diff(first)
            keys = mix(sums_by_text(mix(values), first) + sizes.astype(np.uint64)).astype(np.int64)
            room = size_classes(sizes, percent)
            shared = [lists(pa.array(found), at) for found, at in (signatures(values, first, r, levels, percent) for r in (room, room - 1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes), pa.array(keys), pa.array(room), *shared],
                ["doc_id", "text_key", "size", "set_key", "room", "own", "below"],
            )

    columns = "doc_id long, text_key long, size long, set_key long, room long, own array<long>, below array<long>"
    documents.mapInArrow(tidy(describe), columns).write.parquet(f"{folder}/documents")
    described = session.read.parquet(f"{folder}/documents")

    # Sets that can be alike are in one size class or in neighbouring ones: each set enters the room of its class and the one below.
    own = F.struct(F.lit(True).alias("at_home"), F.col("room"), F.col("own").alias("signatures"))
    below = F.struct(F.lit(False).alias("at_home"), (F.col("room") - 1).alias("room"), F.col("below").alias("signatures"))
    entries = described.select("set_key", "size", F.explode(F.array(own, below)).alias("e")).select("set_key", "size", "e.at_home", "e.room", F.explode("e.signatures").alias("signature"))
    for part in range(SIGNATURE_PARTS):
        these = entries.where(F.pmod("signature", F.lit(SIGNATURE_PARTS)) == part)
        # Signatures that different sets share; copies of one set don't count. Sets that are all from the class above meet in their own room.
        shared = these.groupBy("signature").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.max("at_home").alias("some")).where("low < high AND some")
        shared.select("signature", "low").write.parquet(f"{folder}/shared-{part}")
        shared = small(session.read.parquet(f"{folder}/shared-{part}"), BROADCAST_ROWS)
        these.join(shared, "signature").select(
            "set_key", "size", F.xxhash64("set_key", "room").alias("node"), F.xxhash64("low", "room").alias("b")
        ).distinct().write.mode("append").parquet(f"{folder}/meetings")
    meetings = session.read.parquet(f"{folder}/meetings")
    clusters = components(meetings.where("node != b").select(F.col("node").alias("a"), "b"))

    members = meetings.select("node", "set_key", "size").distinct()
    members = members.join(clusters, "node").select(F.col("root").alias("cluster"), "set_key", "size")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    holder = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), "text_key")
    holders = described.groupBy("set_key").agg(F.min(holder).alias("holder"))
    members.join(blocks, "cluster").groupBy("set_key").agg(F.collect_set(F.struct("cluster", "blocks")).alias("clusters")).join(holders, "set_key").select(
        "holder", "set_key", "clusters"
    ).write.parquet(f"{folder}/candidates")
    candidates = small(session.read.parquet(f"{folder}/candidates"), BROADCAST_ROWS)

    # Texts travel, not their sets: hashes take several times the space of the words, as they don't compress.
    same = documents["doc_id"].eqNullSafe(F.col("holder.id")) & (documents["text_key"] == F.col("holder.text_key"))
    sets = documents.join(candidates, same).select("set_key", "text", F.explode("clusters").alias("c")).select("set_key", "text", "c.*")
    block = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(block)).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block))
    sets = sets.select("cluster", "set_key", "text", block.alias("block"), F.explode(others).alias("other"))
    sets = sets.select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_key", "text")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: list[int], own: list[np.ndarray]) -> Iterator[tuple[int, int]]:
            distinct = dict(zip(keys, own))
            if len(distinct) > 1:
                names = list(distinct)
                for i, first in enumerate(linked(list(distinct.values()), percent)):
                    if i != first:
                        yield names[i], names[first]

        cell, keys, own = None, [], []
        for batch in batches:
            found = []
            values, first = ngram_sets(batch.column(4), n)
            values = _ordered(values, first, levels)
            places = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            for i, (place, key) in enumerate(zip(places, batch.column(3).to_pylist())):
                if place != cell:
                    found += links(keys, own)
                    cell, keys, own = place, [], []
                keys.append(key)
                own.append(values[first[i] : first[i + 1]].copy())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], ["a", "b"])
        found = list(links(keys, own))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], ["a", "b"])

    cells_ = sets.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
    groups = components(cells_.mapInArrow(tidy(join), "a long, b long"))

    named = holders.join(groups, holders["set_key"] == groups["node"], "left").select("set_key", F.col("holder.id").alias("doc_id"), F.coalesce("root", "set_key").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("set_key", "component_id", "root")
    empty = F.col("size") == 0
    return described.join(named, "set_key").select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(~empty, F.col("root")).alias("group_key"),
    )


def distinct_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the smallest doc_id.

    All columns stay. Documents without words belong to no group and all stay.
    """
    folder = work_dir(documents.sparkSession, "distinct-documents")
    groups = near_duplicates(documents, n, percent).where("group_key IS NOT NULL")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    kept = groups.groupBy("group_key").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = groups.join(kept, "group_key").groupBy("doc_id", "text_key").agg(F.min(place.eqNullSafe(F.col("kept"))).alias("stays"), F.count("*").alias("copies"))
    rows.where("NOT stays OR copies > 1").write.parquet(f"{folder}/extra")
    extra = documents.sparkSession.read.parquet(f"{folder}/extra").select(F.col("doc_id").alias("id_"), F.col("text_key").alias("key_"), "stays")
    same = documents["doc_id"].eqNullSafe(F.col("id_")) & (F.xxhash64(documents["text"]) == F.col("key_"))
    single = documents.join(small(extra.drop("stays"), BROADCAST_ROWS), same, "left_anti")
    repeated = extra.where("stays").drop("stays")
    if repeated.isEmpty():
        return single
    # Rows that occur several times with the same id and text: one of each stays.
    return single.union(documents.join(small(repeated, BROADCAST_ROWS), same, "left_semi").dropDuplicates(["doc_id", "text"]))
