import random
import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from gridlake.llm import ngram_join
from gridlake.llm.components import components
from gridlake.session import checkpoint_root
from tests.llm.samples import lower, odd_texts, prose, table


def expected_groups(texts, n, percent):
    """Component and set size of every text, by comparing all pairs."""
    sets = []
    for _, text in texts:
        own = lower(text).split() if text and text.isascii() else [w for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", lower(text))]
        sets.append({tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set())
    names = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = names[i], names[j]
                names = [min(a, b) if x in (a, b) else x for x in names]
    out = []
    for i, (doc_id, _) in enumerate(texts):
        ids = [texts[k][0] for k in range(len(texts)) if names[k] == names[i] and texts[k][0] is not None]
        out.append((doc_id, len(sets[i]), (min(ids) if ids else None) if sets[i] else doc_id))
    return sorted(out, key=str)


def edited(seed, base, edits):
    draw, own = random.Random(seed), base.split(" ")
    for _ in range(edits):
        own[draw.randrange(len(own))] = f"w{draw.randrange(10**6)}"
    return " ".join(own)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 3000)
    base, other = prose(1, 150), prose(2, 80)
    texts = [(100 + i, edited(i, base, i % 9)) for i in range(60)] + [(300 + i, edited(i, other, i % 4)) for i in range(20)]
    texts += [(400 + i, prose(40, 30) + " " + prose(50 + i, 40 + i)) for i in range(15)] + odd_texts()
    found = ngram_join.near_duplicates(table(spark, texts), n, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == expected_groups(texts, n, percent)


def test_no_documents(spark):
    assert ngram_join.near_duplicates(table(spark, [])).count() == 0


def test_tree_finds_all_sets_with_enough_in_common():
    draw = np.random.default_rng(3)
    base = np.unique(draw.integers(0, 10**9, 90))
    sets = [np.unique(np.concatenate([draw.choice(base, 90 - k % 12, replace=False), draw.integers(0, 10**9, k % 7)])) for k in range(80)]
    tree = ngram_join.SetTree(sets, 80)
    for i, own in enumerate(sets):
        expected = {j for j, x in enumerate(sets) if 100 * len(np.intersect1d(own, x)) >= 80 * len(np.union1d(own, x))}
        assert set(tree.like(i).tolist()) == expected


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 200: 200}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_are_alike_share_a_signature(percent):
    draw = np.random.default_rng(percent)
    number = lambda k: draw.integers(0, 2**64, k, dtype=np.uint64)
    sets = []
    for size in [1, 2, 4, 5, 6, 9, 10, 11, 20, 35, 60, 150, 400]:
        for _ in range(30):
            base = np.unique(number(size))
            lost = draw.integers(0, max(1, size * (100 - percent) // 100 + 1))
            changed = np.unique(np.concatenate([draw.choice(base, size - lost, replace=False), number(draw.integers(0, 1 + lost // 2))]))
            sets += [base, changed]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    rooms = ngram_join.size_classes(np.diff(first), percent)
    levels = draw.integers(0, 8, 1 << 20).astype(np.uint64)
    own, below = ([set(v[a:b].tolist()) for a, b in zip(at, at[1:])] for v, at in (ngram_join.signatures(np.concatenate(sets), first, r, levels, percent) for r in (rooms, rooms - 1)))
    linked = 0
    for i in range(0, len(sets), 2):
        a, b = sorted((i, i + 1), key=lambda k: len(sets[k]))
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b])) and not np.array_equal(sets[a], sets[b]):
            linked += 1
            assert own[a] & (own[b] if rooms[a] == rooms[b] else below[b])
    assert linked > 50
    # Sets that share less than half of their n-grams hardly ever meet.
    assert not any(own[i] & own[j] for i in range(0, len(sets), 2) for j in range(0, i, 2) if len(sets[i]) > 30)


def test_intermediate_tables_and_shuffle_files_are_removed(spark):
    """Only small results stay on disk: neither n-gram sets nor what the queries on them have shuffled."""
    texts = [(i, edited(i, prose(i // 2, 400), i % 2)) for i in range(200)]
    work = Path(urlparse(checkpoint_root(spark)).path) / "gridlake"
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: {str(p) for d in blocks.localDirs() for p in Path(d.getPath()).rglob("shuffle_*.data")}
    folders, files = set(work.glob("*")), shuffled()
    assert ngram_join.near_duplicates(table(spark, texts)).select("component_id").distinct().count() == 100
    assert {p.name.rpartition("-")[0] for p in set(work.glob("*")) - folders} == {"near-duplicates"}
    # Files go shortly after a query's end. The last query here is the test's own and keeps its files.
    for _ in range(50):
        left = shuffled() - files
        if len(left) <= 20:
            break
        time.sleep(0.2)
    assert len(left) <= 20


def test_groups_are_the_same_when_nothing_is_broadcast(spark, monkeypatch):
    texts = [(i, edited(i, prose(i // 3, 90), i % 3)) for i in range(60)]
    monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", -1)
    found = ngram_join.near_duplicates(table(spark, texts), 5, 80).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == expected_groups(texts, 5, 80)
