"""Reports over whole tables against plain Python, on tables that the tests make up."""

import hashlib

from gridlake.llm import jobs
from tests.llm.samples import odd_texts, prose, table, words


def test_contamination_report(spark, scratch_dir):
    folder = f"{scratch_dir}/contamination-report"
    items = [("b", prose(900, 14)), ("a", prose(900, 14)), ("c", "tiny item"), (None, prose(901, 13)), ("d", None)]
    item_text = dict(items)["b"]
    # A benchmark item of 14 words in 280 words is a twentieth; in 281 it is less.
    texts = odd_texts() + [(100, prose(1, 266) + " " + item_text), (101, prose(1, 267) + " " + item_text), (102, "a tiny item, " + prose(2, 9)), (103, items[3][1])]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    windows = [(name, tuple(own[i : i + 13])) for name, text in items if (own := words(text)) for i in range(max(1, len(own) - 12))]
    expected = []
    for doc_id, text in texts:
        own, hit, names = words(text), set(), set()
        for name, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i] == window[0] and tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= {name} - {None}
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((doc_id, len(own), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(own)))
    found = jobs.benchmark_contamination(spark, folder).drop("spans").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r["doc_id"] for r in found if r["contaminated"]} == {100, 102, 103}
