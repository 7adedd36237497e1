"""Operators on documents against plain Python, on rows that the tests make up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlake.llm import contamination, conversations, fingerprints, language, licenses, packing, personal, repeats, toxicity
from gridlake.llm.tagger import Tagger
from tests.llm.samples import odd_texts, prose, table, words


def test_license_phrases_and_notices(spark):
    texts = odd_texts() + [(20, "All rights reserved. all RIGHTS reserved"), (21, "GNU General Public License, version 3"), (22, "Copyright (c) 2020 Some One. All rights reserved."), (23, "general public licence")]
    rows = table(spark, texts).select("doc_id", "text", licenses.license_matches(F.col("text")).alias("m")).collect()
    assert len(rows) == len(texts)
    for doc_id, text, found in rows:
        own = words(text)
        expected = {(label, i) for label, phrase in licenses.PHRASES for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()}
        assert found["n_words"] == len(own)
        assert {(m["label"], m["start"]) for m in found["matches"] if m["label"] in dict(licenses.PHRASES)} == expected
    labels = {r[0]: {m["label"] for m in r["m"]["matches"]} for r in rows}
    assert labels[21] == {"gpl", "gpl-3.0"} and "copyright" in labels[22] and labels[23] == set()


@pytest.mark.parametrize("pass_words, piece_windows", [(2_000_000, 10_000), (60, 3)])
def test_contamination_equals_a_plain_search(spark, monkeypatch, pass_words, piece_windows):
    monkeypatch.setattr(contamination, "PASS_WORDS", pass_words)
    monkeypatch.setattr(contamination, "PIECE_WINDOWS", piece_windows)
    items = [(i, prose(900 + i, 12 + i)) for i in range(8)] + [(8, "tiny item"), (9, None), (9, ""), (3, prose(950, 20))]
    texts = odd_texts() + [(100 + i, prose(i, 60) + " " + (items[i % 9][1] or "") * (1 + i % 2) + " " + prose(i + 50, 30)) for i in range(20)]
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(str(item))
    found = contamination.contamination(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), into="found").select("text", "found").collect()
    for text, result in found:
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if (key := tuple(own[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[key]
        assert {i for s in result["spans"] for i in range(s["start"], s["end"])} == hit and result["items"] == sorted(names)


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(1000 + i, t) for i, (_, t) in enumerate(odd_texts())]
    texts += [(1100, "a <|endoftext|> marker<|endoftext|>\n<|endoftext|> in a text"), (1101, "much space" + " " * 400_000 + "\n" * 50_000 + "end")]
    rows = packing.pack(table(spark, texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in texts:
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
        assert sum(r["length"] for r in own) == own[0]["sequence_tokens"] <= 2048


def test_rules_for_personal_data_and_tagger(spark):
    text = "mail a.b@c.example.com or x@y, ip 10.0.0.1 and 999.1.1.1, card 4111 1111 1111 1111, call +1 (229) 555-4838 now"  # made-up data
    assert [(k, text[a:b]) for k, a, b in personal.rule_spans(text)] == [("email", "a.b@c.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (229) 555-4838")]
    documents = table(spark, odd_texts()[:11] + [(50, text)])
    tagger = personal.learn(documents, rounds=5)
    assert documents.select(personal.personal_data(F.col("text"), tagger).alias("p")).where("size(p.rules) > 0").count() == 1


def test_tagger_learns_a_pattern():
    draw = np.random.default_rng(0)
    text = draw.integers(1, 6, (20, 400))
    tags = (text == 5).astype(np.int64)
    tagger = Tagger(6, 2)
    assert tagger.train(text, tags, 80)[-1] < 0.05
    assert (tagger.decode(text) == tags).mean() > 0.99


def test_later_repeats_of_a_passage_go(spark):
    passage = "\n".join(prose(70 + i, 15) for i in range(5))
    texts = [(1, prose(1, 40) + ".\n" + passage + "\n" + prose(2, 40)), (2, prose(3, 30) + ".\n" + passage + "\n" + prose(4, 30)), (3, prose(5, 30)), (4, None), (5, "")]
    kept = {r["doc_id"]: r["kept_text"] for r in repeats.without_repeats(table(spark, texts)).collect()}
    assert kept == {1: texts[0][1], 2: texts[1][1].replace(passage + "\n", ""), 3: texts[2][1], 4: None, 5: ""}


def test_a_filter_on_kept_text_does_not_cut_passages_twice(spark, capsys):
    kept = repeats.without_repeats(table(spark, [(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(2, 80))])).where("length(kept_text) > 0")
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_repeats_equal_those_of_a_plain_search(spark):
    shared, periodic = prose(60, 130).split(), prose(61, 7).split()
    texts = odd_texts() + [(100 + i, prose(200 + i, 20 + i) + ' "' + " ".join(shared[3 * i : 3 * i + 46 + i]) + ". " + prose(300 + i, 30)) for i in range(20)]
    texts += [(130, " ".join(periodic * 20)), (131, " ".join(shared + periodic * 9)), (131, " ".join(shared + periodic * 9))]
    seen, expected = {}, {}
    for doc_id, text in sorted({t for t in texts if t[0] is not None and t[1] is not None}):
        own = words(text)
        gone = set()
        for i in range(len(own) - 49):
            if seen.setdefault(tuple(own[i : i + 50]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + 50))
        expected[doc_id, text] = [w for i, w in enumerate(own) if i not in gone]
    assert len(expected[110, dict(texts)[110]]) < len(words(dict(texts)[110]))
    rows = repeats.without_repeats(table(spark, [t for t in texts if t[0] is not None])).collect()
    assert len(rows) == sum(t[0] is not None for t in texts)
    for r in rows:
        assert r["text"] is None and r["kept_text"] is None or words(r["kept_text"]) == expected[r["doc_id"], r["text"]]


def test_toxic_words_are_learnt(spark):
    texts = [(i, prose(i, 60) + (" vileword" if i % 5 == 0 else "")) for i in range(300)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    documents = table(spark, texts)
    scores = {r[0]: r[1] for r in documents.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.learn(documents, labels))["score"]).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300)) and scores[900] == scores[901] < 0.5


def test_conversations_that_others_begin_with_go(spark):
    turns = lambda c, *texts: [(c, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]  # made-up chats
    rows = turns(1, "a", "b") + turns(2, "a", "b", "c") + turns(3, "a", "x") + turns(4, "a", "x") + turns(5, *map(str, range(600))) + turns(6, *map(str, range(300)))
    found = conversations.render(spark.createDataFrame(rows + rows[:2], "conv_id long, turn int, role string, text string")).collect()
    assert {(r["conv_id"], r["n_turns"], r["n_copies"]) for r in found} == {(2, 3, 1), (3, 2, 2), (5, 600, 1)}
    assert next(r["text"] for r in found if r["conv_id"] == 3) == "<|user|>\na\n<|assistant|>\nx\n"


def test_languages_by_compression(spark):
    made = {"aa": "kapo tilu mendra soqi ", "bb": "xyvér wünto ghrast plöck "}
    draw = random.Random(4)
    texts = [(i, " ".join(draw.choices(made[lang].split(), k=40)), lang) for i in range(80) for lang in made]
    learnt = language.learn_dictionaries(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    rows = spark.createDataFrame(texts + [(1, None, "und"), (2, "12 !!", "und")], "doc_id long, text string, lang string")
    assert rows.where(language.language(F.col("text"), learnt)["lang"] != F.col("lang")).count() == 0


def test_fingerprints_and_next_documents(spark):
    texts = [(i, prose(i // 2, 80)) for i in range(40)]
    documents = table(spark, texts).select("doc_id", "text")
    marked = documents.withColumn("fingerprint", fingerprints.fingerprint(F.col("text"), fingerprints.terms_in_band(documents)))
    rows = fingerprints.with_next(marked).withColumn("near", fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint"))).collect()
    assert {r["doc_id"]: r["next_text"] for r in rows} == {i: texts[(i + 1) % 40][1] for i in range(40)}
    assert all(r["near"] == 1 for r in rows if r["doc_id"] % 2 == 0)


def test_next_documents_of_large_ids(spark):
    ids = sorted([(1 << 63) - 1, *((1 << 53) + 1 + i * 0x1E3779B97F4A7C for i in range(200))])
    rows = fingerprints.with_next(table(spark, [(i, str(i)) for i in ids]).withColumn("fingerprint", F.lit("")), partitions=5).collect()
    assert sorted((r["doc_id"], r["next_text"]) for r in rows) == [(a, str(b)) for a, b in zip(ids, ids[1:] + ids[:1])]


def test_rare_terms_stay_rare_among_a_million(spark):
    documents = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(id * 6000, id * 6000 + 5999), x -> concat('w', x))) AS text")
    found = documents.select(fingerprints.fingerprint(F.col("text"), fingerprints.terms_in_band(documents)).alias("f"))
    assert found.where(F.col("f").rlike("[^0]")).count() == 0


def test_no_documents(spark):
    none = table(spark, [])
    assert language.learn_dictionaries(none) == {} and repeats.without_repeats(none).count() == 0
    assert contamination.contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert fingerprints.with_next(none.withColumn("fingerprint", F.lit(""))).count() == 0
