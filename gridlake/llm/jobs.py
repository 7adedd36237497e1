"""Corpus jobs ``job(spark, data_dir)`` over ``<data_dir>/<table>.parquet``: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.llm import contamination, conversations, credentials, language, licenses, ngram_join, packing, personal, ranking, repeats, toxicity
from gridlake.llm.joins import short_batches


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return short_batches(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def _fold(parts: int) -> F.Column:
    """A document's part of the corpus, by a checksum of its id; one part is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with a score that grows with the wording that matched.

    Scores are n / (n + 2) for the n words of the longest match, 0 without one.
    """
    phrases = F.array(*[F.lit(label) for label, _ in licenses.PHRASES])
    found = _table(spark, data_dir, "documents").select("doc_id", licenses.license_matches(F.col("text")).alias("found"))
    matches = F.col("found.matches")
    base = F.filter(matches, lambda m: F.array_contains(phrases, m["label"]))
    joined = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m["label"]))), ",")
    longest = F.coalesce(F.array_max(F.transform(matches, lambda m: m["words"])), F.lit(0))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(matches).alias("labels"),
        (longest / (longest + 2)).alias("score"),
        matches.alias("matches"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and whether that is a twentieth of its words or more."""
    found = contamination.contamination(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"), into="found")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contaminated("found").alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )


def hit_words(found: str) -> F.Column:
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(found: str) -> F.Column:
    """At least one word in 20 belongs to a benchmark item."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(f"{found}.n_words"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of up to 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens", "tier", "step_group"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    learnt = language.learn_dictionaries(documents.where(_fold(4) != 2))
    found = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), language.language(F.col("text"), learnt).alias("found"))
    return found.select(
        "doc_id",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.margin").alias("margin"),
        F.col("found.rejected").alias("rejected"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences are alike by 0.9 or more."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"), n=3, percent=90)


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that stand in earlier documents."""
    kept = repeats.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("kept_text").alias("text"), (F.length("text") - F.length("kept_text")).cast("long").alias("removed_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labelled ones, with the nearest examples."""
    documents = _table(spark, data_dir, "documents")
    examples = toxicity.learn(documents, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    found = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), examples).alias("found"))
    return found.select(
        "doc_id",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.evidence").alias("evidence"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered conversations, without those that a longer one begins with."""
    return conversations.render(_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind of what the rules find, and all spans with the tagger's."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", personal.personal_data(F.col("text"), personal.learn(documents)).alias("found"))
    kinds = F.array(*[F.lit(k) for k in personal.KINDS])
    ordered = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("k"), s["start"], s["end"], s["kind"]))), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("found.rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal.KINDS],
        F.sha2(F.array_join(ordered(F.col("found.rules")), ","), 256).alias("base_sha256"),
        F.array_join(ordered(F.concat("found.rules", "found.added")), ",").alias("spans"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts by kind of the general rules' finds, and all spans with those of services' own formats."""
    found = _table(spark, data_dir, "documents").select("doc_id", credentials.secrets(F.col("text")).alias("found"))
    kinds = [rule.kind for rule in credentials.BASE]
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in kinds],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return ranking.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
