"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame: the documents
that it keeps, with the same columns, and at the end the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.llm import contamination, language, ngram_join, packing, repeats
from gridlake.llm.jobs import contaminated, tokenizer_path
from gridlake.llm.joins import free_name, short_batches
from gridlake.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear. Texts without letters go, and so do those that compress equally well in two languages.

    Where no document names its language, there is nothing to tell by and all stay.
    """
    dictionaries = language.learn_dictionaries(short_batches(docs))
    if not dictionaries:
        return docs
    found = language.language(F.col("text"), dictionaries)
    return docs.where(~found["rejected"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones have; those with nothing else go."""
    into = free_name("kept_text", docs)
    kept = repeats.without_repeats(short_batches(docs), into=into)
    text = F.col(into)
    changed = kept.where(text.isNull() | (text == F.col("text")) | (F.length(F.trim(text)) > 0))
    columns = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return changed.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns])


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a likeness of 0.8 or more in their sequences of five words."""
    return ngram_join.distinct_documents(short_batches(docs), n=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    into = free_name("contamination", docs)
    found = contamination.contamination(short_batches(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into=into)
    return found.where(~contaminated(into)).drop(into)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces in training sequences of 256 to 2048 tokens."""
    return packing.pack(short_batches(docs), tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_passages),
    ("near duplicates", keep_distinct),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's output is written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
