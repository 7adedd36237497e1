"""Language identification by compression.

A text is close to the language whose sample text helps most to compress it.
Each language has one zstandard raw-content dictionary, built of passages of
labelled documents; the smallest compressed size names the language. A decision
is rejected when the runner-up is nearly as small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

#: Bytes of a language's dictionary, and of each passage that it is made of.
DICTIONARY_BYTES = 65_536
PASSAGE_CHARS = 150
#: The least lead over the runner-up, as a share of the compressed size.
MIN_MARGIN = 0.002

RESULT = "struct<lang: string, score: double, margin: double, rejected: boolean>"


def learn_dictionaries(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text by language from ``labelled`` (doc_id, text, lang).

    The sample is bounded: about ``dictionary_bytes`` a language, in passages
    from pseudo-random places of documents that a hash of doc_id picks. Rows
    without text or language don't count.
    """
    rows = labelled.where("lang IS NOT NULL AND length(trim(text)) > 0").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    wanted = 2 * dictionary_bytes / PASSAGE_CHARS
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, wanted / n))])
    draw = F.xxhash64(F.col("doc_id").cast("string"), F.lit(7))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    picked = (
        rows.where(F.pmod(draw, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
        .select("lang", draw.alias("draw"), F.substr("text", start.cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"))
        .distinct()
        .collect()
    )
    passages: dict[str, list[bytes]] = {}
    for row in sorted(picked, key=lambda r: (r["draw"], r["passage"])):
        passages.setdefault(row["lang"], []).append(_plain(row["passage"]))
    return {lang: b"".join(parts)[:dictionary_bytes] for lang, parts in sorted(passages.items())}


def _plain(text: str) -> bytes:
    """The lower-case words, single spaces between them."""
    return (" " + " ".join(text.lower().split()) + " ").encode("utf-8", "replace")


def language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """The language of each whole text, as a struct (lang, score, margin, rejected).

    Null texts, texts without a letter, and all texts if there is no dictionary
    get lang ``und``, score 0 and rejected true. Ties go to the first language
    in alphabetical order and count as rejected.
    """
    names = sorted(dictionaries)
    settings = dict(strategy=zstandard.STRATEGY_DFAST, min_match=4, hash_log=16, chain_log=16, window_log=18)

    @F.arrow_udf(RESULT)
    def classify(texts: pa.Array) -> pa.Array:
        coders = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters(write_content_size=False, **settings),
            )
            for name in names
        ]
        out = []
        for value in texts:
            plain = _plain(value.as_py() or "")
            sizes = np.array([len(coder.compress(plain)) for coder in coders])
            best = int(sizes.argmin())
            margin = float(np.partition(sizes, 1)[1] - sizes[best]) / float(sizes[best]) if len(sizes) > 1 else 1.0
            score = 1 / sum(math.exp((sizes[best] - size) / 4) for size in sizes)
            out.append((names[best], score, margin, margin < min_margin))
        lang, score, margin, rejected = zip(*out) if out else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(margin, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "margin", "rejected"],
        )

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("margin"), F.lit(True).alias("rejected"))
    if not names:
        return unknown
    return F.when(text.rlike(r"\p{L}"), classify(text)).otherwise(unknown)
