"""Small tables of documents that the tests make up, odd rows included."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, label string, words string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return WORD.findall(lower(text))


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    made = random.Random(1)
    known = ["".join(made.choice("aeioubcdfglmnprst") for _ in range(made.randint(2, 8))) for _ in range(vocabulary)]
    out = []
    while len(out) < n:
        sentence = [draw.choice(known) for _ in range(draw.randint(4, 14))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + draw.choice([".", ".", ".\n"])]
    return " ".join(out[:n]).replace("\n ", "\n")


def table(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with extra columns whose names operators also use; these columns are made up."""
    rows = [(i, t, "en", "web", None if t is None else len(t), "x", None, "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = prose(5, 120)
    return [
        (1, base), (2, base), (2, base), (2, prose(6, 90)), (3, None), (4, ""), (5, " \n\t "), (6, "Ünï çødé — 漢字 😀 " * 30),
        (7, "one"), (8, "!!! ..."), (None, prose(7, 60)), (None, None), (9, prose(8, 40_000)), (10, "x" * 300_000), (11, "a b " * 3000), (12, "NUL \0 and  double   spaces \n\n tabs\t\tend "),
    ]
