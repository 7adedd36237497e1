"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Rules find the well-formed cases. A character tagger learns from their spans in
a sample of the corpus, and from made-up variants that the rules don't cover,
and adds what it finds elsewhere. Long texts are tagged in overlapping windows;
each character takes its tag from the window in which it stands most centrally,
and equal tags in a row become spans of the whole text.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridlake.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Documents in the training sample, windows made of them, and training rounds.
SAMPLE_DOCUMENTS = 2000
EXAMPLES = 6000
ROUNDS = 500
WINDOW, OVERLAP = 160, 32
TRAINING_WINDOW = 80
BATCH_WINDOWS = 1024

RESULT = "struct<rules: array<struct<kind: string, start: bigint, end: bigint>>, added: array<struct<kind: string, start: bigint, end: bigint>>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses from left to right; the part before each @ reaches back to the last @ or address at most."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1)
        free = at + 1
        if start < at and host:
            out.append(("email", start, host.end()))
            free = host.end()
        at = text.find("@", free)
    return out


def rule_spans(text: str) -> list[Span]:
    """Spans by kind, then start, in characters. A run of digits that fails a check isn't tried again in part."""
    out = _emails(text)
    if _DIGIT.search(text):
        out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


def _character_codes() -> np.ndarray:
    """Codes of ASCII characters: letters by letter, all digits alike, signs one by one, control characters as a space."""
    signs = sorted({chr(c) for c in range(32, 127) if not chr(c).isalnum()})
    codes = np.full(129, 27 + 1 + len(signs), np.uint8)
    codes[:32] = 28 + signs.index(" ")
    for c in range(32, 127):
        x = chr(c)
        codes[c] = 1 + ord(x.lower()) - 97 if x.isalpha() else 27 if x.isdigit() else 28 + signs.index(x)
    return codes


CODES = _character_codes()  # 0 is padding; the last code stands for all characters beyond ASCII


def encode(text: str) -> np.ndarray:
    return CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)]


def invent(draw: random.Random) -> tuple[str, str]:
    """A made-up item and its kind, or an empty kind for numbers that aren't personal."""
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    letters = lambda a, b: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(a, b)))
    kind = draw.choice((*KINDS, "phone", ""))
    if kind == "email":
        name = letters(2, 9) + draw.choice(["", ".", "_", "-"]) + draw.choice([letters(1, 6), digits(2)])
        at, dot = draw.choice([("@", "."), ("@", "."), (" @ ", "."), ("(at)", "."), (" [at] ", " [dot] ")])
        return kind, name + at + letters(3, 8) + dot + draw.choice(["com", "org", "net", "example"])
    if kind == "ip":
        return kind, ".".join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == "card":
        gap = draw.choice(["", " ", "-"])
        return kind, gap.join(digits(4) for _ in range(4))
    if kind == "phone":
        country = draw.choice(["+1 ", "+49 ", "", "", "001 "])
        return kind, country + draw.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)} {digits(3)} {digits(4)}"])
    return kind, draw.choice([digits(draw.randint(1, 6)), f"20{digits(2)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", f"{digits(2)}.{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(1)}", f"{digits(2)}:{digits(2)}", f"${digits(3)},{digits(3)}.{digits(2)}"])


def learn(documents: DataFrame, rounds: int = ROUNDS, seed: int = 0) -> Tagger:
    """A tagger trained on the rules' spans in at most about SAMPLE_DOCUMENTS of ``documents`` (text), and on made-up items set into their texts."""
    n = documents.count()
    drawn = F.pmod(F.xxhash64("text", F.lit(13)), F.lit(1_000_000)) < min(1.0, SAMPLE_DOCUMENTS / max(1, n)) * 1_000_000
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 4000, F.lit(1))) + 1
    texts = sorted(r[0] for r in documents.where(drawn).select(F.substr("text", place.cast("int"), F.lit(4000))).distinct().limit(2 * SAMPLE_DOCUMENTS).collect() if r[0]) or [" "]
    draw = random.Random(seed)
    windows, tags = np.zeros((TRAINING_WINDOW, EXAMPLES), np.uint8), np.zeros((TRAINING_WINDOW, EXAMPLES), np.int64)
    found = [(t, s) for t in texts for s in rule_spans(t)]
    for row in range(EXAMPLES):
        if found and row % 3 == 0:
            text, (_, a, b) = draw.choice(found)
            start = max(0, draw.randint(b - TRAINING_WINDOW, a) if b - a < TRAINING_WINDOW else a)
            own = rule_spans(text)
        else:
            text = draw.choice(texts)
            start = draw.randrange(len(text))
            text, own = text[start : start + TRAINING_WINDOW], []
            own = rule_spans(text)
            start = 0
            if row % 3 == 1:
                kind, item = invent(draw)
                at = draw.choice([0, *[m.end() for m in re.finditer(r"\s", text[: TRAINING_WINDOW - 40])]])
                text = f"{text[:at]}{item} {text[at:]}"
                own = [(k, a, b) for k, a, b in rule_spans(text) if b <= at or a > at + len(item)] + ([(kind, at, at + len(item))] if kind else [])
        codes = encode(text[start : start + TRAINING_WINDOW])
        windows[: len(codes), row] = codes
        for kind, a, b in own:
            tags[max(0, a - start) : max(0, b - start), row] = 1 + KINDS.index(kind)
    tagger = Tagger(int(CODES.max()) + 1, 1 + len(KINDS), seed)
    tagger.train(windows, tags, rounds)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in whole texts."""
    codes = [encode(t) for t in texts]
    sizes = np.array([len(c) for c in codes], np.int64)
    flat = np.concatenate([*codes, np.zeros(WINDOW, np.uint8)])
    begins = np.cumsum(sizes) - sizes
    step = WINDOW - OVERLAP
    counts = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // step)), 0)
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, left = begins[text] + nth * step, sizes[text] - nth * step
    tags = np.zeros(len(flat), np.int8)
    along = np.arange(WINDOW)[:, None]
    for k in range(0, len(text), BATCH_WINDOWS):
        part = slice(k, k + BATCH_WINDOWS)
        inside = along < left[part]
        found = tagger.decode(np.where(inside, flat[np.minimum(starts[part] + along, len(flat) - 1)], 0))
        # A window decides up to the middle of its overlaps.
        own = inside & ((along >= OVERLAP // 2) | (nth[part] == 0)) & ((along < WINDOW - OVERLAP // 2) | (nth[part] == counts[text[part]] - 1))
        at, row = np.nonzero(own & (found > 0))
        tags[starts[part][row] + at] = found[at, row]
    edges = np.flatnonzero(np.diff(tags, prepend=0))
    edges = np.union1d(edges, begins[(begins > 0) & (begins < len(flat))])
    out: list[list[Span]] = [[] for _ in texts]
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(flat)]):
        if tags[a]:
            row = int(np.searchsorted(begins, a, "right")) - 1
            out[row].append((KINDS[tags[a] - 1], a - int(begins[row]), b - int(begins[row])))
    return out


def plausible(text: str, span: Span) -> Span | None:
    """The span without outer spaces and stops, if it can be of its kind at all."""
    kind, start, end = span
    own = text[start:end]
    start += len(own) - len(own.lstrip(" \n\t,.;:"))
    own = own.strip(" \n\t,.;:")
    digits = len(_DIGIT.findall(own))
    fits = {"email": "@" in own or "at" in own, "ip": own.count(".") == 3 and digits >= 4, "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]
    return (kind, start, start + len(own)) if fits and len(own) >= 7 else None


def personal_data(text: Column, tagger: Tagger) -> Column:
    """Spans of each whole text as a struct (rules, added), in characters, end exclusive.

    ``added`` are spans of the tagger that overlap none of the rules' spans.
    Null and empty texts have none.
    """

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        plain = [t or "" for t in texts.to_pylist()]
        rules = [rule_spans(t) for t in plain]
        added = []
        for own, known, spans in zip(plain, rules, tagged_spans(plain, tagger)):
            kept = filter(None, (plausible(own, s) for s in spans))
            added.append([s for s in kept if all(s[2] <= a or s[1] >= b for _, a, b in known)])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        as_rows = lambda spans: [[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans]
        return pa.StructArray.from_arrays([pa.array(as_rows(rules), kind), pa.array(as_rows(added), kind)], ["rules", "added"])

    return find(text)
