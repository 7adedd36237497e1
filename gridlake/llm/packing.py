"""Packing of token sequences into training windows of several lengths.

Documents are routed by length to tiers of 256 to 2048 tokens. The longest
pieces open windows first, and the gaps of long windows are filled with the best
fitting pieces of shorter tiers; where nothing fits, a piece is cut to fill the
gap exactly. Finished windows are dealt into step groups of equal token counts.
Every partition packs on its own, so nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridlake.llm.joins import tidy

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 65_536
END_OF_TEXT = 1
#: Characters that are packed at once.
HELD_CHARS = 4_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long, tier int, step_group long"
#: How the vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary file stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of whole texts by a byte-level vocabulary file of the tokenizers library.

    The ids are those of that library without added tokens. Its vocabulary is
    merged by tiktoken here, which takes a fifth of the time and remembers no
    words between texts; the few texts whose white space it can't split go to
    the library itself.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.path = path
        self.merger = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, END_OF_TEXT after each, and how many each text has."""
        end = np.array([END_OF_TEXT], np.uint32)
        found = [part for text in texts for part in (self._ids(text), end)]
        sizes = np.array([len(part) for part in found], np.int64)
        return np.concatenate(found), sizes[::2] + 1


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


class Packer:
    """Packs pieces (document, start, length) into windows; keeps what isn't packed yet by length."""

    def __init__(self, tiers: tuple[int, ...]) -> None:
        self.tiers = sorted(tiers)
        self.stacks: list[list[tuple[int, int]]] = [[] for _ in range(self.tiers[-1] + 1)]
        self.filled = 0  # bit n: there are pieces of n tokens

    def add(self, document: int, start: int, length: int) -> None:
        self.stacks[length].append((document, start))
        self.filled |= 1 << length

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``most`` tokens."""
        length = (self.filled & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        document, start = self.stacks[length].pop()
        if not self.stacks[length]:
            self.filled ^= 1 << length
        return document, start, length

    def window(self) -> tuple[int, list[tuple[int, int, int]]] | None:
        """The next window: its tier and pieces, full unless no other piece is left."""
        first = self.take(self.tiers[-1])
        if first is None:
            return None
        tier = next(t for t in self.tiers if t >= first[2])
        pieces, gap = [first], tier - first[2]
        while gap and self.filled:
            piece = self.take(gap)
            if piece is None:
                document, start, length = self.take(self.tiers[-1])
                self.add(document, start + gap, length - gap)
                piece = document, start, gap
            pieces.append(piece)
            gap -= piece[2]
        if gap:
            # The last pieces: whole shorter windows first, so that only the rest of one needs padding.
            return self._last(pieces)
        return tier, pieces

    def _last(self, pieces: list[tuple[int, int, int]]) -> tuple[int, list[tuple[int, int, int]]]:
        held = sum(p[2] for p in pieces)
        size = max((t for t in self.tiers if t <= held), default=None)
        if size is None:
            return self.tiers[0], pieces
        kept = []
        for document, start, length in pieces:
            part = min(length, size)
            if part:
                kept.append((document, start, part))
            if length > part:
                self.add(document, start + part, length - part)
            size -= part
        return sum(p[2] for p in kept), kept


def pack(documents: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Token windows of all ``documents`` (doc_id, text), one row for each piece of a document in a window.

    Every id of every document, and END_OF_TEXT after it, is in exactly one
    piece. ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers.
    Windows have the length of a tier and no padding, but for the last one of
    each HELD_CHARS characters of a partition. ``step_group`` numbers groups of windows of one tier with
    ``step_tokens`` tokens (fewer in a partition's last group of a tier). Null
    texts count as empty; repeated rows are packed as often as they occur.
    """
    longest = max(tiers)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoder(tokenizer_path)
        base = TaskContext.get().partitionId() << 36
        packer, groups, next_group, number = Packer(tiers), {}, base, base
        doc_ids: list[int | None] = []
        texts: list[str] = []

        def finish() -> pa.RecordBatch:
            nonlocal next_group, number
            ids, counts = encoder.encode(texts)
            firsts = np.cumsum(counts) - counts
            for document, count in enumerate(counts.tolist()):
                for start in range(0, count, longest):
                    packer.add(document, start, min(longest, count - start))
            rows = []
            while found := packer.window():
                tier, pieces = found
                group, held = groups.get(tier, (None, step_tokens))
                if held + tier > step_tokens:
                    group, held, next_group = next_group, 0, next_group + 1
                groups[tier] = group, held + tier
                size, offset = sum(p[2] for p in pieces), 0
                for document, start, length in pieces:
                    rows.append((document, start, length, number, offset, size, tier, group))
                    offset += length
                number += 1
            document, start, length, sequence, offset, size, tier, group = np.array(rows, np.int64).reshape(-1, 8).T
            data, at = ids.astype("<u4").tobytes(), 4 * (firsts[document] + start)
            binary = pa.array([data[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())], pa.binary())
            own = pa.array(doc_ids, pa.int64()).take(pa.array(document))
            columns = [own, start, length, binary, counts[document], sequence, offset, size, tier.astype(np.int32), group]
            doc_ids.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in PIECES.split(", ")])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(text or "")
                held += len(texts[-1])
                if held > HELD_CHARS:
                    yield finish()
                    held = 0
        if texts:
            yield finish()

    return documents.select("doc_id", "text").mapInArrow(tidy(pack_partition), PIECES)
