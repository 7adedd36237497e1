"""Conversations that were logged again after every turn, collapsed to their last state and rendered.

Each turn has a hash of its place, role and text. Running sums of them identify
every prefix of a conversation, and a conversation whose whole sum is another
one's prefix is dropped by an anti-join. Turns are handled in blocks, so a
conversation of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlake.session import materialize

BLOCK_TURNS = 256
#: How a turn is written; %1$s is its role and %2$s its text.
TURN_FORMAT = "<|%1$s|>\n%2$s\n"


def _running(column: str, keys: list[str], order: list[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def numbered(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place in the conversation, from 1, as ``place``, and their ``block``."""
    turns = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.where("conv_id IS NOT NULL").distinct().withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    before = sizes.select("conv_id", "block", (_running("size", ["conv_id"], ["block"]) - F.col("size")).alias("before"))
    own = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text"))
    return turns.withColumn("own", own).join(before, ["conv_id", "block"]).withColumn("place", F.col("before") + F.col("own")).drop("own", "before")


def prefixes(turns: DataFrame) -> DataFrame:
    """For each turn of ``numbered`` turns (conv_id, block, place): low and high, which identify the conversation up to it."""
    parts = [F.xxhash64("place", "role", "text", F.lit(seed)).cast("decimal(20,0)") for seed in (1, 2)]
    hashed = turns.select("conv_id", "block", "place", *[p.alias(n) for p, n in zip(parts, ("low", "high"))])
    sums = hashed.groupBy("conv_id", "block").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    before = sums.select("conv_id", "block", *[(_running(n, ["conv_id"], ["block"]) - F.col(n)).alias(f"{n}_before") for n in ("low", "high")])
    own = [_running(n, ["conv_id", "block"], ["place"]).alias(n) for n in ("low", "high")]
    summed = hashed.select("conv_id", "block", "place", *own).join(before, ["conv_id", "block"])
    return summed.select("conv_id", "place", *[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in ("low", "high")])


def collapse(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns`` that no longer conversation begins with: conv_id, n_turns, n_copies.

    Of equal conversations the smallest conv_id stays, and n_copies counts them.
    Repeated rows count once, turns with equal numbers are ordered by role and
    text, and null roles and texts are empty. Rows without conv_id are left out.
    """
    points = materialize(prefixes(numbered(turns)))
    whole = points.groupBy("conv_id").agg(F.max(F.struct("place", "low", "high")).alias("end")).select("conv_id", "end.*")
    distinct = whole.groupBy("place", "low", "high").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = points.join(whole.select("conv_id", F.col("place").alias("n")), "conv_id").where("place < n").select("place", "low", "high").distinct()
    return distinct.join(inner, ["place", "low", "high"], "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def render(turns: DataFrame) -> DataFrame:
    """Training text of maximal conversations: conv_id, part, n_turns, n_copies, text.

    Texts are whole turns in TURN_FORMAT. A conversation has a part for every
    BLOCK_TURNS turn numbers, so that no row grows without bound.
    """
    kept = collapse(turns)
    parts = numbered(turns).join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies", F.col("block").alias("part"))
    ordered = F.array_sort(F.collect_list(F.struct("place", F.format_string(TURN_FORMAT, "role", "text").alias("line"))))
    return parts.agg(ordered.alias("lines")).select("conv_id", "part", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text"))
