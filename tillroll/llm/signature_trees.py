"""Exact similarity joins of sets by trees of signatures.

A tree's leaves are the bitmaps of its documents' tokens. Every higher node combines
neighbouring ones: the union of their bitmaps, and the smallest and largest set below it.
Pairs of nodes are visited from the top of two trees, and a pair is left as soon as the
bits that both have are fewer than the overlap that even their smallest sets would need.

Documents come in blocks that hold all possible partners. Small blocks share a tree. A
large one fills several, which are joined each with itself and then with each other, but
for trees whose documents are all in one class by then.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.links import connected
from tillroll.llm.ordering import number_in_order
from tillroll.session import materialize

#: Nodes combined in one.
FAN = 16
#: Documents and tokens that fill a tree.
DOCUMENTS, TOKENS = 1 << 10, 1 << 18
#: Bytes of bitmaps compared at once.
AT_ONCE = 1 << 24


def bitmaps(tokens: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words for each set, with a bit for each token of several sets."""
    found, place, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = counts > 1
    bit = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    held = shared[place]
    row, bit = row[held], bit[place[held]]
    words = np.zeros((len(tokens), int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(words, (row, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    return words


class Level:
    """The nodes of one level: bitmaps and the range of set sizes."""

    def __init__(self, bits: np.ndarray, least: np.ndarray, most: np.ndarray):
        self.bits, self.least, self.most = bits, least, most

    def above(self) -> Level:
        starts = np.arange(0, len(self.least), FAN)
        return Level(np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.least, starts),
                     np.maximum.reduceat(self.most, starts))


def join_tree(tokens: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of different sets whose overlap is at least ``percent`` of their union."""
    levels = [Level(bitmaps(tokens), sizes, sizes)]
    while len(levels[-1].least) > FAN:
        levels.append(levels[-1].above())
    one, two = np.triu_indices(len(levels[-1].least))
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        if not height:
            one, two = one[one < two], two[one < two]
        # Sets are alike enough only if neither is much larger than the other.
        near = (100 * level.most[one] >= percent * level.least[two]) & \
            (100 * level.most[two] >= percent * level.least[one])
        one, two = one[near], two[near]
        together = level.least[one] + level.least[two]
        kept = np.zeros(len(one), bool)
        step = max(1, AT_ONCE // level.bits[:1].nbytes)
        for at in range(0, len(one), step):
            span = slice(at, at + step)
            common = np.bitwise_count(level.bits[one[span]] & level.bits[two[span]]).sum(axis=1, dtype=np.int64)
            kept[span] = 100 * common >= percent * (together[span] - common)
        one, two = one[kept], two[kept]
        if height:
            below = len(levels[height - 1].least)
            inner = np.arange(FAN)
            one, two = (
                (one[:, None] * FAN + np.repeat(inner, FAN)).ravel(),
                (two[:, None] * FAN + np.tile(inner, FAN)).ravel())
            inside = (one <= two) & (one < below) & (two < below)
            one, two = one[inside], two[inside]
    return one, two


def smallest_linked(one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places the smallest one it is linked to, directly or not."""
    label = np.arange(size)
    while len(one):
        low = np.minimum(label[one], label[two])
        np.minimum.at(label, label[one], low)
        np.minimum.at(label, label[two], low)
        while (label != label[label]).any():
            label = label[label]
        apart = label[one] != label[two]
        one, two = one[apart], two[apart]
    return label


def _join(rows: DataFrame, key: str, percent: int) -> DataFrame:
    """Links between the rows of each ``key`` that join the same documents as all pairs."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "size", "doc_id"])
        ids = rows["doc_id"].to_numpy()
        tokens = [np.frombuffer(held, np.uint64) for held in rows["tokens"]]
        first = smallest_linked(*join_tree(tokens, rows["size"].to_numpy(np.int64), percent), len(ids))
        linked = np.flatnonzero(first != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    return rows.select(key, "block", "doc_id", "size", "tokens").groupBy(key).applyInPandas(run, "a long, b long")


def link_alike(members: DataFrame, percent: int = 80) -> DataFrame:
    """Links (``a``, ``b``) that join the same documents, directly or not, as all pairs of
    one block whose overlap is at least ``percent`` of their union.

    ``members`` has one row for each document: ``block``, ``doc_id``, ``size`` (tokens of the
    set) and ``tokens`` (distinct 64-bit tokens as bytes; those that no other document of
    the block has may be left out).
    """
    sizes = members.groupBy("block").agg(F.count("*").alias("documents"), F.sum("size").alias("all_tokens"))
    large = (F.col("documents") > DOCUMENTS // 4) | (F.col("all_tokens") > TOKENS // 4)
    small = members.join(sizes.where(~large), "block", "left_semi")
    fill = sizes.where(~large).agg(F.sum("documents"), F.sum("all_tokens")).first()
    trees = 1 + (fill[0] or 0) // DOCUMENTS + (fill[1] or 0) // TOKENS
    links = materialize(_join(
        small.withColumn("tree", F.pmod(F.xxhash64("block"), F.lit(trees))), "tree", percent), "links")
    large_blocks = sizes.where(large).select("block")
    if large_blocks.isEmpty():
        return links

    # Trees of a large block hold sets of like size, so that most pairs of trees cannot match.
    scale = F.floor(F.log2("size")).cast("int")
    placed = number_in_order(
        members.select("block", "doc_id", "size").join(large_blocks, "block", "left_semi")
        .withColumn("scale", scale).withColumn("part", F.concat_ws(" ", "block", "scale")),
        "part", ["size", "doc_id"])
    room = F.expr(f"greatest(1, least({DOCUMENTS}, shiftright({TOKENS}, scale)))")
    placed = materialize(placed.select(
        "block", "doc_id", "scale",
        F.concat_ws(" ", "part", F.floor(F.col("position") / room)).alias("tree")), "trees")
    rows = members.drop("block").join(placed, "doc_id")
    links = links.unionByName(materialize(_join(rows, "tree", percent), "links"))
    # One document of each tree, joined among themselves, brings most classes together.
    chosen = placed.groupBy("tree").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    links = links.unionByName(materialize(
        _join(rows.join(chosen, "doc_id", "left_semi").withColumn("part", F.concat_ws(" ", "block", "scale")),
              "part", percent), "links"))

    classes = connected(links)
    trees_of = placed.join(classes, "doc_id", "left").groupBy("block", "scale", "tree").agg(
        F.min(F.coalesce("first", "doc_id")).alias("low"), F.max(F.coalesce("first", "doc_id")).alias("high"))
    other = trees_of.select("block", *[F.col(name).alias(f"other_{name}")
                                       for name in ("scale", "tree", "low", "high")])
    settled: Column = (F.col("low") == F.col("high")) & (F.col("low") == F.col("other_low")) \
        & (F.col("low") == F.col("other_high"))
    pairs = trees_of.join(other, "block").where(
        (F.col("tree") < F.col("other_tree")) & (F.abs(F.col("scale") - F.col("other_scale")) <= 1) & ~settled) \
        .select(F.concat_ws("|", "tree", "other_tree").alias("pair"), "tree", "other_tree")
    sides = pairs.select("pair", "tree").unionByName(pairs.select("pair", F.col("other_tree").alias("tree")))
    found = classes.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return found.unionByName(materialize(_join(rows.join(sides, "tree"), "pair", percent), "links"))
