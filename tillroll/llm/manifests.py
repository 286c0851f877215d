"""Merkle manifest of a table, with a proof for every row.

Each row's digest is a leaf. The leaves of one source, ordered by id, are hashed in runs
of ``FAN`` until one digest is left, and the sources' digests likewise give the root of
the table. A row's proof holds the other digests of each run on its way to the root.

Proofs are made for many rows at once, as an octopus multiproof: a block of neighbouring
leaves works out which nodes its rows need but cannot derive from each other, fetches
these in one join, derives the nodes they share, and cuts the single proofs from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import read_table
from tillroll.llm.ordering import number_in_order
from tillroll.session import materialize

#: Nodes hashed together, and leaves of a block: three levels of runs.
FAN, BLOCK = 16, 16**3
#: Characters of a digest.
HEX = 64
#: Columns of a document that its leaf covers.
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Name of the tree over the sources' digests; those of sources begin with a letter.
TOP = ""


def leaf_digest(columns: Iterable[Column]) -> Column:
    """Digest of the values, each as its number of UTF-8 bytes, a colon and its text, or
    a dash for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts
    ]), 256)


def heights(total: int) -> list[int]:
    """Numbers of nodes from the leaves up to the last level with more than one."""
    sizes = []
    while total > 1:
        sizes.append(total)
        total = -(-total // FAN)
    return sizes


def build_nodes(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes of all trees (``tree``, ``level``, ``position``, ``digest``) and each
    tree's root (``tree``, ``digest``), from leaves with ``tree``, ``position``,
    ``total`` and ``digest``."""
    level = leaves.select("tree", "position", "total", "digest")
    most = level.agg(F.max("total")).first()[0] or 0
    nodes, roots = level.withColumn("level", F.lit(0)), level.where("total = 1")
    for height in range(1, len(heights(most)) + 1):
        run = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))),
                          lambda node: node["digest"])
        level = materialize(
            level.where("total > 1").groupBy("tree", F.expr(f"position div {FAN}").alias("position")).agg(
                F.expr(f"(first(total) + {FAN - 1}) div {FAN}").alias("total"),
                F.sha2(F.array_join(run, ""), 256).alias("digest")), "nodes")
        nodes = nodes.unionByName(level.withColumn("level", F.lit(height)))
        roots = roots.unionByName(level.where("total = 1"))
    return nodes.select("tree", "level", "position", "digest"), roots.select("tree", "digest")


def missing_nodes(positions: np.ndarray, total: int) -> list[tuple[int, int]]:
    """Level and position of the nodes that proofs of the given leaves need and that
    cannot be derived from these leaves."""
    missing = []
    known = np.unique(positions)
    for level, size in enumerate(heights(total)):
        runs = np.unique(known // FAN)
        needed = (runs[:, None] * FAN + np.arange(FAN)).ravel()
        needed = np.setdiff1d(needed[needed < size], known, assume_unique=True)
        missing += [(level, int(at)) for at in needed]
        known = runs
    return missing


def single_proofs(
    known: dict[int, str], total: int, fetched: dict[tuple[int, int], str], above: str,
) -> tuple[dict[int, str], str]:
    """The proof of each known leaf, followed by ``above``, and the tree's root. Nodes that
    several proofs share are derived once."""
    runs: list[dict[int, list[str]]] = []
    nodes = known
    for level, size in enumerate(heights(total)):
        runs.append({
            run: [nodes[at] if at in nodes else fetched[level, at]
                  for at in range(run * FAN, min(size, run * FAN + FAN))]
            for run in {at // FAN for at in nodes}})
        nodes = {run: sha256("".join(digests).encode()).hexdigest() for run, digests in runs[-1].items()}
    proofs = {0: above}
    for level in reversed(range(len(runs))):
        proofs = {
            run * FAN + at: "".join(digests[:at] + digests[at + 1:]) + proofs[run]
            for run, digests in runs[level].items() for at in range(len(digests))}
    return {at: proofs[at] for at in known} if runs else {at: above for at in known}, next(iter(nodes.values()))


def fold(leaf: str, places: Iterable[tuple[int, int]], proof: str) -> str:
    """The root that a leaf and its proof lead to. ``places`` give its position and the
    number of leaves in each tree on the way."""
    start = 0
    for at, total in places:
        for size in heights(total):
            others = min(FAN, size - at // FAN * FAN) - 1
            cut, end = start + at % FAN * HEX, start + others * HEX
            leaf = sha256((proof[start:cut] + leaf + proof[cut:end]).encode()).hexdigest()
            start, at = end, at // FAN
    return leaf


def prove(docs: DataFrame, received: Column | None = None, chosen: Column | None = None) -> DataFrame:
    """A proof for every document, and the root that the text as ``received`` leads to.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the source's digest), ``root``, ``proof`` (the
    digests one after the other, from the leaf up) and ``folded_root``, which equals
    ``root`` if the received text, by default the text itself, is the one in the
    manifest. With ``chosen``, only the rows for which it is true are proven.

    Nulls are values of their own, and a null source is a source that comes first. Rows
    with a repeated id are leaves of their own, ordered by digest. An empty table gives
    an empty result. Only the columns of documents are read.
    """
    given = [F.col(name) for name in COLUMNS]
    delivered = [received if name == "text" and received is not None else F.col(name) for name in COLUMNS]
    leaves = materialize(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n")).alias("tree"),
        leaf_digest(given).alias("digest"), leaf_digest(delivered).alias("delivered"),
        (F.lit(True) if chosen is None else F.coalesce(chosen, F.lit(False))).alias("chosen"),
    ), "leaves")
    leaves = number_in_order(leaves, "tree", ["doc_id", "digest"])
    nodes, subroots = build_nodes(leaves)
    tops = number_in_order(subroots.select(F.lit(TOP).alias("top"), "tree", "digest"), "top", ["tree"])
    top_nodes, _ = build_nodes(tops.select(F.col("top").alias("tree"), "position", "total", "digest"))
    blocks = leaves.where("chosen").withColumn("block", F.expr(f"position div {BLOCK}"))
    # One row for each block, so that no source's leaves meet in one task.
    ranks = materialize(blocks.select("tree", "block").distinct().join(
        tops.select("tree", F.col("position").alias("rank"), F.col("total").alias("trees")), "tree"), "blocks")
    blocks = blocks.join(ranks, ["tree", "block"])

    def coordinates(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        own = missing_nodes(rows["position"].to_numpy(), first["total"])
        top = missing_nodes(np.array([first["rank"]]), first["trees"])
        found = [(first["tree"], *node) for node in own] + [(TOP, *node) for node in top]
        return pd.DataFrame(found, columns=["tree", "level", "position"]).assign(
            owner=first["tree"], block=first["block"])

    wanted = blocks.select("tree", "block", "position", "total", "rank", "trees") \
        .groupBy("tree", "block").applyInPandas(
            coordinates, "tree string, level int, position long, owner string, block long")
    fetched = wanted.join(nodes.unionByName(top_nodes), ["tree", "level", "position"])

    def expand(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        own, top = {}, {}
        for tree, level, at, digest in zip(
                *[fetched[name] for name in ("tree", "level", "position", "digest")], strict=True):
            (top if tree == TOP else own)[level, at] = digest
        if not len(rows):
            return pd.DataFrame()
        total, rank, trees = (int(rows[name].iloc[0]) for name in ("total", "rank", "trees"))
        known = dict(zip(rows["position"], rows["digest"], strict=True))
        _, subroot = single_proofs(known, total, own, "")
        above, root = single_proofs({rank: subroot}, trees, top, "")
        proofs, _ = single_proofs(known, total, own, above[rank])
        proof = [proofs[at] for at in rows["position"]]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": subroot, "root": root, "proof": proof,
            "folded_root": [
                fold(leaf, ((at, total), (rank, trees)), path)
                for leaf, at, path in zip(rows["delivered"], rows["position"], proof, strict=True)],
        })

    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("owner", "block")).applyInPandas(
        expand, "doc_id long, leaf string, subroot string, root string, proof string, folded_root string")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, checked against copies of which every fifth or so had its
    text lower-cased on the way."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    received = F.when(altered, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    return prove(read_table(spark, folder, "documents"), received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
