"""Exact join of documents whose sets of five-word shingles are alike.

Two sets that are alike have many of their first shingles in common, in any order of all
shingles. So a part of each set shows which documents can have a partner at all, and most
drop out there. The shingles of the others are ordered from rare to common: sets that are
alike share one of their first few, and documents that do form a block. Signature trees
then find the pairs within blocks.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table
from tillroll.llm.hashing import prefix_hashes, span_hashes
from tillroll.llm.links import connected
from tillroll.llm.narrowing import narrow
from tillroll.llm.signature_trees import link_alike
from tillroll.session import materialize

#: Words of a shingle, and the least overlap of two sets, in percent of their union.
SHINGLE, PERCENT = 5, 80
#: Bits of a token left out where it is only used to find candidates, to move fewer bytes. Two
#: tokens that become equal can make a candidate too many, never one too few.
LEFT_OUT = 16


def shingle_set(text: str | None) -> np.ndarray:
    """Hashes of the distinct runs of five words, with A-Z in lower case, in order. A
    shorter text is one run; a text without words has none."""
    words = text.encode().lower().split() if isinstance(text, str) else []
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(joined)]
    size = min(SHINGLE, len(words))
    return np.unique(span_hashes(prefix_hashes(joined), starts[:len(starts) - size + 1], ends[size - 1:]))


def token_sets(texts: DataFrame) -> DataFrame:
    """``doc_id``, the size of the text's shingle set, and its tokens as bytes."""

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        found = [shingle_set(text) for text in batch["text"]]
        return pd.DataFrame({
            "doc_id": batch["doc_id"], "size": [len(held) for held in found],
            "tokens": [held.tobytes() for held in found]})

    return map_rows(texts, ["doc_id", "text"], "doc_id long, size long, tokens binary", convert)


def first_tokens(sets: DataFrame) -> DataFrame:
    """The first tokens of every set in the order of their values (``token``, ``doc_id``): as many
    as two sets that are alike need to have at least a tenth of their tokens in common there.

    A token that several documents of a batch hold is sent once, without a document, and
    counted for them in a row of their own (``known``)."""

    def deal(batch: pd.DataFrame) -> pd.DataFrame:
        few = []
        for size, tokens in zip(batch["size"].tolist(), batch["tokens"], strict=True):
            most = size - (PERCENT * size + 99) // 100 + size // 10 + 1
            few.append(np.frombuffer(tokens, np.int64)[:most] >> LEFT_OUT)
        doc_id = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(tokens) for tokens in few])
        tokens = np.concatenate(few)
        order = np.argsort(tokens, kind="stable")
        tokens, doc_id = tokens[order], doc_id[order]
        new = np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)]
        several = ~(new & np.append(new[1:], True)[:len(tokens)])
        holders, known = np.unique(doc_id[several], return_counts=True)
        return pd.concat([
            pd.DataFrame({"token": tokens[new], "doc_id": pd.Series(doc_id[new], dtype="Int64").mask(several[new]), "known": 0}),
            pd.DataFrame({"token": holders, "doc_id": holders, "known": known})])

    return map_rows(sets, ["doc_id", "size", "tokens"], "token long, doc_id long, known long", deal)


def shared_first_tokens(sets: DataFrame) -> DataFrame:
    """How many of its first tokens each document shares with others (``doc_id``, ``shared``)."""
    same = Window.partitionBy("token", F.col("known") > 0).orderBy("doc_id")
    shared = F.lag(F.lit(1)).over(same).isNotNull() | F.lead(F.lit(1)).over(same).isNotNull()
    return first_tokens(sets).select(
        "doc_id", F.when(F.col("known") > 0, F.col("known")).otherwise(shared.cast("long")).alias("shared"),
    ).where("doc_id is not null and shared > 0").groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def blocks(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``block`` of all documents that share one of their rarest tokens with
    another one, directly or through others. Documents that are alike are in one block."""

    def spread(batch: pd.DataFrame) -> pd.DataFrame:
        counts = [len(held) // 8 for held in batch["tokens"]]
        return pd.DataFrame({
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
            "size": np.repeat(batch["size"].to_numpy(), counts),
            "token": np.frombuffer(b"".join(batch["tokens"]), np.int64) >> LEFT_OUT})

    tokens = map_rows(sets, ["doc_id", "size", "tokens"], "doc_id long, size long, token long", spread)
    held = tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    # Tokens of one document come first in the order and lead to no partner.
    rarest = tokens.join(held, "token").groupBy("doc_id").agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("n", "token", "first"))).alias("held"))
    needed = F.expr(f"({PERCENT} * size + 99) div 100")
    first_few = F.slice("held", F.lit(1), F.greatest(F.lit(0), F.size("held") - needed + 1).cast("int"))
    pairs = rarest.select("doc_id", F.explode(F.array_distinct(first_few["first"])).alias("first"))
    joined = connected(pairs.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    return joined.select("doc_id", F.col("first").alias("block")).unionByName(
        joined.select(F.col("first").alias("doc_id"), F.col("first").alias("block")).distinct())


def join_alike(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of every document's shingle set, and its component: documents linked by sets
    whose overlap is at least 80 % of their union, directly or through others, share as
    ``component_id`` the smallest id among them.

    Null and empty texts have no shingles and are linked with nothing. Rows that repeat an
    id come out once, with their largest set. An empty table gives an empty result; other
    columns are not read.
    """

    def describe(batch: pd.DataFrame) -> pd.DataFrame:
        found = [shingle_set(text) for text in batch["text"]]
        return pd.DataFrame({
            "doc_id": batch["doc_id"], "size": [len(held) for held in found],
            "digest": [blake2b(held, digest_size=16).digest() for held in found]})

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sets = materialize(
        map_rows(texts, ["doc_id", "text"], "doc_id long, size long, digest binary", describe), "sizes")
    # Equal sets are one set with copies.
    firsts = materialize(sets.where("size > 0").groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "firsts")
    copied = materialize(firsts.where("n > 1").select("digest", F.col("doc_id").alias("b")), "copied")
    copies = sets.join(copied, "digest").select(F.col("doc_id").alias("a"), "b").where("a != b")
    # The other set has at least 80 % of the tokens, and so a tenth of it at least 8 %.
    likely = firsts.join(shared_first_tokens(token_sets(texts)), "doc_id") \
        .where("shared > 8 * size div 100").select("doc_id")
    likely = materialize(likely, "likely")
    members = materialize(token_sets(
        narrow(texts, likely).join(likely.hint("merge"), "doc_id", "left_semi")), "sets")
    members = members.join(blocks(members), "doc_id")
    classes = connected(link_alike(members, PERCENT).unionByName(copies))
    return sets.groupBy("doc_id").agg(F.max("size").alias("n_shingles")).join(classes, "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents."""
    return join_alike(read_table(spark, folder, "documents"))
