"""Near-duplicate documents: ProbMinHash signatures, banding and exact checks.

A text's five-word shingles are weighted by how often they occur. Each shingle sends
arrivals of a Poisson process with its weight as rate to random registers, and a
register keeps its earliest arrival's shingle; a text is done once no later arrival
can be the earliest. Two texts agree on a register with their probability Jaccard
similarity. Texts that agree on a whole band of registers are candidates, and links
are made where the sets of shingles overlap by the wanted similarity.

A band value can be shared by very many texts, so pairs are not listed. Texts that agree on
a band, directly or through others, form a block, and signature trees find the links that
hold the classes of a block together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table
from tillroll.llm.hashing import BASE, mix, prefix_hashes, span_hashes
from tillroll.llm.links import connected
from tillroll.llm.narrowing import narrow
from tillroll.llm.signature_trees import link_alike
from tillroll.session import materialize

#: Words of a shingle, and the least share of shingles, in percent, that links two texts.
SHINGLE, PERCENT = 5, 80
#: Bands and their registers: at similarity 0.8 a pair is missed once in 2,800 times.
BANDS, ROWS = 20, 5


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's runs of five words in lower case, repeats included. A
    shorter text is one shingle; a text without words has none."""
    words = text.lower().encode().split() if isinstance(text, str) else []
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(joined)]
    size = min(SHINGLE, len(words))
    return span_hashes(prefix_hashes(joined), starts[:len(starts) - size + 1], ends[size - 1:])


def prob_minhash(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element with the earliest arrival in each register."""
    signature = np.zeros(registers, np.uint64)
    earliest = np.full(registers, np.inf)
    latest = np.zeros(len(elements))
    count = np.zeros(len(elements), np.uint64)
    # Enough arrivals to fill nearly all registers at once.
    block = int(np.ceil(registers * (np.log(registers) + 3) / len(elements)))
    while len(elements):
        steps = count[:, None] + np.arange(1, block + 1, dtype=np.uint64)
        drawn = mix(elements[:, None] + steps * BASE)
        gaps = -np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / 2**53)
        times = latest[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        places = (mix(drawn) % np.uint64(registers)).astype(np.int64)
        at, row = places.ravel(), np.repeat(np.arange(len(elements)), block)
        time = times.ravel()
        better = np.flatnonzero(time < earliest[at])
        # Written from late to early, so that the earliest stays.
        better = better[np.argsort(-time[better], kind="stable")]
        earliest[at[better]] = time[better]
        signature[at[better]] = elements[row[better]]
        latest, count = times[:, -1], count + np.uint64(block)
        # An element whose next arrival is later than all registers is done.
        going = latest < earliest.max()
        elements, weights, latest, count = (
            part[going] for part in (elements, weights, latest, count))
        block = 4 + block // 2
    return signature


def band_keys(text: str | None) -> np.ndarray:
    """One key for each band of the text's signature; none without words."""
    found, counts = np.unique(shingles(text), return_counts=True)
    if not len(found):
        return np.zeros(0, np.int64)
    signature = prob_minhash(found, 1 + np.log(counts), BANDS * ROWS).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * BASE
    for column in signature.T:
        keys = mix(keys ^ column) + BASE
    return keys.view(np.int64)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The class of every document: documents linked by near-equal texts, directly or
    through others, share as ``class_id`` the smallest id among them.

    Equal texts are always in one class, null and empty ones included, which are like
    no other text. Rows that repeat an id come out once. An empty table gives an
    empty result; other columns are not read.
    """

    def sign(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "doc_id": batch["doc_id"], "digest": batch["digest"],
            "bands": [band_keys(text) for text in batch["text"]],
        })

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    digest = F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))
    signed = materialize(map_rows(
        texts.withColumn("digest", digest), ["doc_id", "digest", "text"],
        "doc_id long, digest binary, bands array<long>", sign), "signatures")
    # Written, so that Spark knows whether these tables are small enough to be sent around.
    firsts = materialize(signed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "firsts")
    copied = materialize(firsts.where("n > 1").select("digest", F.col("doc_id").alias("b")), "copied")
    copies = signed.join(copied, "digest").select(F.col("doc_id").alias("a"), "b").where("a != b")
    keyed = signed.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("key"))
    groups = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    joined = connected(keyed.join(groups, "key").select(F.col("doc_id").alias("a"), "b"))
    blocks = materialize(joined.select("doc_id", F.col("first").alias("block")).unionByName(
        joined.select(F.col("first").alias("doc_id"), F.col("first").alias("block")).distinct()), "blocks")

    def gather(batch: pd.DataFrame) -> pd.DataFrame:
        sets = [np.unique(shingles(text)) for text in batch["text"]]
        return pd.DataFrame({
            "doc_id": batch["doc_id"], "block": batch["block"],
            "size": [len(held) for held in sets], "tokens": [held.tobytes() for held in sets]})

    members = materialize(map_rows(
        narrow(texts, blocks).join(blocks.hint("merge"), "doc_id"), ["doc_id", "block", "text"],
        "doc_id long, block long, size long, tokens binary", gather), "shingles")
    classes = connected(link_alike(members, PERCENT).unionByName(copies))
    return signed.select("doc_id").distinct().join(classes, "doc_id", "left") \
        .select("doc_id", F.coalesce("first", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class."""
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")
