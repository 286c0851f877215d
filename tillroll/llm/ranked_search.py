"""The best documents for each query text, by lexical score, without random access.

A document's score sums up the impacts of the query's terms in it. Each task holds its
documents' impacts as one list for each term, highest first, and reads the lists of a
query's terms from the top only (the NRA algorithm). What has been read gives every
document a lower score bound, and the next entry of each list an upper one. Reading goes on
until no document outside the best ones can reach them and all scores and ties among these
are settled. A task keeps its best documents from batch to batch, so later batches are
mostly ruled out after the first entries of their lists. Only the best documents of each
task are brought together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table, text_or_empty
from tillroll.llm.licenses import fold
from tillroll.session import materialize

#: Documents returned for each query.
TOP = 10
#: Share, in percent, by which a document's length counts against it.
LENGTH_SHARE = 75
#: Queries, and their terms with repeats, searched in one pass over the documents.
QUERIES, QUERY_TERMS = 10_000, 1_000_000
#: Entries first read from each list; each further step reads twice as many.
FIRST_READ = 128


class Index:
    """Impact lists of a batch of documents for the terms of all queries."""

    def __init__(self, batch: pd.DataFrame, weights: np.ndarray, documents: int, words: int):
        self.ids = batch["doc_id"].to_numpy()
        terms = np.frombuffer(b"".join(batch["terms"]), np.int32)
        times = np.frombuffer(b"".join(batch["times"]), np.int32).astype(np.int64)
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n"].to_numpy(np.int64) * documents // words
        counts = [len(held) // 4 for held in batch["terms"]]
        doc = np.repeat(np.arange(len(batch)), counts)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = doc[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(self, query: dict[int, int], found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The best documents, as (-score, id), among those ``found`` before and this batch."""
        lists = [(self.starts[term], self.starts[term + 1], times) for term, times in query.items()]
        lists = [(start, end, times) for start, end, times in lists if start < end]
        size, read, step = len(self.ids), 0, FIRST_READ
        lower = np.zeros(size, np.int64)
        unseen = np.ones((size, len(lists)))
        earlier = np.array([-score for score, _ in found], np.int64)
        while True:
            following = np.zeros(len(lists))
            for at, (start, end, times) in enumerate(lists):
                upto = min(start + read + step, end)
                if start + read < upto:
                    docs = self.docs[start + read:upto]
                    lower[docs] += times * self.impacts[start + read:upto]
                    unseen[docs, at] = 0
                if upto < end:
                    following[at] = times * self.impacts[upto]
            read, step = read + step, step * 2
            # The score that a document must reach, as far as is known.
            known = np.append(earlier, lower)
            needed = max(1, int(np.partition(known, -TOP)[-TOP]) if len(known) >= TOP else 1)
            if following.sum() >= needed:
                continue  # a document not seen yet may still be among the best
            # Whole numbers below 2**53, so these sums are exact.
            missing = unseen @ following
            likely = np.flatnonzero(lower + missing >= needed)
            if not missing[likely].any():
                break
        return sorted(found + [(-int(lower[at]), int(self.ids[at])) for at in likely])[:TOP]


def _search(docs: DataFrame, queries: list[tuple[int, list[bytes]]]) -> DataFrame:
    spark = docs.sparkSession
    places = {term: at for at, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    wanted = [Counter(places[term] for term in terms) for _, terms in queries]
    names = spark.sparkContext.broadcast(places)

    def count(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(batch["doc_id"], text_or_empty(batch["text"]), strict=True):
            if words := fold(text).split():
                counts = Counter(words)
                held = [(names.value[term], times) for term, times in counts.items() if term in names.value]
                terms, times = np.array(held, np.int32).reshape(-1, 2).T
                rows.append((doc_id, len(words), terms.tobytes(), times.tobytes()))
        return pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"])

    counted = materialize(map_rows(
        docs, ["doc_id", "text"], "doc_id long, n long, terms binary, times binary", count), "terms")
    documents, words = counted.agg(F.count("*"), F.sum("n")).first()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(places), np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch["terms"]), np.int32)
            total += np.bincount(held, minlength=len(places))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"term": used, "documents": total[used]})

    # At most one row for each term of the queries.
    holding = counted.select("terms").mapInPandas(spread, "term long, documents long") \
        .groupBy("term").agg(F.sum("documents").alias("documents")).collect()
    weights = np.zeros(len(places), np.int64)
    for row in holding:
        weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.documents + 1)))
    shared = spark.sparkContext.broadcast((wanted, weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, weights = shared.value
        found: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            if len(batch):
                index = Index(batch, weights, documents, words)
                found = [index.best(query, best) for query, best in zip(queries, found, strict=True)]
        rows = [(at, doc_id, -score) for at, best in enumerate(found) for score, doc_id in best]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    ids = spark.createDataFrame(
        [(at, item_id) for at, (item_id, _) in enumerate(queries)], "query long, item_id long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return counted.mapInPandas(search, "query long, doc_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP) \
        .join(ids, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten documents with the highest score above 0 for each item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; of equal scores the smaller id comes first.

    A term is a run of ASCII letters, digits and other characters above ASCII, with A-Z in
    lower case. Texts that are null or without terms are found nowhere and find nothing;
    they count in no average. Items equal in id and text count once, and each document row
    is ranked on its own. An empty table on either side gives an empty result; other columns
    are not read. A pass over the documents serves up to ``QUERIES`` items.
    """
    results, group, size = [], [], 0
    rows = items.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text")
    for row in rows.toLocalIterator():
        if terms := fold(row.text).split():
            group.append((row.item_id, terms))
            size += len(terms)
        if len(group) == QUERIES or size >= QUERY_TERMS:
            results.append(_search(docs, group))
            group, size = [], 0
    if group:
        results.append(_search(docs, group))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for result in results:
        found = found.unionByName(result)
    return found


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
