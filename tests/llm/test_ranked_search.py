"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import ranked_search
from tillroll.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def plain_ranking(texts, items):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in texts if terms(text)]
    documents, words = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = set()
    for item_id, text in items:
        scored = []
        for doc_id, held in counts:
            length = 25 + 75 * held.total() * documents // words
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * length))
                for term in terms(text) if held[term])
            if score > 0:
                scored.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:10], 1)}
    return found


def test_ranking_equals_scores_of_all_documents(documents, spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["É", "Été", "x1"]
    common = [1 / (1 + k) for k in range(len(words))]
    texts = [(k, " ".join(rng.choices(words, common, k=rng.randrange(1, 80)))) for k in range(600)]
    # Many equal texts, whose scores tie, and odd ones.
    texts += [(1000 - k, "w7 W8, w9;w9") for k in range(40)]
    texts += [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 30_000), (2004, "É_été\x1fx1")]
    items = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for k in range(30)]
    items += [(40, "w7 w8 w9 w9"), (41, None), (42, ""), (43, "unknown"), (44, "W1"), (44, "W1"), (45, "É x1 été")]
    docs = documents(texts).withColumn("rank", F.lit("clash")).repartition(5)
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_ranking(texts, items)
    monkeypatch.setattr(ranked_search, "QUERIES", 7)
    assert set(map(tuple, rank_documents(docs, spark.createDataFrame(
        items, "item_id long, text string")).collect())) == set(rows)


def test_empty_tables(documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(documents([(1, "a")]), none).count() == 0
    assert rank_documents(documents([]), some).count() == 0
