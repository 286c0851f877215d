"""The exact set join against all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import signature_trees
from tillroll.llm.hashing import mix
from tillroll.llm.jaccard_join import join_alike, shared_first_tokens
from tillroll.llm.signature_trees import join_tree, smallest_linked


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [word for word in words.split(" ") if word]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[at:at + 5]) for at in range(len(words) - 4)}


def plain_components(texts):
    sets = {k: shingles(text) for k, text in texts.items()}
    label = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and label[a] != label[b] and sets[a] and sets[b] and \
                    100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {(k, len(sets[k]), label[k]) for k in texts}


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


def corpus():
    """One large group of which many are alike and others are not, small groups around a
    passage that many texts share, and odd texts."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    passage = " ".join(f"p{k}" for k in range(60))
    texts = {k: edited(rng, base, rng.choice([1, 3, 5, 6, 7, 8, 9, 20])) for k in range(160)}
    for k in range(40):
        own = [f"o{k}-{at}" for at in range(100)]
        texts[1000 + 2 * k] = " ".join(own) + " " + passage
        texts[1001 + 2 * k] = edited(rng, own, k % 4) + " " + passage
    texts |= {
        3000: None, 3001: "", 3002: " \n", 3003: "A b", 3004: "a\tB", 3005: "a c", 3006: "É b", 3007: "é b",
        3008: "z " * 50_000, 3009: " ".join(map(str, range(30_000))), 3010: " ".join(map(str, range(2000, 30_000))),
        3011: "a b c d e f", 3012: "a\x1fb c d e f", 3013: texts[0], 3014: texts[0].upper()}
    return texts


def test_components_equal_all_pairs(documents):
    texts = corpus()
    docs = documents(list(texts.items())).withColumn("size", F.lit(1)).withColumn("block", F.lit("clash"))
    assert set(map(tuple, join_alike(docs).collect())) == plain_components(texts)


def test_large_blocks_fill_several_trees(documents, monkeypatch):
    monkeypatch.setattr(signature_trees, "DOCUMENTS", 16)
    texts = corpus()
    assert set(map(tuple, join_alike(documents(list(texts.items()))).collect())) == plain_components(texts)


def test_tree_join_equals_all_pairs():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**60, 80).astype(np.uint64)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(40, 80), replace=False),
                                rng.integers(0, 2**60, rng.integers(0, 12)).astype(np.uint64)))
            for _ in range(400)]
    one, two = join_tree(sets, np.array([len(s) for s in sets]), 80)
    plain = {
        (a, b) for a in range(400) for b in range(a + 1, 400)
        if 100 * (common := len(np.intersect1d(sets[a], sets[b]))) >= 80 * (len(sets[a]) + len(sets[b]) - common)}
    assert set(zip(one.tolist(), two.tolist(), strict=True)) == plain and len(one) == len(plain) > 0
    chain = smallest_linked(np.arange(1, 50), np.arange(49), 60)
    assert chain.tolist() == [0] * 50 + list(range(50, 60))


def test_shared_first_tokens_are_counted_within_and_across_batches(spark):
    rows = [(k, np.array([1, 2, k // 2 + 5, k + 100], np.int64) << 16) for k in range(50)]
    sets = spark.createDataFrame([(k, len(t), bytearray(t.tobytes())) for k, t in rows],
                                 "doc_id long, size long, tokens binary")
    # A set of four has 4 - 4 + 0 + 1 first tokens.
    assert set(map(tuple, shared_first_tokens(sets.repartition(3)).collect())) == {(k, 1) for k in range(50)}
    apart = sets.withColumn("size", F.lit(15)).repartition(50)
    assert set(map(tuple, shared_first_tokens(apart).collect())) == {(k, 3) for k in range(50)}


def test_repeated_rows_and_empty_table(documents):
    found = join_alike(documents([(2, "one two"), (2, "one two"), (1, "three")])).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 2)]
    assert join_alike(documents([])).count() == 0
