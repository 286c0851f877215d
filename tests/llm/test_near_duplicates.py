"""Near-duplicate classes against all pairs; signatures against true similarity."""

import random

import numpy as np

from tillroll.llm.links import connected
from tillroll.llm.near_duplicates import keep_one_of_each, near_duplicates, prob_minhash, shingles
from tillroll.llm.signature_trees import link_alike


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(3)
    one = rng.integers(1, 2**63, 300).astype(np.uint64)
    two = np.concatenate((one[:200], rng.integers(1, 2**63, 100).astype(np.uint64)))
    weights = 1 + np.arange(300) % 3.0
    agree = np.mean(prob_minhash(one, weights, 4000) == prob_minhash(two, weights, 4000))
    # Equal weights on both sides make it the weighted Jaccard similarity.
    assert abs(agree - 200 / 400) < 0.05
    assert np.mean(prob_minhash(one, weights, 50) == prob_minhash(one[::-1], weights[::-1], 50)) == 1


def edited(words, edits):
    words = list(words)
    for at in random.sample(range(len(words)), edits):
        words[at] = f"new{random.random()}"
    return " ".join(words)


def all_pairs(texts):
    """Smallest id of each connected class, from every pair of texts."""
    sets = {k: set(shingles(t).tolist()) for k, t in texts.items()}
    label = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            same = (texts[a] or "") == (texts[b] or "") or sets[a] and sets[b] and \
                len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
            if a < b and same and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_classes_equal_all_pairs(documents):
    random.seed(2)
    source = [f"w{random.randrange(5000)}" for _ in range(400)]
    # One large group: some texts are near each other, the others near none.
    texts = {k: edited(source, (k % 5) + (15 if k % 3 == 0 else 1)) for k in range(90)}
    texts |= {200 + k: edited([f"v{j}" for j in range(60)], k % 3) for k in range(6)}
    texts |= {300: None, 301: "", 302: "a b", 303: "A  b", 304: "a c", 305: texts[0], 306: "z " * 50_000,
              307: "z " * 40_000}
    docs = documents(list(texts.items())).withColumnRenamed("n_chars", "class_id")
    found = dict(map(tuple, near_duplicates(docs).collect()))
    assert found == all_pairs(texts)
    kept = keep_one_of_each(docs)
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(found.values()))
    assert kept.columns == docs.columns


def test_links_between_texts_with_other_links_are_found(spark):
    # Only neighbours in this order are alike.
    order = [0, 2, 3, 1, 4, 6, 7, 5, 8, 10, 11, 9]
    members = spark.createDataFrame(
        [(1, k, 100, bytearray(np.arange(10 * at, 10 * at + 100, dtype=np.uint64).tobytes()))
         for at, k in enumerate(order)], "block long, doc_id long, size long, tokens binary")
    found = dict(map(tuple, connected(link_alike(members)).collect()))
    assert found == {k: 0 for k in range(1, 12)}


def test_texts_that_share_a_band_but_are_not_alike_stay_apart(documents):
    random.seed(6)
    source = [f"w{random.randrange(5000)}" for _ in range(300)]
    texts = {k: edited(source, random.randrange(8, 25)) for k in range(150)}
    found = dict(map(tuple, near_duplicates(documents(list(texts.items()))).collect()))
    assert found == all_pairs(texts)


def test_repeated_rows_and_empty_table(documents):
    found = near_duplicates(documents([(2, "one two"), (2, "one two"), (1, "three")])).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 2)]
    assert near_duplicates(documents([])).count() == 0


def test_long_chains_are_connected(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    assert dict(map(tuple, connected(links).collect())) == {**{k: 0 for k in range(1, 41)}, 90: 80}
