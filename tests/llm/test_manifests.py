"""Proofs against a tree built plainly in memory."""

from hashlib import sha256

from pyspark.sql import functions as F

from tillroll.llm import manifests
from tillroll.llm.manifests import missing_nodes, prove


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def plain_tree(leaves):
    """Root, and the other digests of every run on each leaf's way to it."""
    level, places = list(leaves), list(range(len(leaves)))
    paths = [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[at:at + 16] for at in range(0, len(level), 16)]
        for path, place in zip(paths, places, strict=True):
            run = runs[place // 16]
            path += run[:place % 16] + run[place % 16 + 1:]
        places = [place // 16 for place in places]
        level = [digest(run) for run in runs]
    return level[0], paths


def plain_proofs(rows):
    sources = sorted({row[3] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row[0], plain_leaf(row)) for row in rows if row[3] == source)
        trees.append((own, *plain_tree([leaf for _, leaf in own])))
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    return {
        doc_id: (leaf, subroot, root, "".join(path + top))
        for (own, subroot, paths), top in zip(trees, tops, strict=True)
        for (doc_id, leaf), path in zip(own, paths, strict=True)}


def rows_of(documents):
    rows = [(k, f"Text {k}", ["en", None][k % 2], "hot") for k in range(0, 1500, 3)]
    rows += [(2000 + k, "Été " * k, "fr", f"s{k % 4}") for k in range(70)]
    rows += [(3000, None, None, None), (3001, "", "en", None), (3002, "Alone", "en", "é")]
    return documents(rows), [tuple(row) for row in documents(rows).select(
        "doc_id", "text", "lang", "source", "n_chars").collect()]


def test_proofs_equal_a_plain_tree(documents, monkeypatch):
    # Small blocks, so that proofs need nodes of other blocks.
    monkeypatch.setattr(manifests, "BLOCK", 48)
    docs, rows = rows_of(documents)
    received = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = prove(docs.withColumn("tree", F.lit("clash")).withColumn("level", F.lit(1)), received).collect()
    expected = plain_proofs(rows)
    assert {row.doc_id: (row.leaf, row.subroot, row.root, row.proof) for row in found} == expected
    assert len(found) == len(rows)
    texts = {row[0]: row[1] for row in rows}
    for row in found:
        changed = row.doc_id % 5 == 0 and (texts[row.doc_id] or "") != (texts[row.doc_id] or "").lower()
        assert (row.folded_root == row.root) != changed


def test_chosen_rows_have_the_same_proofs(documents):
    docs, rows = rows_of(documents)
    expected = plain_proofs(rows)
    found = prove(docs, chosen=F.col("doc_id").isin(0, 30, 33, 2001, 3002)).collect()
    assert {row.doc_id: row.proof for row in found} == {k: expected[k][3] for k in (0, 30, 33, 2001, 3002)}
    assert all(row.folded_root == row.root for row in found)


def test_only_underivable_nodes_are_fetched():
    import numpy as np
    assert missing_nodes(np.arange(40), 40) == []
    assert missing_nodes(np.arange(16, 32), 40) == [(1, 0), (1, 2)]
    assert missing_nodes(np.array([39]), 40) == [(0, k) for k in range(32, 39)] + [(1, 0), (1, 1)]


def test_one_row_repeated_rows_and_none(documents):
    one = prove(documents([(7, "a")])).collect()
    assert [(r.leaf, r.root, r.proof, r.folded_root) for r in one] == [(one[0].leaf, one[0].leaf, "", one[0].leaf)]
    twice = prove(documents([(7, "a"), (7, "a"), (None, "b")])).collect()
    assert len(twice) == 3 and all(row.folded_root == row.root for row in twice)
    assert prove(documents([])).count() == 0
