"""Suffix arrays and the removal of repeated strings against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import repeated_strings
from tillroll.llm.suffix_arrays import suffix_array


@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 4))
def test_suffix_array_is_sorted(part, times):
    text = part * times
    expected = sorted(range(len(text)), key=lambda at: text[at:])
    assert suffix_array(np.array(text)).tolist() == expected


def plain(texts, length=100):
    """Removed bytes of each text, by looking every string up in a set."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - length + 1):
            if raw[at:at + length] in seen:
                gone[at:at + length] = [True] * length
            seen.add(raw[at:at + length])
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        kept = bytes(byte for byte, g in zip(raw, gone, strict=True) if not g)
        result[doc_id] = (len(raw), sum(gone), runs, None if text is None else kept)
    return result


def made_up_texts():
    """Random texts that share passages, have small edits, repeat themselves or are odd."""
    random.seed(11)
    letters = "abcdé  \n"
    prose = ["".join(random.choices(letters, k=900)) for _ in range(12)]
    texts = {k: text for k, text in enumerate(prose)}
    for k in range(40):
        one, two = random.choice(prose), random.choice(prose)
        at, to = random.randrange(700), random.randrange(100, 900)
        texts[100 + k] = random.choice(letters) * (k % 3) + one[at:to] + "#" + two[:to] + two[at:]
    for k, text in enumerate(["a" * 700, "ab" * 300, "x" + "ab" * 200, prose[0], prose[0][:99],
                              prose[1][:300], "", None, "a" * 99, "a" * 100, "é" * 150]):
        texts[50 + k] = text
    return texts


@pytest.mark.parametrize("small", [False, True])
def test_removal_equals_brute_force(documents, monkeypatch, small):
    if small:  # Many blocks, shards and wide parts.
        monkeypatch.setattr(repeated_strings, "BLOCK", 500)
        monkeypatch.setattr(repeated_strings, "SHARD", 400)
        monkeypatch.setattr(repeated_strings, "WIDE", 600)
    texts = made_up_texts()
    docs = documents(list(texts.items())).withColumnRenamed("n_chars", "kept")
    kept = repeated_strings.cut_repeats(docs.repartition(3)).collect()
    found = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans,
                          None if row.kept is None else bytes(row.kept)) for row in kept}
    expected = plain(texts)
    assert len(kept) == len(texts)
    assert {k for k in expected if found[k] != expected[k]} == set()


def test_rows_repeated_in_full_keep_their_text(documents):
    text = " ".join(str(k) for k in range(200))
    rows = repeated_strings.cut_repeats(documents([(1, text), (1, text), (2, text + "!")])).collect()
    assert sorted((row.doc_id, row.n_removed) for row in rows) == [
        (1, 0), (1, 0), (2, len(text))]
    assert repeated_strings.cut_repeats(documents([])).count() == 0


def test_cut_documents_keep_their_other_columns(documents):
    from pyspark.sql import functions as F

    rng = random.Random(1)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=260))
    docs = documents([(1, text), (2, "Own words " + text), (3, None), (4, ""), (5, text[:220])])
    docs = docs.withColumn("mended", F.lit("m")).withColumn("id", F.lit(9)).withColumn("change", F.lit("c"))
    kept = repeated_strings.keep_first_strings(docs)
    assert kept.columns == docs.columns
    rows = {row.doc_id: row for row in kept.collect()}
    assert {k: row.text for k, row in rows.items()} == {1: rows[1].text, 2: "Own words ", 3: None, 4: ""}
    assert {(row.mended, row.id, row.change) for row in rows.values()} == {("m", 9, "c")}
    assert rows[2].n_chars == 10 and repeated_strings.keep_first_strings(documents([])).count() == 0
