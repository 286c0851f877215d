"""Text statistics against plain counts; outliers on labelled documents."""

import re

from pyspark.sql import functions as F

from tillroll.llm.batches import read_table
from tillroll.llm.quality import chi_square_quantile, document_quality, judge_texts


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k]
                for k, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again,
            len(covered))


def test_statistics_equal_plain_counts(documents):
    texts = [
        None, "", " \n\t", "a b c a b c a", "é\x1cx y\x85z <|> ##", "one\none\n\none\n two\n two",
        "a a a a a", "x y z w x y z", "line \nline\nline ", "w" * 100_000, "to be " * 200,
    ]
    docs = documents(list(enumerate(texts))).withColumnRenamed("n_chars", "vector")
    found = {row.doc_id: row for row in judge_texts(docs).collect()}
    for k, text in enumerate(texts):
        assert tuple(found[k])[1:6] == plain(text), text
        assert found[k].base_failed and not found[k].kept


def test_junk_is_rejected_and_prose_kept(documents):
    # Made-up prose and symbol junk; a third language has one text only.
    prose = [(k, " ".join(f"word{(k * 31 + j * 7) % 997}" for j in range(80 + k)), "en", None)
             for k in range(60)]
    junk = [(100 + k, " ".join(f"w{j}k{k}***&&&" for j in range(90)), "en", None) for k in range(20)]
    alone = [(200, " ".join(f"wort{j}" for j in range(60)), None, "x")]
    found = judge_texts(documents([*prose, *junk, *alone, prose[0]])).collect()
    assert len(found) == 82
    assert all(row.kept == (not 100 <= row.doc_id < 200) for row in found)


def test_labelled_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    share = document_quality(spark, sf001).where("not base_failed").join(labels, "doc_id") \
        .groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(map(tuple, share))
    assert share[1] > 0.99
    assert share[0] < 0.05


def test_empty_table_and_quantile(documents):
    assert judge_texts(documents([])).count() == 0
    assert abs(chi_square_quantile(0.95, 4) - 9.488) < 0.05
