"""Language identification: held-out accuracy and odd rows."""

from pyspark.sql import functions as F

from tillroll.llm import languages
from tillroll.llm.batches import read_table


def test_accuracy_on_documents_not_learnt_from(spark, sf001):
    found = languages.document_languages(spark, sf001)
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    share = found.where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_null_letterless_and_very_long_texts(documents):
    rows = [(k, "the cat and the dog", "en", "a") for k in range(5)]
    rows += [(k + 5, "der hund und die katze", "de", "a") for k in range(5)]
    model = languages.fit_languages(documents([*rows, (99, "xx", None, None), (98, None, "en", "a")]))
    assert model.languages == ["de", "en"]
    odd = [(1, None), (2, ""), (3, "12 !? ²"), (4, "the dog " * 200_000), (5, "und die"), (5, "und die")]
    docs = documents(odd).withColumnRenamed("n_chars", "score")
    found = sorted(tuple(r) for r in languages.identify_languages(docs, model).collect())
    assert [row[1] for row in found] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= row[2] <= 1 for row in found)
    kept = languages.keep_identified(documents([*rows, (20, None), (21, "...")]))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(10))


def test_no_labelled_rows(documents):
    model = languages.fit_languages(documents([(1, "abc", None, None)]))
    found = languages.identify_languages(documents([(1, "abc")]), model).collect()
    assert [tuple(row) for row in found] == [(1, "und", 0.0)]
    assert languages.identify_languages(documents([]), model).count() == 0


def test_pieces_cover_every_gram(monkeypatch):
    monkeypatch.setattr(languages, "PIECE", 10)
    text = "abcdefghijklmnopqrstuvwxyz"
    grams = {piece[k:k + 4] for piece in languages.pieces(text) for k in range(len(piece) - 3)}
    assert grams == {text[k:k + 4] for k in range(23)}
