"""Language identification with multinomial naive Bayes over character n-grams.

N-grams of one to four characters are hashed to a fixed number of buckets. The
model is one matrix of log probabilities, buckets by languages, shared with all
tasks; texts are scored in numpy by summing the rows of their n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table, text_or_empty

#: Language of texts that are null or hold no letter.
UNDETERMINED = "und"
#: Hash buckets for n-grams, as a power of two.
BUCKET_BITS = 16
#: Longest n-gram, in characters.
LONGEST = 4
#: Texts per language that the model is fitted on, about.
TEXTS_PER_LANGUAGE = 1500
#: Characters hashed at once, which bounds the memory of a task.
PIECE = 1 << 18

_LETTER = regex.compile(r"\p{L}")
_ODD = np.uint32(0x9E3779B1)


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of the text in lower case, with a space at either end.
    Characters below U+0080 other than letters count as spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    codes = np.where((codes < 0x80) & ((codes < 0x61) | (codes > 0x7A)), 0x20, codes)
    codes = codes.astype(np.uint32)
    found, value = [], np.zeros(len(codes), np.uint32)
    for length in range(1, min(LONGEST, len(codes)) + 1):
        value = (value[:len(codes) - length + 1] ^ codes[length - 1:]) * _ODD
        value ^= value >> np.uint32(15)
        found.append(value >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def pieces(text: str):
    """The text in parts of bounded length that overlap by an n-gram less one
    character, so that no n-gram inside the text is left out."""
    step = PIECE - LONGEST + 1
    for start in range(0, max(1, len(text) - LONGEST + 1), step):
        yield text[start:start + PIECE]


@dataclass
class LanguageModel:
    """Languages and the log probability of each bucket and language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        if not self.languages or not isinstance(text, str) or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        score = self.priors.copy()
        for piece in pieces(text):
            score += self.weights.take(gram_buckets(piece), axis=0).sum(axis=0, dtype=float)
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(score - score[best]).sum())


def fit_languages(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on the rows with a label, or on about ``texts_per_language`` of them for
    each label where there are more, chosen by a hash of the id. Rows without text
    or label are left out; without any other row no language is known."""
    labelled = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    # One row for each language.
    sizes = {row[0]: row[1] for row in labelled.groupBy(label_column).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((1 << BUCKET_BITS, 0), np.float32))
    languages = sorted(sizes)
    place = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000
    taken = F.lit(False)
    for language, size in sizes.items():
        taken |= (F.col(label_column) == language) & (place < texts_per_language / size)

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        counts = []
        for language, texts in batch.groupby(label_column)[text_column]:
            total = np.zeros(1 << BUCKET_BITS, np.int64)
            for text in texts:
                for piece in pieces(text):
                    total += np.bincount(gram_buckets(piece), minlength=1 << BUCKET_BITS)
            kept = total.nonzero()[0]
            counts.append(pd.DataFrame({"label": language, "bucket": kept, "n": total[kept]}))
        return pd.concat(counts)

    counted = map_rows(
        labelled.where(taken), [text_column, label_column],
        "label string, bucket int, n long", convert,
    )
    # At most one row for each language and bucket.
    summed = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones((1 << BUCKET_BITS, len(languages)))
    columns = summed["label"].map(languages.index).to_numpy(int)
    counts[summed["bucket"].to_numpy(int), columns] += summed["n"].to_numpy(float)
    share = np.array([sizes[language] for language in languages], float)
    return LanguageModel(
        languages, np.log(share / share.sum()), np.log(counts / counts.sum(axis=0)).astype("f4"),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The language (``lang_pred``) and its probability (``score``) for every text.

    Null texts and texts without a letter are ``und`` with score 0, as is every text
    if the model knows no language. On a tie the language first in the alphabet
    wins. Repeated ids stay row by row, an empty table gives an empty result, and
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        found = [shared.value.predict(text) for text in batch[text_column]]
        return pd.DataFrame({
            id_column: batch[id_column].to_numpy(),
            "lang_pred": [language for language, _ in found],
            "score": [score for _, score in found],
        })

    return map_rows(
        docs, [id_column, text_column], f"`{id_column}` long, lang_pred string, score double",
        convert,
    )


def held_out() -> F.Column:
    """Whether a document is kept from fitting: a quarter of them, by id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learnt from the labelled ones not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in a known language, with a null ``lang`` filled in."""
    model = fit_languages(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.predict(text)[0] for text in texts], dtype=object)

    found = docs.withColumn("_language", predict("text"))
    return found.where(F.col("_language") != UNDETERMINED) \
        .withColumn("lang", F.coalesce("lang", "_language")).drop("_language")
