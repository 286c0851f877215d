"""Quality rules: texts whose statistics lie far from those of their own kind.

Every text gets a vector of transformed statistics. For each language and source the
centre and spread of these vectors are estimated by the minimum covariance
determinant: the half of the texts whose covariance is smallest, found by
repeatedly taking the half nearest to the last estimate. Texts beyond a Mahalanobis
distance from the centre are rejected; junk cannot shift the estimate while it is
less than half of a group.
"""

from __future__ import annotations

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table, text_or_empty
from tillroll.session import materialize

#: Fewest words of a kept text, and its largest percentage of repeated words.
FEWEST_WORDS, MOST_REPEATED = 50, 50
#: The vector's parts, each with the spread that short texts show by chance alone;
#: it is added to the estimated one, so constant statistics reject nothing by a hair.
NOISE = {"word_length": 0.06, "symbols": 0.08, "repeated_words": 0.15, "repeated_lines": 0.2}
#: Share of a clean, normally distributed group that lies beyond the cut-off.
BEYOND = 1e-6
#: Most refinements of the estimate; it mostly settles after four to eight.
STEPS = 12

_SYMBOLS = b"#*$%&|<>"
_SPACES = " \t\n\r\x0b\x0c"


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def statistics(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, repeated words, and lines."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - sum(map(text.count, _SPACES)),
        len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
        _repeated_words(words), len(lines),
    )


def text_statistics(
    docs: DataFrame, columns: list[str], text_column: str = "text",
) -> DataFrame:
    """The named columns with the statistics of the text; a null text has no words."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    kinds = {field.name: field.dataType.simpleString() for field in docs.schema}
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in columns] + [f"{n} long" for n in names])

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(
            [statistics(text) for text in text_or_empty(batch[text_column])], columns=names)
        return pd.concat([batch[columns].reset_index(drop=True), found], axis=1)

    return map_rows(docs, list(dict.fromkeys([*columns, text_column])), schema, convert)


def chi_square_quantile(share: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation of the chi-square quantile."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * math.sqrt(spread)) ** 3


def _chi_square_share(value: float, freedom: int) -> float:
    spread = 2 / (9 * freedom)
    return NormalDist().cdf(((value / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def _distance(parts: int) -> Column:
    """Squared Mahalanobis distance of ``vector`` from ``centre`` under ``inverse``."""
    away = [F.col("vector")[i] - F.col("centre")[i] for i in range(parts)]
    return sum(
        away[i] * away[j] * F.col("inverse")[i * parts + j]
        for i in range(parts) for j in range(parts)
    )


def fit_groups(vectors: DataFrame, keys: list[str], noise: list[float]) -> DataFrame:
    """Centre and inverse covariance of ``vector`` for each group of the keys.

    One row for each group: ``keys``, ``centre``, ``inverse``. ``vectors`` should be a
    stored table, as it is read again for every refinement. Null keys form groups.
    """
    parts, half = len(noise), 0.5
    floor = np.square(noise)
    # The nearest half has less spread than the whole of a normal distribution.
    scale = half / _chi_square_share(chi_square_quantile(half, parts), parts + 2)
    same = [F.col(f"v.{key}").eqNullSafe(F.col(f"g.{key}")) for key in keys]

    medians = F.array(*[F.percentile_approx(F.col("vector")[i], 0.5) for i in range(parts)])
    start = F.array(*[
        F.lit(float(1 / floor[i]) if i == j else 0.0) for i in range(parts) for j in range(parts)
    ])
    groups = materialize(vectors.groupBy(*keys).agg(medians.alias("centre")).select(
        *keys, "centre", start.alias("inverse"), F.lit(math.inf).alias("size")), "quality")

    def invert(batch: pd.DataFrame) -> pd.DataFrame:
        centres, inverses, sizes = [], [], []
        for n, sums, products in zip(batch["n"], batch["sums"], batch["products"], strict=True):
            mean = np.array(sums) / n
            spread = np.array(products).reshape(parts, parts) / n - np.outer(mean, mean)
            spread = scale * spread + np.diag(floor)
            centres.append(mean)
            inverses.append(np.linalg.inv(spread).ravel())
            sizes.append(np.linalg.slogdet(spread)[1])
        return batch[keys].assign(centre=centres, inverse=inverses, size=sizes)

    for _ in range(STEPS):
        measured = vectors.alias("v").join(groups.alias("g"), same) \
            .select(*[f"v.{key}" for key in keys], "vector", _distance(parts).alias("away"))
        limits = measured.groupBy(*keys).agg(F.percentile_approx("away", half).alias("limit"))
        nearest = measured.alias("v").join(limits.alias("g"), same) \
            .where("away <= limit").select(*[f"v.{key}" for key in keys], "vector")
        sums = nearest.groupBy(*keys).agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(F.col("vector")[i]) for i in range(parts)]).alias("sums"),
            F.array(*[
                F.sum(F.col("vector")[i] * F.col("vector")[j])
                for i in range(parts) for j in range(parts)
            ]).alias("products"),
        )
        after = materialize(map_rows(
            sums, [*keys, "n", "sums", "products"], groups.select(
                *keys, "centre", "inverse", "size").schema, invert), "quality")
        change = after.alias("v").join(groups.alias("g"), same) \
            .agg(F.max(F.abs(F.col("v.size") - F.col("g.size")))).first()[0]
        groups = after
        if change is None or change < 0.01:
            break
    return groups.drop("size")


def judge_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    keys: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Statistics of every text and whether it is kept.

    ``base_failed`` marks texts with too few words or too many repeated ones; they
    take no part in the estimates. ``kept`` is false for these and for outliers of
    their group. Null and empty texts have no words and fail. Null languages and
    sources are groups of their own; a text alone in its group is its own centre and
    is kept. Repeated ids stay row by row; an empty table gives an empty result.
    """
    columns = [id_column, *keys]
    found = text_statistics(docs, columns, text_column)
    words = F.greatest("n_words", F.lit(1))
    vector = F.array(
        F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = materialize(
        found.withColumns({"base_failed": failed, "vector": vector}), "quality")
    groups = fit_groups(found.where(~F.col("base_failed")), list(keys), list(NOISE.values()))
    limit = chi_square_quantile(1 - BEYOND, len(NOISE))
    same = [F.col(f"v.{key}").eqNullSafe(F.col(f"g.{key}")) for key in keys]
    away = F.when(~F.col("base_failed"), _distance(len(NOISE)))
    return found.alias("v").join(groups.alias("g"), same, "left").select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.coalesce(away <= limit, F.lit(False)).alias("kept"),
        away.alias("distance"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, each against its own language and source."""
    return judge_texts(read_table(spark, folder, "documents"))
