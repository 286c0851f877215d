"""Row-local cleaning steps shared by the table cleaners.

Each step is a plain ``DataFrame -> DataFrame`` (or ``Column``) function that
takes its columns, tokens and mappings as arguments. None of them shuffles:
cleaning a table is a single map-only stage that Catalyst fuses into one
generated function.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nullify_sentinels(df: DataFrame, tokens: Sequence[str], columns: Iterable[str]) -> DataFrame:
    """Null every cell of ``columns`` that equals one of ``tokens`` exactly.

    Matching is case- and space-sensitive: ``' NULL'`` and ``'null'`` stay text.
    """
    cols = list(columns)
    return df.withColumns({c: F.when(F.col(c).isin(*tokens), F.lit(None).cast("string"))
                           .otherwise(F.col(c)) for c in cols})


def all_null(columns: Iterable[str]) -> Column:
    """True when every one of ``columns`` is null."""
    cond = None
    for c in columns:
        term = F.col(c).isNull()
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def any_null(columns: Iterable[str]) -> Column:
    """True when at least one of ``columns`` is null."""
    cond = None
    for c in columns:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def drop_empty_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows whose ``columns`` are all null (row ids do not count)."""
    return df.where(~all_null(columns))


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.where(~any_null(columns))


def drop_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns that exist; artefact columns are optional."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def split_fused(df: DataFrame, fused: str, left: str, right: str, right_width: int) -> DataFrame:
    """Where ``fused`` is set, its last ``right_width`` characters replace ``right``
    and the rest, trimmed, replaces ``left``. ``fused`` is dropped."""
    value = F.col(fused)
    head = F.trim(value.substr(F.lit(1), F.length(value) - F.lit(right_width)))
    tail = F.expr(f"right(`{fused}`, {right_width})")
    out = df.withColumns({
        left: F.when(value.isNotNull(), head).otherwise(F.col(left)),
        right: F.when(value.isNotNull(), tail).otherwise(F.col(right)),
    })
    return out.drop(fused)


def strict_cast(col: Column | str, to_type: str, what: str,
                pattern: str | None = None, lenient: bool = False) -> Column:
    """Cast text to ``to_type``; null stays null and anything else must convert.

    A value that does not fit ``pattern`` (when given) or does not convert
    (including values out of the type's range) fails the job with an error
    naming ``what`` -- or becomes null when ``lenient``. Works the same whether
    or not ANSI mode is on.
    """
    value = F.col(col) if isinstance(col, str) else col
    converted = value.try_cast(to_type)
    if pattern is not None:
        converted = F.when(value.rlike(pattern), converted)
    if lenient:
        return F.when(value.isNotNull(), converted)
    failure = F.raise_error(F.concat(F.lit(f"cannot read {what} as {to_type}: "), value))
    return F.when(value.isNull(), F.lit(None).cast(to_type)) \
        .otherwise(F.coalesce(converted, failure.cast(to_type)))
