"""Leaving out rows before they are shuffled for a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map of wanted ids. It takes 8 MB, however many ids there are.
PLACES = 1 << 26
#: Bits that Spark collects in one value.
BUCKET = 1 << 15


def narrow(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not in ``wanted``.

    Every wanted row stays. Others stay where their id falls on the same place as a wanted
    one, so a join has to follow. The more ids are wanted, the fewer rows are left out.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    buckets = wanted.select(place.alias("place")).groupBy(F.expr(f"place div {BUCKET}").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.col("place") % BUCKET).alias("bits")).collect()
    bits = np.zeros((PLACES // BUCKET, BUCKET // 8), np.uint8)
    for bucket, held in buckets:
        bits[bucket] = np.frombuffer(held, np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    def hit(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(sent.value[at >> 3] >> (at & 7) & 1 == 1)

    # Spark would move the join that follows ahead of a deterministic filter.
    return rows.where(F.pandas_udf(hit, "boolean").asNondeterministic()(place))
