"""Connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """Every linked ``member`` but the smallest of its group, and that smallest one as
    ``first``, for links of columns ``a`` and ``b``. Members can be of any ordered type.

    Each round points all neighbours of a member at the smallest one among them, first the
    larger neighbours and then the smaller, until nothing changes. A group then needs few
    rounds, however long its chains are.
    """

    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least")) \
            .withColumn("least", F.least("a", "least"))
        moved = edges.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")) \
                .unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a > b").distinct()

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.where("a > b").distinct(), "links")
    before = digest(edges)
    while before[0]:
        edges = materialize(stars(stars(edges, larger=True), larger=False), "links")
        if (after := digest(edges)) == before:
            break
        before = after
    return edges.select(F.col("a").alias("member"), F.col("b").alias("first"))
