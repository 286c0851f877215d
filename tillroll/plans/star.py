"""The cleaned star tables, built lazily from a folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas as S
from tillroll.plans import cleaners as C
from tillroll.sources.raw import read_raw


class RawTables:
    """The six raw source tables landed as Parquet below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def users(self) -> DataFrame:
        return self.read(S.USERS)

    @property
    def cards(self) -> DataFrame:
        return self.read(S.CARDS)

    @property
    def stores(self) -> DataFrame:
        return self.read(S.STORES)

    @property
    def products(self) -> DataFrame:
        return self.read(S.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(S.ORDERS)

    @property
    def dates(self) -> DataFrame:
        return self.read(S.DATES)


class Star:
    """The six cleaned star tables as lazy plans over the raw tables.

    Nothing is computed or cached here: each report composes the plans it
    needs and Catalyst prunes every scan to the columns the report reads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.raw = RawTables(spark, folder)

    @cached_property
    def users(self) -> DataFrame:
        return C.clean_users(self.raw.users)

    @cached_property
    def cards(self) -> DataFrame:
        return C.clean_cards(self.raw.cards)

    @cached_property
    def unnumbered_cards(self) -> DataFrame:
        """Cards without their positional id, for jobs that have no use for it."""
        return C.clean_cards(self.raw.cards, numbered=False)

    @cached_property
    def stores(self) -> DataFrame:
        return C.clean_stores(self.raw.stores)

    @cached_property
    def products(self) -> DataFrame:
        return C.clean_products(self.raw.products)

    @cached_property
    def orders(self) -> DataFrame:
        return C.clean_orders(self.raw.orders)

    @cached_property
    def dates(self) -> DataFrame:
        return C.clean_dates(self.raw.dates)

    def tables(self) -> dict[str, DataFrame]:
        """The star tables by their star-schema names."""
        return {
            S.DIM_USERS.name: self.users,
            S.DIM_CARDS.name: self.cards,
            S.DIM_STORES.name: self.stores,
            S.DIM_PRODUCTS.name: self.products,
            S.FACT.name: self.orders,
            S.DIM_DATES.name: self.dates,
        }

    def keyed_tables(self) -> dict[str, DataFrame]:
        """The star tables by name, with cards as they are before they are numbered."""
        return self.tables() | {S.DIM_CARDS.name: self.unnumbered_cards}
