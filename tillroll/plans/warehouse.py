"""Load jobs: landing raw sources unchanged, and building the star schema.

Both jobs write every table as a new version and then publish it under its
name, so a rerun -- including one after a stop part way -- leaves the same
tables, and readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.operators import integrity
from tillroll.plans import reports
from tillroll.plans.star import Star
from tillroll.session import shared_dir
from tillroll.sources.tables import publish_table, write_versions

# Raw landing table for each source.
LANDED_TABLES = {
    S.USERS: "legacy_users",
    S.CARDS: "legacy_card_details",
    S.STORES: "legacy_store_details",
    S.PRODUCTS: "legacy_products",
    S.ORDERS: "legacy_orders",
    S.DATES: "legacy_dates",
}

# Tables the star-schema checks are published to.
FINDING_TABLES = ("star_cell_findings", "star_key_findings", "star_orphan_findings")

def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, gathered in one job (Parquet row counts come from the
    file footers)."""
    return integrity.union_all(
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items())


def default_base(spark: SparkSession, layer: str) -> str:
    """Where a layer's tables live when no folder is given: below the
    cluster's shared folder."""
    return f"{shared_dir(spark)}/tillroll/{layer}"


def land_raw(spark: SparkSession, sources: dict[str, DataFrame],
             base_dir: str | None = None) -> DataFrame:
    """Copy each source, uncleaned, into its raw table (replacing earlier
    copies). ``sources`` maps raw source names to frames read with declared
    schemas. Returns the rows written per table."""
    base = base_dir or default_base(spark, "raw")
    paths = write_versions({table: sources[source] for source, table in LANDED_TABLES.items()},
                           base)
    return row_counts({table: publish_table(spark, table, path) for table, path in paths.items()})


def build_star(spark: SparkSession, star: Star, base_dir: str | None = None) -> DataFrame:
    """Clean, conform, check and publish the six star-schema tables.

    Each cleaned table is conformed to its declared columns and types and
    written as a new version. The cell, primary-key and foreign-key checks
    then run on the written files (cheap reads, no re-cleaning) and are
    published as finding tables; findings neither stop the load nor remove
    rows. Finally the six tables are published under their names. Returns the
    rows per star table.
    """
    base = base_dir or default_base(spark, "star")
    tables = star.tables()
    staged = write_versions({spec.name: integrity.conform(tables[spec.name], spec)
                             for spec in S.STAR_TABLES}, base)
    written = {name: spark.read.parquet(path) for name, path in staged.items()}

    findings = integrity.star_checks(written, S.STAR_TABLES, S.FOREIGN_KEYS, S.FACT.name)
    finding_paths = write_versions(dict(zip(FINDING_TABLES, findings)), base)
    for name, path in finding_paths.items():
        publish_table(spark, name, path)

    published = {spec.name: publish_table(spark, spec.name, staged[spec.name])
                 for spec in S.STAR_TABLES}
    return row_counts(published)


def build_warehouse(spark: SparkSession, folder: str, base_dir: str | None = None) -> DataFrame:
    """Build the star schema from the raw tables landed below ``folder``."""
    return build_star(spark, Star(spark, folder), base_dir)


def publish_sales_reports(spark: SparkSession, folder: str, base_dir: str | None = None) -> DataFrame:
    """Build the star schema and publish the nine sales reports as tables of their names.

    The reports read the written star tables, so nothing is cleaned twice. All of them are
    written before the first is published. Returns the rows of each report.
    """
    build_warehouse(spark, folder, base_dir and f"{base_dir}/star")
    stores, products, orders, dates = (
        spark.table(spec.name) for spec in (S.DIM_STORES, S.DIM_PRODUCTS, S.FACT, S.DIM_DATES))
    found = {
        "stores_by_country": reports.stores_by_country(stores),
        "top_localities": reports.top_localities(stores),
        "sales_by_month": reports.sales_by_month(orders, dates, products),
        "online_vs_offline": reports.online_vs_offline(orders, stores),
        "sales_share_by_store_type": reports.sales_share_by_store_type(orders, stores, products),
        "top_year_months": reports.top_year_months(orders, dates, products),
        "staff_by_country": reports.staff_by_country(stores),
        "country_store_type_sales": reports.country_store_type_sales(orders, stores, products),
        "avg_time_between_sales": reports.avg_time_between_sales(dates),
    }
    paths = write_versions(found, f"{base_dir}/reports" if base_dir else default_base(spark, "reports"))
    published = {name: publish_table(spark, name, path) for name, path in paths.items()}
    return row_counts(published).withColumnRenamed("table_name", "report_name")


def load_keyed_star(spark: SparkSession, star: Star, base_dir: str | None = None) -> DataFrame:
    """Publish the six star tables with only the rows that keep their keys valid.

    Dimension rows without a key, or with the key of a later row, and order lines that
    refer to no dimension row are set aside: they go, whole and with their outcome, to
    ``<table>_set_aside``. Joining a dimension therefore never multiplies order lines.
    The tables replace those of :func:`build_star`. Returns ``table_name``, ``row_id``
    and ``outcome`` of every cleaned row.
    """
    base, tables = base_dir or default_base(spark, "star"), star.tables()
    paths: dict[str, str] = {}
    judged: dict[str, DataFrame] = {}

    def write(outcomes: dict[str, DataFrame]) -> None:
        written = write_versions(outcomes, base, by="outcome")
        paths.update(written)
        # With its schema, because a table without rows has no files.
        judged.update({name: spark.read.schema(outcomes[name].schema).parquet(path) for name, path in written.items()})

    write({spec.name: integrity.key_outcomes(tables[spec.name], spec.key) for spec in S.DIMENSIONS})
    held = {key: judged[spec.name].where("outcome = 'loaded'") for key, spec in S.FOREIGN_KEYS}
    write({S.FACT.name: integrity.reference_outcomes(tables[S.FACT.name], held)})

    # The loaded rows of each table already have a folder of their own, unless there are none.
    loaded = {name: df.where("outcome = 'loaded'").drop("outcome") for name, df in judged.items()}
    parts = {name: df for name, df in loaded.items() if df.isEmpty()}
    parts |= {f"{name}_set_aside": df.where("outcome != 'loaded'") for name, df in judged.items()}
    for name, path in ({name: f"{path}/outcome=loaded" for name, path in paths.items()} | write_versions(parts, base)).items():
        publish_table(spark, name, path)
    return integrity.union_all(
        df.select(F.lit(name).alias("table_name"), F.col("index").alias("row_id"), "outcome")
        for name, df in judged.items())
