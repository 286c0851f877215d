"""Named tables: replacing a table's contents, and reading database tables.

A table is replaced by writing the new contents to a fresh folder below the
table's base folder and then pointing the catalog entry at it. Readers see
either the old or the new contents, never a half-written mix, and nothing is
deleted: earlier versions stay on storage until a retention job removes them.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_version_path(base_dir: str, name: str) -> str:
    """A folder for a new version of table ``name`` that no one has written yet."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base_dir.rstrip('/')}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def publish_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point catalog table ``name`` at the Parquet files in ``path``.

    A table with the same columns stays readable throughout. One with other columns,
    or with files of its own that the catalog would delete with it, is kept under a
    new name, ``<name>_before_<id>``, and the name is free for a moment.
    """
    if spark.catalog.tableExists(name):
        same = spark.table(name).schema == spark.read.parquet(path).schema
        if same and spark.catalog.getTable(name).tableType == "EXTERNAL":
            location = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"ALTER TABLE `{name}` RENAME TO `{name}_before_{uuid.uuid4().hex[:12]}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def replace_table(df: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Write ``df`` as the whole new contents of table ``name`` and return the
    table as read back. Column names, order and types are kept."""
    path = new_version_path(base_dir, name)
    df.write.mode("errorifexists").parquet(path)
    return publish_table(df.sparkSession, name, path)


def write_versions(frames: dict[str, DataFrame], base_dir: str,
                   max_parallel: int = 8, by: str | None = None) -> dict[str, str]:
    """Write each frame as a new version of its table, as concurrent Spark jobs.

    Small tables then no longer wait for one another (or for a large one)
    with executors idle. With a column ``by``, the rows of each of its values go
    to a folder ``<by>=<value>`` of their own. Returns the folder written for each
    table; nothing is published yet.
    """
    paths = {name: new_version_path(base_dir, name) for name in frames}

    def write(name: str) -> None:
        frames[name].write.mode("errorifexists").parquet(paths[name], partitionBy=by)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        for done in [pool.submit(write, name) for name in frames]:
            done.result()
    return paths


def jdbc_ddl(schema: T.StructType) -> str:
    """A ``customSchema`` string declaring every column's type."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    id_col: str = "index", partitions: int = 16,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table in parallel ranges of its row id.

    The id's bounds are asked for once; Spark then issues ``partitions``
    range queries (every row is read exactly once: the first and last ranges
    are open-ended and nulls go to the first). Column types are declared,
    not inferred, and the columns come back in ``schema`` order.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f'SELECT MIN("{id_col}") AS lo, MAX("{id_col}") AS hi FROM {table}')
              .load().collect()[0])
    reader = (spark.read.format("jdbc").options(url=url, **props)
              .option("dbtable", table)
              .option("customSchema", jdbc_ddl(schema)))
    if bounds["lo"] is not None and bounds["hi"] is not None and bounds["hi"] > bounds["lo"]:
        reader = (reader.option("partitionColumn", id_col)
                  .option("lowerBound", int(bounds["lo"]))
                  .option("upperBound", int(bounds["hi"]) + 1)
                  .option("numPartitions", partitions))
    return reader.load().select(*[f.name for f in schema.fields])
