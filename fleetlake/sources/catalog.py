"""Registering landed lake tables in Spark's catalog, and reading them by name.

Each landed folder becomes an external Parquet table in one database, so it
can be queried with SQL.  Registering again is harmless, and registering a
lake at another place points the tables there; no table is ever dropped.
After new files land, ``refresh`` makes them visible to queries by name.
``crawl`` needs no table or column names: it finds both in the lake's files.
"""

from __future__ import annotations

import re

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, Feed
from fleetlake.streaming.tables import list_dirs

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"{name!r} is not a valid identifier (letters, digits, underscore)")
    return name


def register_tables(spark: SparkSession, database: str, locations: dict[str, str],
                    schemas: dict[str, str] | None = None, **options: str) -> list[str]:
    """Create ``database`` if absent and an external Parquet table per location.

    ``options`` are those of Spark's Parquet reader.
    """
    check_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for table, path in locations.items():
        check_identifier(table)
        full = f"{database}.{table}"
        if not spark.catalog.tableExists(full):
            kwargs = dict(options)
            if schemas and table in schemas:
                from pyspark.sql.types import StructType
                kwargs["schema"] = StructType.fromDDL(schemas[table])
            spark.catalog.createTable(full, path=path, source="parquet", **kwargs)
        elif spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} exists and is not an external table")
        else:
            place = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{place}'")
        spark.catalog.refreshTable(full)
        names.append(full)
    return names


def register_feeds(spark: SparkSession, database: str, lake_root: str,
                   feeds: tuple[Feed, ...] = FEEDS) -> list[str]:
    """Register ``data/<feed>_data`` under ``lake_root`` as ``<database>.<feed>_data``."""
    return register_tables(spark, database,
                           {f.table: f"{lake_root}/data/{f.table}" for f in feeds},
                           {f.table: f.declared for f in feeds})


def refresh(spark: SparkSession, names: list[str]) -> None:
    for n in names:
        spark.catalog.refreshTable(n)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM {name}")


def preview_table(spark: SparkSession, name: str, n: int = 10) -> DataFrame:
    """The sample query: any ``n`` rows of a registered table, through SQL."""
    return spark.sql(f"SELECT * FROM {name} LIMIT {int(n)}")


def crawl(spark: SparkSession, lake_root: str, database: str) -> list[str]:
    """Register every folder under ``<lake_root>/data`` and add columns that new files brought.

    Columns are never dropped or retyped, no file is touched, and a folder
    without files waits for the next crawl.  Returns the names of the tables.
    """
    found = {}
    for name, _ in list_dirs(spark, f"{lake_root}/data"):
        if name[0] not in "_.":
            try:
                found[name] = spark.read.parquet(f"{lake_root}/data/{name}", mergeSchema=True).schema
            except AnalysisException as e:
                if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
    names = register_tables(spark, database, {n: f"{lake_root}/data/{n}" for n in found}, mergeSchema="true")
    for full, schema in zip(names, found.values()):
        known = {c.lower() for c in spark.table(full).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name.lower() not in known]
        if new:
            spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({', '.join(new)})")
            spark.catalog.refreshTable(full)
    return names


def filled_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table and column: ``table_name``, ``column_name``, ``data_type``, ``filled``
    (rows with a value).  Each table is read once."""
    def one(full: str) -> DataFrame:
        table = spark.table(full)
        counts = table.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(table.schema)])
        return counts.select(F.inline(F.array(*[F.struct(
            F.lit(full.split(".")[-1]).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("filled"))
            for i, f in enumerate(table.schema)])))
    none = spark.createDataFrame([], "table_name string, column_name string, data_type string, filled long")
    return reduce(DataFrame.unionAll, map(one, names), none)
