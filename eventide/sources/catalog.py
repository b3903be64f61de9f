"""Tables in a catalog, addressed by database and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet") -> str:
    """Register existing files as an external catalog table (no data is copied) and return its name.

    An external table of that name is pointed at ``path``; dropping an external table's entry leaves
    its files alone. A managed table of that name is never replaced.
    """
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists as a managed table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    return name


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Make ``database`` current and read ``table`` by its name in that database.

    The name is qualified so that a temporary view of the same name cannot shadow the table. The
    session's previous database is restored once the table is resolved.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        df = spark.table(f"{spark.catalog.currentDatabase()}.{table}")
        df.schema
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return df
