"""Tables over delimited text files, declared with a fixed schema by the reader API or in SQL.

A declared table reads the same way in batch (``spark.read``) and on a stream (``spark.readStream``,
picking up files as they land). Rows from literal values use ``createDataFrame`` with the same kind
of explicit schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A table from literal rows with an explicit schema (no inference)."""
    return spark.createDataFrame(list(rows), schema)


def csv_table(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    line_sep: str | None = None,
    view: str | None = None,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read delimited files under ``path`` with ``schema``, a field separator and an optional line
    separator; register the result as a temporary view when ``view`` is given."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def declare_csv_view(spark: SparkSession, view: str, columns: str, path: str, sep: str = ",") -> DataFrame:
    """Declare a temporary view over delimited files in SQL, with its columns in the statement."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view} ({columns}) USING csv "
        f"OPTIONS (path '{path}', sep '{sep}', header 'false')"
    )
    return spark.table(view)
