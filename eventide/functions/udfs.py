"""User-defined functions registered by name: scalar, table and aggregate.

Spark SQL resolves function names case-insensitively, so ``IdLength`` and ``idlength`` name the same
function. The scalar and table functions here are SQL functions, which stay inside the JVM and its
generated code. The aggregate is declared as built-in partial aggregates plus a finishing expression,
so Spark merges partial results across tasks before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sequence import KeyedBlocks, running

ID_LENGTH_SQL = "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)"

# Cut at each '_', dropping trailing empty pieces and keeping the others.
SPLIT_PIECES_SQL = """CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS TABLE (pos INT, word STRING)
RETURN SELECT CAST(p + 1 AS INT), w FROM (
  SELECT posexplode(
    CASE WHEN regexp_replace(s, '_+$', '') = '' AND s <> '' THEN CAST(array() AS ARRAY<STRING>)
         ELSE split(regexp_replace(s, '_+$', ''), '_') END) AS (p, w))"""


def register_id_length(spark: SparkSession, name: str = "IdLength") -> str:
    """Register a scalar function giving the number of Unicode code points of a string."""
    spark.sql(ID_LENGTH_SQL.format(name=name))
    return name


def register_split_pieces(spark: SparkSession, name: str = "SplitPieces") -> str:
    """Register a table function returning ``(pos, word)`` for each underscore-separated piece."""
    spark.sql(SPLIT_PIECES_SQL.format(name=name))
    return name


@dataclass(frozen=True)
class ColumnAggregate:
    """An aggregate written as an accumulator of built-in aggregates and a finishing expression.

    ``parts`` maps accumulator field names to aggregate Columns; ``finish`` builds the result from
    those fields. Spark computes the parts partially in every task and merges them after the shuffle,
    which is what makes the aggregate mergeable.
    """

    parts: dict[str, Column]
    finish: object

    def apply(self, grouped, name: str) -> DataFrame:
        acc = grouped.agg(*[c.alias(f"_acc_{k}") for k, c in self.parts.items()])
        fields = {k: F.col(f"_acc_{k}") for k in self.parts}
        return acc.withColumn(name, self.finish(fields)).drop(*[f"_acc_{k}" for k in self.parts])


@dataclass(frozen=True)
class TableAggregate:
    """An aggregate with many result rows per key: one for each unbroken run of rows that belong together.

    ``member`` says which rows belong to a run; any other row of the key ends it. ``fields`` maps the
    result's column names to aggregate Columns over the run's rows. Runs are numbered by a running count of
    the other rows and then grouped, so neither a key nor a run has to fit into one task.
    """

    member: Column
    fields: dict[str, Column]

    def apply(self, rows: KeyedBlocks, order: list[Column]) -> DataFrame:
        """One row per run of each key, with the rows of a key taken in ``order``."""
        member = F.coalesce(self.member, F.lit(False))
        numbered = running(rows, order, [("_run", "sum", F.when(member, 0).otherwise(1).cast("long"))])
        runs = numbered.where(member).groupBy(rows.key, "_run")
        return runs.agg(*[c.alias(k) for k, c in self.fields.items()]).drop("_run")


def mean_of(col: str) -> ColumnAggregate:
    """Mean from a 64-bit sum and a count of non-null values."""
    return ColumnAggregate(
        parts={"sum": F.sum(F.col(col).cast("long")), "count": F.count(col)},
        finish=lambda f: F.when(f["count"] > 0, f["sum"].cast("double") / f["count"]),
    )
