"""Raw text lines turned into typed records, with invalid lines set aside.

Lines come from files (``spark.read.text``), landing folders (``spark.readStream.text``) or message
topics. Parsing uses ``split``, a strict integer pattern and ``try_cast``, all JVM-side expressions, so
a bad line becomes a rejected row instead of a failed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A base-10 integer: digits with an optional leading minus, nothing else, not even a line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"

SENSOR_SCHEMA = "id string, ts long, vc int"
BEHAVIOR_SCHEMA = "user_id long, item_id long, category_id int, behavior string, ts long"


def read_lines(spark: SparkSession, path: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """One row per line of the files under ``path`` (column ``value``)."""
    if streaming:
        reader = spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.text(path)
    return spark.read.text(path)


def strict_int(piece: Column, type_name: str) -> Column:
    """``piece`` as ``type_name`` when it is a plain base-10 integer that fits, else null."""
    return F.when(piece.rlike(INTEGER_PATTERN), piece.try_cast(type_name))


def _pieces(line: Column) -> Column:
    return F.split(line, ",", -1)


def parse_sensor_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``id,ts,vc`` lines into valid readings and rejected lines.

    A line is valid with at least three comma-separated pieces whose second is a long and third an
    int; further pieces (as after a trailing comma) are ignored and the id is kept as written.
    """
    p = _pieces(F.col(line))
    ts = strict_int(F.try_element_at(p, F.lit(2)), "bigint")
    vc = strict_int(F.try_element_at(p, F.lit(3)), "int")
    ok = (F.size(p) >= 3) & ts.isNotNull() & vc.isNotNull()
    tagged = lines.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rest = [c for c in lines.columns if c != line]
    valid = tagged.where("_ok").select(*rest, F.element_at(p, 1).alias("id"), ts.alias("ts"), vc.alias("vc"))
    rejected = tagged.where(~F.col("_ok")).drop("_ok")
    return valid, rejected


def parse_behavior_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``user_id,item_id,category_id,behavior,ts`` lines into valid records and rejected lines.

    Pieces 1, 2 and 5 must be longs and piece 3 an int (an empty piece is invalid); the behaviour is kept
    exactly as written.
    """
    p = _pieces(F.col(line))
    at = lambda i: F.try_element_at(p, F.lit(i))
    user_id, item_id = strict_int(at(1), "bigint"), strict_int(at(2), "bigint")
    category_id, ts = strict_int(at(3), "int"), strict_int(at(5), "bigint")
    ok = (F.size(p) >= 5) & user_id.isNotNull() & item_id.isNotNull() & category_id.isNotNull() & ts.isNotNull()
    tagged = lines.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rest = [c for c in lines.columns if c != line]
    valid = tagged.where("_ok").select(
        *rest,
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        category_id.alias("category_id"),
        F.element_at(p, 4).alias("behavior"),
        ts.alias("ts"),
    )
    rejected = tagged.where(~F.col("_ok")).drop("_ok")
    return valid, rejected


def land_parsed(valid: DataFrame, rejected: DataFrame, table: str, rejects_table: str, mode: str = "append") -> None:
    """Write valid rows to a named table and rejected lines to a quarantine table."""
    valid.write.mode(mode).saveAsTable(table)
    rejected.write.mode(mode).saveAsTable(rejects_table)


def words(line: Column) -> Column:
    """Words of a line cut at each single space; empty pieces are not words."""
    return F.filter(F.split(line, " ", -1), lambda w: w != "")
