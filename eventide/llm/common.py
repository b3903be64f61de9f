"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from eventide.session import ensure_checkpoint_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read instead of a recomputation, and every
    later reader sees the same rows in the same files.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _as_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_columns(
    df: DataFrame, columns: list[str], fn: Callable[..., dict], schema: str | StructType, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Apply ``fn`` to Arrow batches of some columns.

    ``fn`` receives one Arrow array per name in ``columns`` and returns a dict with one list or array
    per field of ``schema``. The number of rows may differ from the input's, unless ``keep`` names
    columns to append unchanged.
    """
    if isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    df = df.select(*columns, *keep)
    schema = StructType([*schema, *df.schema[len(columns) :]])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(*batch.columns[: len(columns)]) | dict(zip(keep, batch.columns[len(columns) :]))
            yield pa.RecordBatch.from_arrays([_as_array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def with_carried(docs: DataFrame, id_col: str, text_col: str, carry: list[str] | None, also: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` as ``(id, text)``, the columns in ``also``, and ``carried`` with the columns named in ``carry``.

    A struct keeps carried columns apart from an operator's own, whatever their names are."""
    extra = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried")] if carry else []
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), *also, *extra)


def hashed_sample(
    docs: DataFrame, picked: DataFrame, rows: int, id_col: str, text_col: str, by: str | None = None
) -> DataFrame:
    """The documents of at most ``rows`` ids of ``picked``, taken by a hash of ``id``, as ``(id, text)``
    next to the other columns of ``picked``. With ``by``, the values of that column take turns, so that the sample
    holds rare ones too. Ids that ``picked`` holds more than once are left out, since it is
    open which document their columns belong to; if ``docs`` holds an id more than once, all its texts come.
    The chosen ids are few enough to broadcast, so the documents are scanned once and not shuffled; null texts
    are left out."""
    others = [F.first(c).alias(c) for c in picked.columns if c != "id"]
    single = picked.where("id is not null").groupBy("id").agg(*others, F.count("*").alias("_n")).where("_n = 1").drop("_n")
    order = [F.xxhash64("id"), F.col("id")]
    if by:
        turn = F.row_number().over(Window.partitionBy(by).orderBy(*order))
        single = single.withColumn("_turn", turn).where(F.col("_turn") <= rows)
        order = [F.col("_turn"), *order]
    chosen = single.orderBy(*order).limit(rows).drop("_turn")
    return with_carried(docs, id_col, text_col, None).join(F.broadcast(chosen), "id").where("text is not null")


def shared_id_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the column ``_key``, which tells the texts that share an id apart: 0 for an id that occurs
    once, and otherwise 31 bits of the text's hash."""
    ids = docs.select(F.col(f"`{id_col}`").alias("_shared"))
    shared = saved(ids.where("_shared is not null").groupBy("_shared").count().where("count > 1").select("_shared"), "shared-ids")
    key = F.when(F.col("_shared").isNull(), 0).otherwise(F.shiftrightunsigned(F.xxhash64(F.col(f"`{text_col}`")), 33))
    return docs.join(shared, F.col(f"`{id_col}`") == F.col("_shared"), "left").withColumn("_key", key).drop("_shared")
