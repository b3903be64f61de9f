"""How heavy keys are cut into blocks, and strict parsing of numbers and times."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.sequence import BLOCK, keyed_blocks
from eventide.sources.lines import strict_int


def test_a_stray_time_does_not_widen_blocks(spark):
    heavy = spark.range(50_000).selectExpr("'a' as k", "1777852800000 + id * 7 as ts")
    rows = heavy.union(spark.createDataFrame([("a", 0)], "k string, ts long"))
    sizes = keyed_blocks(rows, "k", F.floor(F.col("ts") / 60_000), hot_rows=1000, order=F.col("ts")).df.groupBy("k", BLOCK).count()
    assert sizes.agg(F.max("count")).first()[0] <= 2000


def test_many_heavy_keys_are_cut_like_few(spark):
    rows = spark.range(120_000).selectExpr("id % 2000 as k", "id as ts").union(spark.range(30).selectExpr("-1L - id", "id"))
    blocks = keyed_blocks(rows, "k", F.col("ts"), hot_rows=20, order=F.col("ts")).df.groupBy("k", BLOCK).count()
    assert blocks.agg(F.max("count")).first()[0] <= 40
    assert 2000 * 3 <= blocks.where("k >= 0").count() <= 2000 * 5
    assert blocks.where("k < 0").count() == 30


def test_integers_end_with_a_digit(spark):
    lines = spark.createDataFrame([("5\r",), ("5\n",), ("5",), ("-7",), ("",)], "s string")
    assert [r[0] for r in lines.select(strict_int(F.col("s"), "int")).collect()] == [None, None, 5, -7, None]
