"""Rolling aggregates: one output row per input row, in arrival order per key.

A rolling aggregate's batch form is a running window function (the trace); its last row per key equals
the grouped result. All of them are built on ``sequence.running`` so a heavy key is scanned in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import BLOCK, DEFAULT_HOT_ROWS, KeyedBlocks, keyed_blocks, running

# Arrival offsets per block when a heavy key is cut.
DEFAULT_BLOCK_ROWS = 1 << 20


def arrival_blocks(
    df: DataFrame,
    key: str = "id",
    seq: str = "seq",
    dedup: bool = True,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> KeyedBlocks:
    """Cluster rows by key for a scan in arrival (``seq``) order, dropping redelivered copies."""
    split = F.floor(F.col(seq) / F.lit(block_rows))
    return keyed_blocks(df, key, split, dedup_on=seq if dedup else None, hot_rows=hot_rows, order=F.col(seq))


def running_aggregates(
    df: DataFrame, specs: list[tuple[str, str, Column]], key: str = "id", seq: str = "seq", **blocking
) -> DataFrame:
    kb = arrival_blocks(df, key, seq, **blocking)
    return running(kb, [F.col(seq)], specs).drop(BLOCK)


def running_sum(df: DataFrame, key="id", value="vc", seq="seq", out="running_vc", **blocking) -> DataFrame:
    """Sum of ``value`` over the key's rows so far; nulls skipped, null while all are null.

    On a stream in update mode, each micro-batch gives the new sum of every key that it changes, next to
    the largest ``seq`` that the sum covers.
    """
    if df.isStreaming:
        sums = df.dropDuplicates([seq]).groupBy(key).agg(F.max(seq).alias(seq), F.sum(F.col(value).cast("long")).alias(out))
        return sums.select(seq, key, out)
    res = running_aggregates(df, [(out, "sum", F.col(value).cast("long"))], key, seq, **blocking)
    return res.select(seq, key, out)


def running_count(df: DataFrame, key="id", seq="seq", out="n", **blocking) -> DataFrame:
    res = running_aggregates(df, [(out, "count", F.lit(1))], key, seq, **blocking)
    return res.select(seq, key, F.col(out).cast("long").alias(out))


def running_avg(df: DataFrame, key="id", value="vc", seq="seq", out="avg_vc", **blocking) -> DataFrame:
    """Mean of the key's non-null values so far, emitted for each row with a value."""
    rows = df.where(F.col(value).isNotNull())
    res = running_aggregates(
        rows, [("_s", "sum", F.col(value).cast("long")), ("_c", "count", F.col(value))], key, seq, **blocking
    )
    return res.select(seq, key, (F.col("_s").cast("double") / F.col("_c")).alias(out))


def running_max(df: DataFrame, key="id", value="vc", seq="seq", ts="ts", **blocking) -> DataFrame:
    """Largest value so far; the time field stays the one of the key's first row."""
    res = running_aggregates(
        df, [("max_vc", "max", F.col(value)), ("first_ts", "first", F.col(ts))], key, seq, **blocking
    )
    return res.select(seq, key, "first_ts", "max_vc")


def running_max_by(df: DataFrame, key="id", value="vc", seq="seq", ts="ts", latest_on_tie=True, **blocking) -> DataFrame:
    """The whole row holding the largest value so far; on a tie the latest (or earliest) such row."""
    tie = F.col(seq) if latest_on_tie else -F.col(seq)
    best = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), tie.alias("o"), F.col(seq).alias("s"), F.col(ts).alias("t")))
    res = running_aggregates(df, [("_best", "max", best)], key, seq, **blocking)
    return res.select(
        seq,
        key,
        F.col("_best.s").alias("max_seq"),
        F.col("_best.t").alias("max_ts"),
        F.col("_best.v").alias("max_vc"),
    )


def running_reduce(df: DataFrame, key="id", value="vc", seq="seq", ts="ts", **blocking) -> DataFrame:
    """Rolling fold keeping the first time and summing the values."""
    res = running_aggregates(
        df, [("first_ts", "first", F.col(ts)), ("sum_vc", "sum", F.col(value).cast("long"))], key, seq, **blocking
    )
    return res.select(seq, key, "first_ts", "sum_vc")


def retract_changelog(df: DataFrame, key="id", value="vc", seq="seq", **blocking) -> DataFrame:
    """Changelog of a running sum: a first row adds its sum; every later row retracts the old sum and
    adds the new one, even when they are equal. Null values count as 0."""
    v = F.coalesce(F.col(value).cast("long"), F.lit(0))
    res = running_aggregates(df, [("_sum", "sum", v), ("_n", "count", F.lit(1))], key, seq, **blocking)
    prev = F.col("_sum") - v
    changes = F.when(
        F.col("_n") == 1,
        F.array(F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"), F.col("_sum").alias("vc_sum"))),
    ).otherwise(
        F.array(
            F.struct(F.lit(1).alias("step"), F.lit(False).alias("is_add"), prev.alias("vc_sum")),
            F.struct(F.lit(2).alias("step"), F.lit(True).alias("is_add"), F.col("_sum").alias("vc_sum")),
        )
    )
    return res.select(seq, key, F.inline(changes))


def group_agg(df: DataFrame, key="id", value="vc", seq="seq") -> DataFrame:
    """Sum of values and number of distinct deliveries per key (the final of the rolling forms).

    Partial aggregation before the shuffle keeps a heavy key cheap; on a stream the same expression
    runs in update mode (its de-duplication state then grows with the distinct offsets seen).
    """
    rows = df.dropDuplicates([seq]) if df.isStreaming else df.distinct()
    return rows.groupBy(key).agg(
        F.sum(F.col(value).cast("long")).alias("vc_sum"), F.count(F.lit(1)).alias("readings")
    )


def top_n_per_key(df: DataFrame, n: int = 2, key="id", value="vc") -> DataFrame:
    """The n largest values per key as (value, rank); equal values take separate ranks.

    ``row_number() <= n`` is planned as a window group limit, which trims each partition to n rows
    per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(key, value, F.col("rank").cast("int").alias("rank"))
    )


def _with_running_top(df: DataFrame, group: list[str], order: list[str], value: str, n: int) -> DataFrame:
    """Add ``_top``: the n largest of the group's values so far, descending, duplicates kept.

    Place 1 is the running maximum of the values. Each further place is the running maximum of what the
    place above it gives up: the smaller of its old value and the value that reached it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    df = df.withColumn("_in0", F.col(value))
    for i in range(n):
        reached = F.col(f"_in{i}")
        df = df.withColumn(f"_p{i}", F.max(reached).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        held = F.lag(f"_p{i}").over(w)
        df = df.withColumn("_held", held)
        given_up = F.when(F.col("_held").isNotNull() & reached.isNotNull(), F.least("_held", reached))
        df = df.withColumn(f"_in{i + 1}", given_up)
    top = F.filter(F.array(*[F.col(f"_p{i}") for i in range(n)]), lambda v: v.isNotNull())
    return df.withColumn("_top", top).drop("_held", f"_in{n}", *[c for i in range(n) for c in (f"_p{i}", f"_in{i}")])


def top_n_running(df: DataFrame, n: int = 3, key="id", value="vc", seq="seq", **blocking) -> DataFrame:
    """After each row, the key's n largest values so far, descending, duplicates kept.

    For a key cut into blocks, each row's list is merged with the n largest values of the key's earlier
    blocks, which a second, much smaller pass over the blocks' own lists finds.
    """
    kb = arrival_blocks(df.where(F.col(value).isNotNull()), key, seq, **blocking)
    local = _with_running_top(kb.df.select(key, BLOCK, seq, value), [key, BLOCK], [seq], value, n)
    if not kb.split:
        return local.select(seq, key, F.col("_top").alias(f"top{n}"))
    block_top = local.groupBy(key, BLOCK).agg(F.max_by("_top", seq).alias("_bt"))
    values = block_top.select(key, BLOCK, F.posexplode("_bt").alias("_pos", value))
    upto = _with_running_top(values, [key], [BLOCK, "_pos"], value, n).groupBy(key, BLOCK).agg(
        F.max_by("_top", "_pos").alias("_upto")
    )
    carry = upto.select(key, BLOCK, F.lag("_upto").over(Window.partitionBy(key).orderBy(BLOCK)).alias("_carry"))
    both = F.concat(F.col("_top"), F.coalesce(F.col("_carry"), F.array().cast("array<int>")))
    top = F.slice(F.sort_array(both, asc=False), 1, n)
    return local.join(carry, [key, BLOCK], "left").select(seq, key, top.alias(f"top{n}"))
