"""Group windows and OVER windows, keyed, on event time, ingest time or row counts.

Time windows are ``[start, end)`` and aligned to the epoch. Tumbling and sliding windows are plain
grouped aggregates, so partial aggregation before the shuffle absorbs a heavy key. Sessions, count
windows and OVER frames follow each key in order and use the blocked scans of ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import BLOCK, DEFAULT_HOT_ROWS, WHOLE, KeyedBlocks, keyed_blocks, neighbors, running

# Event-time span of one block when a heavy key is cut.
DEFAULT_BLOCK_MS = 60_000


def _dur(ms: int) -> str:
    return f"{ms} milliseconds"


def time_window(
    df: DataFrame,
    key: str,
    t: str,
    size_ms: int,
    slide_ms: int | None = None,
    aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate per key and tumbling (or sliding) window of timestamp column ``t``.

    Returns ``key, window_start, window_end`` and the named aggregates (a row count ``readings`` by
    default).
    """
    win = F.window(t, _dur(size_ms), _dur(slide_ms)) if slide_ms else F.window(t, _dur(size_ms))
    aggs = aggs or {"readings": F.count(F.lit(1))}
    return (
        df.groupBy(key, win.alias("_w"))
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *aggs)
    )


def event_blocks(
    df: DataFrame, key: str, ts_ms: Column, dedup_on: str | None = None, hot_rows: int | None = DEFAULT_HOT_ROWS,
    block_ms: int = DEFAULT_BLOCK_MS,
) -> KeyedBlocks:
    """Cluster rows by key for a scan in event-time order; heavy keys are cut into time ranges."""
    return keyed_blocks(df, key, F.floor(ts_ms / F.lit(block_ms)), dedup_on=dedup_on, hot_rows=hot_rows, order=ts_ms)


def session_numbers(kb: KeyedBlocks, t_ms: Column, end_ms: Column, order: list[Column]) -> DataFrame:
    """Number each key's sessions in event order, adding ``_session``.

    A row opens a new session when it starts after every earlier row's session end, that is when
    ``t_ms`` is greater than the running maximum of ``end_ms`` over the rows before it. With a fixed
    gap ``g`` (``end = t + g``) that is a gap greater than ``g``; rows exactly ``g`` apart share one.
    """
    ends = running(kb, order, [("_prev_end", "max", end_ms)], frame="before")
    opens = (F.col("_prev_end").isNull() | (t_ms > F.col("_prev_end"))).cast("long")
    numbered = running(kb.with_df(ends.withColumn("_open", opens)), order, [("_session", "sum", F.col("_open"))])
    return numbered.drop("_prev_end", "_open")


def sessions(
    df: DataFrame,
    key: str,
    t: str,
    gap_ms: int | None = None,
    gap_expr_ms: Column | None = None,
    aggs: dict[str, Column] | None = None,
    dedup_on: str | None = None,
    tiebreak: str | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Session windows per key on timestamp column ``t``: ``[first t, last row's t + gap)``.

    The gap is fixed (``gap_ms``) or set by each row (``gap_expr_ms``). Returns ``key, window_start,
    window_end`` and the aggregates.

    On a stream ``t`` must carry a watermark. Spark's state then merges sessions that a late row joins, and in
    append mode each session is emitted once, when it can't grow any more. ``tiebreak`` and the block sizes
    concern tables only.
    """
    if df.isStreaming:
        rows = df.dropDuplicatesWithinWatermark([dedup_on]) if dedup_on else df
        gap = F.lit(gap_ms) if gap_expr_ms is None else gap_expr_ms
        window = F.session_window(t, F.concat(gap.cast("string"), F.lit(" milliseconds"))).alias("_w")
        aggs = aggs or {"readings": F.count(F.lit(1))}
        found = rows.groupBy(key, window).agg(*[c.alias(n) for n, c in aggs.items()])
        return found.select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *aggs)
    t_ms = F.unix_micros(F.col(t)).cast("long")
    gap = F.lit(gap_ms * 1000) if gap_ms is not None else (gap_expr_ms * 1000)
    base = df.withColumn("_t", t_ms).withColumn("_end", F.col("_t") + gap.cast("long"))
    kb = keyed_blocks(
        base, key, F.floor(F.col("_t") / F.lit(block_ms * 1000)), dedup_on=dedup_on, hot_rows=hot_rows, order=F.col("_t")
    )
    order = [F.col("_t")] + ([F.col(tiebreak)] if tiebreak else [])
    numbered = session_numbers(kb, F.col("_t"), F.col("_end"), order)
    aggs = aggs or {"readings": F.count(F.lit(1))}
    return (
        numbered.groupBy(key, "_session")
        .agg(F.min("_t").alias("_s"), F.max("_end").alias("_e"), *[c.alias(n) for n, c in aggs.items()])
        .select(
            key,
            F.timestamp_micros("_s").alias("window_start"),
            F.timestamp_micros("_e").alias("window_end"),
            *aggs,
        )
    )


def count_window_tumble(
    df: DataFrame, n: int, key: str = "id", seq: str = "seq", value: str = "vc", **blocking
) -> DataFrame:
    """Sum of every n rows per key in arrival order; an incomplete last group never fires."""
    from eventide.operators.running import arrival_blocks

    kb = arrival_blocks(df, key, seq, **blocking)
    numbered = running(kb, [F.col(seq)], [("_rn", "count", F.lit(1))])
    return (
        numbered.groupBy(key, F.floor((F.col("_rn") - 1) / n).alias("_g"))
        .agg(
            F.min(seq).alias("first_seq"),
            F.max(seq).alias("last_seq"),
            F.sum(F.col(value).cast("long")).alias("vc_sum"),
            F.count(F.lit(1)).alias("_c"),
        )
        .where(F.col("_c") == n)
        .select(key, "first_seq", "last_seq", "vc_sum")
    )


def count_window_slide(
    df: DataFrame, size: int, slide: int, key: str = "id", seq: str = "seq", value: str = "vc", **blocking
) -> DataFrame:
    """On every ``slide``-th row per key, aggregate that row and up to ``size - 1`` rows before it.

    Early windows are partial. The earlier rows come from the blocked neighbour scan.
    """
    from eventide.operators.running import arrival_blocks

    kb = arrival_blocks(df, key, seq, **blocking)
    numbered = running(kb, [F.col(seq)], [("_pos", "count", F.lit(1))])
    firing = neighbors(kb.with_df(numbered), [F.col(seq)], [value], k=size - 1, direction="prev", prefix="_p")
    firing = firing.where(F.col("_pos") % slide == 0)
    values = [F.col(value)] + [F.col(f"_p{i}")[value] for i in range(1, size)]
    present = [F.col(f"_p{i}").isNotNull() for i in range(1, size)]
    readings = F.lit(1)
    for p in present:
        readings = readings + p.cast("int")
    arr = F.filter(F.array(*[v.cast("long") for v in values]), lambda x: x.isNotNull())
    total = F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x))
    return firing.select(key, seq, readings.cast("int").alias("readings"), total.alias("vc_sum"))


def over_cumulative(
    df: DataFrame, specs: list[tuple[str, str, Column]], key: str = "id", ts: str = "ts", dedup_on: str | None = "seq",
    **blocking,
) -> DataFrame:
    """Cumulative aggregates per key in event-time order over a RANGE frame: equal times share a
    result."""
    kb = event_blocks(df, key, F.col(ts), dedup_on=dedup_on, **blocking)
    return running(kb, [F.col(ts)], specs, frame="range").drop(BLOCK)


def lookback_blocks(
    df: DataFrame, key: str, ts: str, lookback: int, dedup_on: str | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS, block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """Cluster by (key, time block) for frames that look back at most ``lookback`` in ``ts``.

    A row of a heavy key also joins the next block as context (``_home`` false) when it lies within
    ``lookback`` of that block's start, so every frame finds all its rows inside one block.
    """
    if block_ms <= lookback:
        raise ValueError("a block must be longer than the lookback")
    kb = keyed_blocks(
        df, key, F.floor(F.col(ts) / F.lit(block_ms)), hot_rows=hot_rows, cluster=False
    )
    home = F.struct(F.col(BLOCK).alias("b"), F.lit(True).alias("h"))
    near_end = (F.col(BLOCK) != WHOLE) & (F.col(ts) >= (F.col(BLOCK) + 1) * block_ms - lookback)
    context = F.struct((F.col(BLOCK) + 1).alias("b"), F.lit(False).alias("h"))
    rows = kb.df
    if kb.split:
        rows = (
            rows.withColumn("_c", F.explode(F.when(near_end, F.array(home, context)).otherwise(F.array(home))))
            .withColumn(BLOCK, F.col("_c.b"))
            .withColumn("_home", F.col("_c.h"))
            .drop("_c")
        )
    else:
        rows = rows.withColumn("_home", F.lit(True))
    rows = rows.repartition(key, BLOCK)
    if dedup_on:
        rows = rows.distinct()
    return rows


def over_range(
    df: DataFrame, lookback: int, value: str = "vc", key: str = "id", ts: str = "ts", out: str = "range_vc", **blocking
) -> DataFrame:
    """Sum of ``value`` per key over rows with ``ts`` in ``[ts - lookback, ts]``, ties included."""
    rows = lookback_blocks(df, key, ts, lookback, dedup_on="seq", **blocking)
    w = Window.partitionBy(key, BLOCK).orderBy(ts).rangeBetween(-lookback, 0)
    return rows.withColumn(out, F.sum(F.col(value).cast("long")).over(w)).where("_home").drop(BLOCK, "_home")


def over_rows(
    df: DataFrame, preceding: int, value: str = "vc", key: str = "id", ts: str = "ts", seq: str = "seq",
    out: str = "rows_vc", **blocking
) -> DataFrame:
    """Sum of ``value`` over the current row and the ``preceding`` rows before it in event order."""
    kb = event_blocks(df, key, F.col(ts), dedup_on=seq, **blocking)
    prev = neighbors(kb, [F.col(ts), F.col(seq)], [value], k=preceding, direction="prev", prefix="_p")
    arr = F.filter(
        F.array(F.col(value).cast("long"), *[F.col(f"_p{i}")[value].cast("long") for i in range(1, preceding + 1)]),
        lambda x: x.isNotNull(),
    )
    total = F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x))
    return prev.withColumn(out, total).drop(BLOCK, *[f"_p{i}" for i in range(1, preceding + 1)])
