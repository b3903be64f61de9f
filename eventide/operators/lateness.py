"""Watermarks and late data, judged row by row in arrival order.

For each row, ``M`` is the largest event time among rows that arrived earlier (smaller ``seq``), over
all keys. With out-of-order bound ``d`` and allowed lateness ``L``, a row whose window ends at ``e`` is
on time when ``M < e + d`` (or nothing arrived before it), late but accepted when
``e + d <= M < e + d + L``, and dropped otherwise. This is the watermark that moves after every row; it
is deterministic, unlike one that moves on a wall-clock tick.

``M`` is a prefix maximum over the whole table. Computing it with one unpartitioned window would put
every row into one task, so arrivals are cut into buckets of consecutive ``seq``: each bucket takes its
own running maximum, the small table of bucket maxima is prefixed, and the two are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import clustered

DEFAULT_BUCKET_ROWS = 1 << 16

ON_TIME, LATE_ACCEPTED, DROPPED = "on_time", "late_accepted", "dropped"


def prior_max(
    df: DataFrame, seq: str = "seq", ts: str = "ts", out: str = "_M", bucket_rows: int = DEFAULT_BUCKET_ROWS,
    dedup: bool = True,
) -> DataFrame:
    """Add ``out``: the largest ``ts`` among rows with a smaller ``seq`` (null for the first row).

    Redelivered copies (equal ``seq``) are dropped first when ``dedup`` is set.
    """
    rows = df.withColumn("_bk", F.floor(F.col(seq) / F.lit(bucket_rows)))
    rows = clustered(rows, "_bk")
    if dedup:
        rows = rows.distinct()
    inside = Window.partitionBy("_bk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_lm", F.max(ts).over(inside))
    # One row per bucket: small enough for a single ordered pass, and joined back on the bucket.
    buckets = rows.groupBy("_bk").agg(F.max(ts).alias("_bm"))
    before = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_bk", F.max("_bm").over(before).alias("_cm"))
    return rows.join(carry, "_bk", "left").withColumn(out, F.greatest("_cm", "_lm")).drop("_bk", "_lm", "_cm")


def window_end_ms(ts: str, size_ms: int) -> F.Column:
    return F.floor(F.col(ts) / size_ms) * size_ms + size_ms


def classify(df: DataFrame, ts: str, size_ms: int, bound_ms: int, lateness_ms: int, prior: str = "_M") -> DataFrame:
    """Add ``_e`` (window end, ms) and ``_class``: on time, late but accepted, or dropped."""
    e = window_end_ms(ts, size_ms)
    m = F.col(prior)
    cls = (
        F.when(m.isNull() | (m < F.col("_e") + bound_ms), ON_TIME)
        .when(m < F.col("_e") + bound_ms + lateness_ms, LATE_ACCEPTED)
        .otherwise(DROPPED)
    )
    return df.withColumn("_e", e).withColumn("_class", cls)


def watermarked_counts(
    readings: DataFrame, size_ms: int, bound_ms: int, lateness_ms: int = 0, key: str = "id", seq: str = "seq",
    ts: str = "ts", **bucketing
) -> DataFrame:
    """Rows counted per key and tumbling window, with the late-accepted share, dropped rows left out."""
    judged = classify(prior_max(readings, seq, ts, **bucketing), ts, size_ms, bound_ms, lateness_ms)
    kept = judged.where(F.col("_class") != DROPPED)
    return kept.groupBy(key, "_e").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_class") == LATE_ACCEPTED, 1)).alias("late_accepted"),
    ).select(
        key,
        F.timestamp_millis(F.col("_e") - size_ms).alias("window_start"),
        F.timestamp_millis("_e").alias("window_end"),
        "readings",
        "late_accepted",
    )


def window_firings(
    readings: DataFrame, size_ms: int, bound_ms: int, lateness_ms: int, key: str = "id", seq: str = "seq",
    ts: str = "ts", **bucketing
) -> DataFrame:
    """Every result a window emits: its on-time rows when it closes, then one more per late accepted row.

    Only the ``seq`` of late rows are listed, per key and window; on-time rows are counted.
    """
    judged = classify(prior_max(readings, seq, ts, **bucketing), ts, size_ms, bound_ms, lateness_ms)
    windows = judged.where(F.col("_class") != DROPPED).groupBy(key, "_e").agg(
        F.count(F.when(F.col("_class") == ON_TIME, 1)).alias("_n"),
        F.array_sort(F.collect_list(F.when(F.col("_class") == LATE_ACCEPTED, F.col(seq)))).alias("_late"),
    )
    closing = F.when(F.col("_n") > 0, F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<long>"))
    fired = windows.select(key, "_e", "_n", F.posexplode(F.concat(closing, "_late")).alias("_k", "late_seq"))
    return fired.select(
        key,
        F.timestamp_millis(F.col("_e") - size_ms).alias("window_start"),
        F.timestamp_millis("_e").alias("window_end"),
        (F.col("_k") + 1).cast("long").alias("firing"),
        (F.greatest("_n", F.lit(1)) + F.col("_k")).alias("readings"),
        "late_seq",
    )


def dropped_rows(
    readings: DataFrame, size_ms: int, bound_ms: int, lateness_ms: int, seq: str = "seq", ts: str = "ts", **bucketing
) -> DataFrame:
    """Rows past their window's allowed lateness, with how far behind they were (the late output)."""
    judged = classify(prior_max(readings, seq, ts, **bucketing), ts, size_ms, bound_ms, lateness_ms)
    limit = F.col("_e") + bound_ms + lateness_ms
    return judged.where(F.col("_class") == DROPPED).select(
        *[c for c in readings.columns],
        F.timestamp_millis(F.col("_e") - size_ms).alias("window_start"),
        F.timestamp_millis("_e").alias("window_end"),
        (F.col("_M") - limit).alias("behind_ms"),
    )


def per_row_watermark(readings: DataFrame, bound_ms: int, seq: str = "seq", ts: str = "ts", **bucketing) -> DataFrame:
    """Per row: the watermark ``M - d - 1`` after the earlier rows, and how far the row lags ``M``."""
    rows = prior_max(readings, seq, ts, **bucketing)
    return rows.select(
        seq,
        ts,
        (F.col("_M") - bound_ms - 1).alias("watermark"),
        F.when(F.col("_M") > F.col(ts), F.col("_M") - F.col(ts)).otherwise(F.lit(0)).cast("long").alias("delay_ms"),
    )


def periodic_watermark(
    readings: DataFrame, tick_rows: int, bound_ms: int, seq: str = "seq", ts: str = "ts", **bucketing
) -> DataFrame:
    """The watermark in force during each ingest batch when it only moves between batches.

    Batch ``b`` holds the arrivals with ``seq div tick_rows = b``. Its watermark is the largest time of
    all earlier batches minus ``d`` and 1 ms; ``behind`` counts the batch's rows at or before it.
    """
    rows = readings.distinct().withColumn("batch", F.floor(F.col(seq) / tick_rows))
    batches = rows.groupBy("batch").agg(
        F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"), F.count(F.lit(1)).alias("rows"),
        F.max(ts).alias("max_ts"),
    )
    marks = prior_max(batches, "batch", "max_ts", out="_prev", dedup=False, **bucketing).withColumn(
        "watermark", F.col("_prev") - bound_ms - 1
    )
    behind = rows.join(marks.select("batch", "watermark"), "batch").groupBy("batch").agg(
        F.count(F.when(F.col(ts) <= F.col("watermark"), 1)).alias("behind")
    )
    return marks.join(behind, "batch").select(
        "batch", "first_seq", "last_seq", "rows", "max_ts", "watermark", "behind"
    )
