"""Late data on a stream: watermarked window counts and a separate output for rows past the lateness.

Spark's watermark moves once per micro-batch: every row of a batch is judged against the largest event
time of the batches before it. ``window_counts`` uses Spark's own watermark with the bound plus the
allowed lateness, in update mode, so a window is emitted again whenever an accepted late row changes
it. ``window_firings`` emits a window when it closes and again for each late row. ``start_late_output`` routes the rows that arrive past their window's allowed lateness. Each batch
reads the high-water mark stored by earlier batches, writes its dropped rows and its own mark under
its batch id, and overwrites both when it is replayed, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout


def window_counts(readings: DataFrame, size_ms: int, bound_ms: int, lateness_ms: int) -> DataFrame:
    """Readings per key and tumbling window on a stream (update mode); copies of a delivery count once."""
    t = readings.withColumn("t", F.timestamp_millis("ts")).withWatermark("t", f"{bound_ms + lateness_ms} milliseconds")
    rows = t.dropDuplicatesWithinWatermark(["seq"])
    counts = rows.groupBy("id", F.window("t", f"{size_ms} milliseconds").alias("w")).agg(F.count(F.lit(1)).alias("readings"))
    return counts.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings")


FIRING_SCHEMA = "id string, window_start timestamp, window_end timestamp, firing long, readings long, late_seq long"
_FIRING_STATE = "closed boolean, firing long, readings long, seqs array<long>"


def _firing_step(size_ms: int, bound_ms: int, lateness_ms: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        name, start = key[0], int(key[1])
        end = start + size_ms
        closed, firing, readings, seqs = state.get if state.exists else (False, 0, 0, [])
        seen = set(seqs)
        # The largest event time of the batches before this one.
        watermark = state.getCurrentWatermarkMs()
        mark = watermark + size_ms + bound_ms + lateness_ms if watermark > 0 else None
        past_end = mark is not None and mark >= end + bound_ms
        out = []

        def fire(late_seq):
            nonlocal firing
            firing += 1
            span = [pd.Timestamp(ms, unit="ms") for ms in (start, end)]
            out.append((name, *span, firing, readings, late_seq))

        if past_end and not closed:
            closed = True
            if readings:
                fire(None)
        new = set() if state.hasTimedOut else {int(s) for pdf in batches for s in pdf["seq"]} - seen
        if not past_end:
            readings += len(new)
        elif mark < end + bound_ms + lateness_ms:
            for seq in sorted(new):
                readings += 1
                fire(seq)
        if out:
            columns = [c.split()[0] for c in FIRING_SCHEMA.split(", ")]
            yield pd.DataFrame(out, columns=columns).astype({"late_seq": "Int64"})
        if mark is not None and mark >= end + bound_ms + lateness_ms:
            if state.exists:
                state.remove()
            return
        state.update((closed, firing, readings, sorted(seen | new)))
        # Timers run on the watermark, which trails the largest event time by the whole delay.
        state.setTimeoutTimestamp(max(start if closed else start - lateness_ms - 1, watermark + 1))

    return step


def window_firings(readings: DataFrame, size_ms: int, bound_ms: int, lateness_ms: int) -> DataFrame:
    """Every result a window emits on a stream: one when the clock passes its end by ``bound_ms``, then one
    for each reading that arrives within ``lateness_ms`` more.

    The clock is the largest event time of earlier micro-batches. Copies of a delivery count once.
    ``start_late_output`` writes the readings that come later still.
    """
    start = (F.floor(F.col("ts") / size_ms) * size_ms).alias("start")
    # The longer delay keeps Spark from dropping late rows of windows that still accept them.
    rows = readings.select("id", "seq", start, F.timestamp_millis("ts").alias("t")).withWatermark(
        "t", f"{size_ms + bound_ms + lateness_ms} milliseconds"
    )
    return rows.groupBy("id", "start").applyInPandasWithState(
        _firing_step(size_ms, bound_ms, lateness_ms), FIRING_SCHEMA, _FIRING_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def _mark_before(spark, marks_dir: str, batch_id: int):
    """The high-water mark stored by the batches before ``batch_id`` (None before the first)."""
    try:
        return spark.read.parquet(marks_dir).where(F.col("batch") < batch_id).agg(F.max("mark")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _route(size_ms: int, bound_ms: int, lateness_ms: int, late_dir: str, marks_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Copies of a delivery within the batch count once.
        batch = batch.distinct()
        prev = _mark_before(spark, marks_dir, batch_id)
        end = F.floor(F.col("ts") / size_ms) * size_ms + size_ms
        limit = end + bound_ms + lateness_ms
        if prev is not None:
            late = batch.where(F.lit(prev) >= limit).select(
                "seq", "id", "ts", "vc",
                F.timestamp_millis(end - size_ms).alias("window_start"),
                F.timestamp_millis(end).alias("window_end"),
                (F.lit(prev) - limit).alias("behind_ms"),
            )
            late.write.mode("overwrite").parquet(f"{late_dir}/batch={batch_id}")
        top = batch.agg(F.max("ts")).first()[0]
        mark = max(v for v in (prev, top) if v is not None) if (prev is not None or top is not None) else None
        if mark is not None:
            spark.createDataFrame([(batch_id, int(mark))], "batch long, mark long").write.mode("overwrite").parquet(
                f"{marks_dir}/batch={batch_id}"
            )

    return run


def start_late_output(
    readings: DataFrame, size_ms: int, bound_ms: int, lateness_ms: int, late_dir: str, marks_dir: str, checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start routing rows past their window's allowed lateness to ``late_dir``."""
    writer = readings.writeStream.foreachBatch(_route(size_ms, bound_ms, lateness_ms, late_dir, marks_dir)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
