"""Keyed alerts, de-duplication notices and timers over sensor-like readings.

Readings count once per delivery (``seq``). Per-key order is arrival (``seq``) or event time
(``ts`` then ``seq``) as each operator states; the scans are the blocked ones of ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.running import arrival_blocks
from eventide.operators.sequence import neighbors, next_where, running, scan_groups
from eventide.operators.windows import event_blocks
from eventide.session import saved_table


def level_jumps(df: DataFrame, threshold: int = 10, key="id", value="vc", seq="seq", ts="ts", **blocking) -> DataFrame:
    """Rows whose value differs from the key's previous row (in ``seq`` order, rows without a value
    skipped) by more than ``threshold``. A key's first row never alerts."""
    kb = arrival_blocks(df.where(F.col(value).isNotNull()), key, seq, **blocking)
    prev = neighbors(kb, [F.col(seq)], [value], k=1, direction="prev", prefix="_p")
    jump = F.abs(F.col(value) - F.col("_p1")[value]) > threshold
    return prev.where(F.coalesce(jump, F.lit(False))).select(
        seq, key, ts, value, F.col("_p1")[value].alias(f"prev_{value}")
    )


def first_and_repeats(df: DataFrame, key="id", value="vc", seq="seq") -> DataFrame:
    """Label each row ``first`` (earliest ``seq`` of its (key, value)) or ``repeat``.

    The earliest offsets come from a grouped aggregate, and the labels from a join on
    (key, value, seq), a key no heavy sensor can skew.
    """
    rows = df.where(F.col(value).isNotNull()).distinct()
    firsts = rows.groupBy(key, value).agg(F.min(seq).alias(seq)).withColumn("_first", F.lit(True))
    return rows.join(firsts, [key, value, seq], "left").select(
        seq, key, value, F.when(F.col("_first"), "first").otherwise("repeat").alias("status")
    )


def event_timers(
    df: DataFrame, delay_ms: int = 5_000, key="id", ts="ts", seq="seq", out_of_order_ms: int = 2_000
) -> DataFrame:
    """Event-time timers at ``ts + delay``; equal timers of a key fire once, with the rows that set them.

    On a stream in append mode, a timer fires when the watermark reaches it. The watermark trails the latest
    ``ts`` by ``out_of_order_ms``; rows whose timer it has already passed set none.
    """
    if df.isStreaming:
        # The watermarked column runs ahead of the clock by the delay, which the bound takes back.
        timer = F.timestamp_millis(F.col(ts) + delay_ms).alias("_timer")
        rows = df.select(key, seq, timer).withWatermark("_timer", f"{delay_ms + out_of_order_ms} milliseconds")
        fired = rows.dropDuplicates([seq, "_timer"]).groupBy(key, "_timer").agg(F.count(F.lit(1)).alias("readings"))
        return fired.select(key, F.unix_millis("_timer").alias("timer_ts"), "readings")
    return (
        df.distinct()
        .groupBy(key, (F.col(ts) + delay_ms).alias("timer_ts"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def processing_timers(df: DataFrame, delay_ms: int = 200, key="id", ts="ts", seq="seq") -> DataFrame:
    """Each row's key emitted ``delay`` after the row arrived, on the recorded arrival clock."""
    return df.distinct().select(seq, key, (F.col(ts) + delay_ms).alias("fire_ts"))


def _alarm_chain(delay_ms: int, key: str):
    """Within one group (a non-rising row, or a key's start, and the rising rows after it) place the
    timers: a rising row starts one unless one runs; a timer runs out at its deadline; the row that
    ends the group cancels a timer still running when it arrives."""

    def run(g: dict) -> dict:
        out = {key: [], "started_seq": [], "alarm_ts": []}
        ts, seqs, rising, end = g["_ts"], g["_seq"], g["_rising"], g["_end"]
        deadline, started = None, None
        for i in range(len(ts)):
            if not rising[i]:
                continue
            t = int(ts[i])
            if deadline is not None and t >= deadline:
                out[key].append(g[key][0]); out["started_seq"].append(started); out["alarm_ts"].append(deadline)
                deadline = None
            if deadline is None:
                deadline, started = t + delay_ms, int(seqs[i])
        stop = end[len(ts) - 1] if len(ts) else None
        if deadline is not None and (stop is None or stop != stop or int(stop) >= deadline):
            out[key].append(g[key][0]); out["started_seq"].append(started); out["alarm_ts"].append(deadline)
        return out

    return run


def rising_alarms(df: DataFrame, delay_ms: int = 5_000, key="id", value="vc", seq="seq", ts="ts", **blocking) -> DataFrame:
    """Alarm when a key's value has only risen for ``delay_ms`` of its clock (``ts``).

    A row is rising when its value is strictly above the previous row's (rows without a value are
    ignored; a key's first row is rising). A rising row starts a timer unless one is running; any other
    row cancels it. A timer not cancelled fires, also when no later row comes; a row exactly at the
    deadline comes after the alarm.

    Rows are grouped by a running count of non-rising rows, so each group is one non-rising row (or the
    key's start) and the rising rows after it; the row that ends a group is the next non-rising row.
    Groups are short rising streaks and are scanned independently.
    """
    rows = df.where(F.col(value).isNotNull())
    kb = event_blocks(rows, key, F.col(ts), dedup_on=seq, **blocking)
    order = [F.col(ts), F.col(seq)]
    prev = neighbors(kb, order, [value], k=1, direction="prev", prefix="_p")
    prev = prev.withColumn("_rising", F.col("_p1").isNull() | (F.col(value) > F.col("_p1")[value]))
    kb2 = kb.with_df(prev)
    numbered = running(kb2, order, [("_grp", "sum", (~F.col("_rising")).cast("long"))])
    ended = next_where(kb2.with_df(numbered), order, ~F.col("_rising"), [ts], name="_stop")
    base = ended.select(
        key, "_grp", F.col(ts).alias("_ts"), F.col(seq).alias("_seq"), "_rising", F.col("_stop")[ts].alias("_end")
    )
    schema = T.StructType(
        [df.schema[key], T.StructField("started_seq", T.LongType()), T.StructField("alarm_ts", T.LongType())]
    )
    return scan_groups(base, [key, "_grp"], ["_ts", "_seq"], _alarm_chain(delay_ms, key), schema)


def control_intervals(control: DataFrame, ts="ts", seq="seq") -> DataFrame:
    """Validity intervals ``[ts, next ts)`` of control settings in (ts, seq) order; the last one is open.

    On equal times the larger ``seq`` wins, so the earlier of two tied settings gets an empty interval.
    The control table is small, so this one window over it runs in a single task.
    """
    from pyspark.sql import Window

    w = Window.orderBy(ts, seq)
    return control.select(
        F.col(ts).alias("_from"),
        F.coalesce(F.lead(ts).over(w), F.lit(2**62)).alias("_to"),
        "setting",
    ).where(F.col("_from") < F.col("_to"))


def modes_in_force(readings: DataFrame, control: DataFrame, bucket_ms: int = 60_000, ts="ts", seq="seq") -> DataFrame:
    """Tag each reading with the control mode in force at its time: ``1``, ``2`` or ``default``.

    The setting in force is the latest control row at or before the reading. Intervals are spread over the
    minutes of the readings' time range and joined on the minute with a range condition. They are saved
    first, so that Spark knows their size: it broadcasts a small table and shuffles a large one by minute.
    """
    minute = F.floor(F.col(ts) / bucket_ms)
    low, high = readings.agg(F.min(minute), F.max(minute)).first()
    first = F.greatest(F.floor(F.col("_from") / bucket_ms), F.lit(low or 0))
    last = F.least(F.floor((F.col("_to") - 1) / bucket_ms), F.lit(high or 0))
    spread = control_intervals(control, ts, seq).where(first <= last)
    intervals = saved_table(spread.withColumn("_minute", F.explode(F.sequence(first, last))))
    rows = readings.distinct()
    within = (minute == F.col("_minute")) & (F.col(ts) >= F.col("_from")) & (F.col(ts) < F.col("_to"))
    mode = F.when(F.col("setting") == "1", "1").when(F.col("setting") == "2", "2").otherwise("default")
    return rows.join(intervals, within, "left").select(*readings.columns, mode.alias("mode"))
