"""OVER frames and count windows on streams: each key's recent rows stay in a buffer that follows the clock.

Results equal the batch forms in ``operators.windows``. A row's result comes once the watermark has passed the
row, so late rows still find their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.streaming.clock import on_clock
from eventide.streaming.keyed import KeyedProcess, process_in_order


def _total(values) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


class _RangeFrame(KeyedProcess):
    def __init__(self, lookback: int):
        self.lookback, self.rows, self.told = lookback, [], True

    def row(self, ts, seq, value):
        self.rows = [r for r in self.rows if r[0] >= ts - self.lookback] if self.told else self.rows
        self.rows.append((ts, seq, value))
        self.told = False
        return ()

    def due(self):
        # Rows of one time share a result, so it waits for the last of them; then for the frame to run out.
        return self.rows[-1][0] + (self.lookback + 1 if self.told else 0) if self.rows else None

    def timer(self):
        if self.told:
            self.rows = []
            return
        self.told, now = True, self.rows[-1][0]
        total = _total(v for _, _, v in self.rows)
        yield from ((seq, ts, value, total) for ts, seq, value in self.rows if ts == now)


def over_range(readings: DataFrame, lookback_ms: int, ticks: DataFrame | None = None, out_of_order_ms: int = 3_600_000) -> DataFrame:
    """The sum of levels over the ``lookback_ms`` up to each reading, those of equal time included."""
    rows = on_clock(readings.select("id", "ts", "seq", "vc"), ticks, F.col("ts"), out_of_order_ms)
    return process_in_order(
        rows, "id", ["ts", "seq", "vc"], 2, lambda: _RangeFrame(lookback_ms), "seq long, ts long, vc int, range_vc long"
    )


class _RowFrame(KeyedProcess):
    def __init__(self, size: int, slide: int):
        self.size, self.slide, self.rows, self.since = size, slide, [], 0

    def row(self, ts, seq, value):
        self.rows = [*self.rows, (ts, seq, value)][-self.size :]
        self.since = (self.since + 1) % self.slide
        if not self.since:
            yield self.rows[0][1], seq, ts, value, len(self.rows), _total(v for _, _, v in self.rows)


_ROW_FRAME = "first_seq long, seq long, ts long, vc int, readings int, vc_sum long"


def over_rows(readings: DataFrame, preceding: int, ticks: DataFrame | None = None, out_of_order_ms: int = 3_600_000) -> DataFrame:
    """The sum of each reading's level and the ``preceding`` ones before it, in event order."""
    rows = on_clock(readings.select("id", "ts", "seq", "vc"), ticks, F.col("ts"), out_of_order_ms)
    return process_in_order(rows, "id", ["ts", "seq", "vc"], 2, lambda: _RowFrame(preceding + 1, 1), _ROW_FRAME)


def count_windows(readings: DataFrame, size: int, slide: int, ticks: DataFrame | None = None, out_of_order: int = 10_000) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the sum of its last ``size`` levels, or fewer at first.

    With equal numbers these are tumbling windows; one that is not full gives no result. Readings count in the
    order of ``seq``, which serves as the clock: one may come up to ``out_of_order`` arrivals late."""
    # The clock starts after 0.
    rows = readings.select("id", (F.col("seq") + 1).alias("tick"), "seq", "vc")
    rows = on_clock(rows, ticks, F.col("tick"), out_of_order)
    return process_in_order(rows, "id", ["tick", "seq", "vc"], 2, lambda: _RowFrame(size, slide), _ROW_FRAME).drop("ts")
