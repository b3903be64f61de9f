"""Timers, order timeouts and window results on a stream, over several micro-batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.operators import alerts as A
from eventide.operators import monitoring as M
from eventide.session import use_utc
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import late_data, monitors

from conftest import sf_dir


def run_batches(spark, table, batches, transform):
    """The rows that ``transform`` emits on a stream that takes one batch after the other."""
    landing = tempfile.mkdtemp(prefix="eventide-landing-")
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/p*")
    checkpoint = tempfile.mkdtemp(prefix="eventide-ck-")
    out = []
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(f"{landing}/p{i}")
        query = (
            transform(stream)
            .writeStream.outputMode("append")
            .foreachBatch(lambda df, _: out.extend(tuple(r) for r in df.collect()))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return out


def thirds(rows, ts):
    a, b = rows.approxQuantile(ts, [0.33, 0.66], 0.01)
    return [rows.where(F.col(ts) <= a), rows.where((F.col(ts) > a) & (F.col(ts) <= b)), rows.where(F.col(ts) > b)]


def test_order_timeouts_equal_the_batch_job(spark):
    orders = read_table(spark, sf_dir("sf0.001"), "order_events")
    # A far-future event made up for the test moves the watermark past every time limit.
    last = spark.createDataFrame([(10**12, -1, "pay", None, 4_000_000_000)], SCHEMAS["order_events"])
    got = run_batches(spark, "order_events", [*thirds(orders, "ts"), last], monitors.order_timeouts)
    assert sorted(got, key=str) == sorted((tuple(r) for r in M.order_timeouts(orders).collect()), key=str)


def test_event_timers_equal_the_batch_job(spark):
    readings = read_table(spark, sf_dir("sf0.001"), "sensor_readings")
    last = spark.createDataFrame([(10**12, "end", 4_000_000_000_000, None)], SCHEMAS["sensor_readings"])
    got = run_batches(spark, "sensor_readings", [*thirds(readings, "ts"), last], A.event_timers)
    assert sorted(got) == sorted(tuple(r) for r in A.event_timers(readings).collect())


def test_windows_fire_on_close_and_for_each_late_reading(spark):
    use_utc(spark)
    # Readings made up for the test (seq, id, ts ms, vc); the window of interest ends at 105 000.
    batches = [
        [(1, "a", 101_000, 1), (1, "a", 101_000, 1), (2, "a", 102_000, 1)],
        [(3, "a", 103_000, 1), (4, "b", 107_500, 1)],
        [(5, "a", 104_000, 1), (6, "a", 100_500, 1), (2, "a", 102_000, 1)],
        [(7, "b", 109_000, 1)],
        [(8, "a", 104_500, 1), (9, "b", 200_000, 1)],
        [(10, "b", 300_000, 1)],
    ]
    frames = [spark.createDataFrame(b, SCHEMAS["sensor_readings"]) for b in batches]
    got = run_batches(spark, "sensor_readings", frames, lambda s: late_data.window_firings(s, 5_000, 2_000, 2_000))
    rows = [(r[0], r[1].second, *r[3:]) for r in got if r[1].minute == 1]
    # The clock stands at 107 500 for the third batch: late but accepted. At 109 000 reading 8 is too late.
    assert rows[:3] == [("a", 40, 1, 3, None), ("a", 40, 2, 4, 5), ("a", 40, 3, 5, 6)]
    assert sorted(rows[3:]) == [("b", 45, 1, 2, None)]
