"""Late rows on a stream are judged against the marks of earlier micro-batches."""

from __future__ import annotations

import tempfile

from eventide.sources.tables import SCHEMAS
from eventide.streaming import late_data

from conftest import duck, sf_dir


def test_late_rows_follow_the_per_batch_watermark(spark):
    # Readings made up for the test, landed as three micro-batches (seq, id, ts ms, vc).
    batches = [
        [(1, "ws_a", 1_000, 5), (2, "ws_b", 12_000, 7), (3, "ws_a", 12_500, 9)],
        [(4, "ws_a", 3_000, 1), (5, "ws_b", 9_500, 2), (6, "ws_b", 30_000, None), (6, "ws_b", 30_000, None)],
        [(7, "ws_a", 20_000, 4), (8, "ws_a", 26_500, 3), (9, "ws_b", 40_000, 8)],
    ]
    landing = tempfile.mkdtemp(prefix="eventide-late-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(f"{landing}/p{i}")
    run = tempfile.mkdtemp(prefix="eventide-run-")
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/p*")
    q = late_data.start_late_output(stream, 5_000, 2_000, 2_000, f"{run}/late", f"{run}/marks", f"{run}/ck", available_now=True)
    q.awaitTermination()
    got = sorted((r.seq, r.behind_ms) for r in spark.read.parquet(f"{run}/late").collect())
    # Batch 2 is judged against 12 500 (window of 3 000 ends at 5 000, limit 9 000: 3 500 behind;
    # 9 500 ends at 10 000, limit 14 000: on time). Batch 3 against 30 000: 20 000 (limit 29 000) is
    # 1 000 behind and 26 500 (limit 34 000) is accepted.
    assert got == [(4, 3_500), (7, 1_000)]


def test_streamed_window_counts_cover_the_accepted_rows(spark):
    base = sf_dir("sf0.001")
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(f"{base}/sensor_reading[s].parquet")
    out = []
    q = (
        late_data.window_counts(stream, 5_000, 2_000, 2_000)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, i: out.extend(tuple(r) for r in df.collect()))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="eventide-ck-"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    total = duck(base).sql("SELECT COUNT(DISTINCT seq) FROM sensor_readings").fetchall()[0][0]
    assert sum(r[3] for r in out) == total  # one batch: nothing is late yet, every delivery counted once
