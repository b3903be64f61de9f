"""Streaming forms of batch jobs: append-only filters, windows emitted once on close, file exports
with saved progress, and a clear error for scans that need bounded input."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from eventide.operators import running as R
from eventide.plans import io_jobs, sensor_jobs, shop_reports
from eventide.sinks import files
from eventide.sources.tables import SCHEMAS, read_stream_table, read_table

from conftest import duck, sf_dir


def _run(df, mode, trigger="available_now"):
    out = []
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(lambda b, i: out.extend(tuple(r) for r in b.collect()))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="eventide-ck-"))
    )
    if trigger == "available_now":
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        q = writer.trigger(processingTime="1 second").start()
        q.processAllAvailable()
        q.processAllAvailable()
        q.stop()
    return out


def test_filtered_sensor_rows_as_an_append_only_stream(spark, monkeypatch):
    base = sf_dir("sf0.01")
    monkeypatch.setattr(sensor_jobs, "read_table", lambda s, b, n: read_stream_table(s, b, n))
    got = _run(sensor_jobs.table_where_select(spark, base), "append")
    want = duck(base).sql(sensor_jobs.TABLE_WHERE_SELECT_SQL).fetchall()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_visit_windows_are_emitted_once_when_the_clock_passes(spark, monkeypatch):
    base = sf_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="eventide-visits-")
    read_table(spark, base, "page_visits").write.parquet(f"{landing}/a")
    # A far-future visit made up for the test moves the clock past every window.
    spark.createDataFrame([("zz_sentinel", "x", 4_000_000_000_000)], SCHEMAS["page_visits"]).write.parquet(f"{landing}/b")
    stream = spark.readStream.schema(SCHEMAS["page_visits"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    monkeypatch.setattr(shop_reports, "read_table", lambda s, b, n: stream)
    got = [r for r in _run(shop_reports.visit_counts_on_close(spark, base), "append", trigger="timer") if r[0] != "zz_sentinel"]
    want = duck(base).sql(shop_reports.VISIT_COUNTS_ON_CLOSE_SQL).fetchall()
    assert len(got) == len(want) == len({(r[0], r[1]) for r in got})  # each window exactly once
    assert sum(r[3] for r in got) == sum(r[3] for r in want)


def test_streaming_export_commits_files_with_progress(spark, monkeypatch):
    base = sf_dir("sf0.01")
    monkeypatch.setattr(io_jobs, "read_table", lambda s, b, n: read_stream_table(s, b, n))
    out_dir = os.path.join(tempfile.mkdtemp(prefix="eventide-export-"), "lines")
    ck = tempfile.mkdtemp(prefix="eventide-ck-")
    for _ in range(2):  # a restart from saved progress writes nothing twice
        q = files.write_lines(io_jobs.sensor_csv_export(spark, base), out_dir, checkpoint=ck)
        q.processAllAvailable()
        q.stop()
    written = sorted(r.value for r in spark.read.text(out_dir).collect())
    want = sorted(r[4] for r in duck(base).sql(io_jobs.SENSOR_CSV_EXPORT_SQL).fetchall())
    assert written == want


def test_ordered_scans_ask_for_bounded_input(spark):
    stream = read_stream_table(spark, sf_dir("sf0.001"), "sensor_readings")
    with pytest.raises(ValueError, match="bounded input"):
        R.running_count(stream)


def test_streamed_sums_end_at_the_batch_sums(spark):
    rows = read_table(spark, sf_dir("sf0.001"), "sensor_readings")
    landing = tempfile.mkdtemp(prefix="eventide-sums-")
    for i in range(3):
        rows.where(f"seq % 3 = {i}").write.parquet(f"{landing}/p{i}")
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    last = {sensor: total for _, sensor, total in _run(R.running_sum(stream), "update")}
    assert last == {r.id: r.vc_sum for r in R.group_agg(rows).collect()}
