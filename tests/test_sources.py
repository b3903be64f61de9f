"""Declared tables over delimited files, literal rows, and streaming aggregates that equal batch ones."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventide.operators import running as R
from eventide.plans import shop_reports
from eventide.sources import files
from eventide.sources.tables import read_stream_table, read_table

from conftest import sf_dir


def test_literal_rows_keep_their_schema(spark):
    df = files.from_rows(spark, [("ws_1", 1000, 10), ("ws_2", 2000, None)], "id string, ts long, vc int")
    assert df.schema.simpleString() == "struct<id:string,ts:bigint,vc:int>"
    assert df.where(F.col("vc").isNull()).count() == 1


def test_declared_tables_read_delimited_files(spark):
    folder = tempfile.mkdtemp(prefix="eventide-csv-")
    # Sensor rows made up for the test, pipe-delimited with ';' between lines.
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("ws_1|1000|10;ws_2|2000|20;ws_1|3000|")
    api = files.csv_table(spark, folder, "id string, ts long, vc int", sep="|", line_sep=";", view="declared_api")
    assert sorted(tuple(r) for r in api.collect()) == [("ws_1", 1000, 10), ("ws_1", 3000, None), ("ws_2", 2000, 20)]
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("ws_1|1000|10\nws_2|2000|20\n")
    sql = files.declare_csv_view(spark, "declared_sql", "id STRING, ts BIGINT, vc INT", folder, sep="|")
    assert sorted(tuple(r) for r in sql.collect()) == [("ws_1", 1000, 10), ("ws_2", 2000, 20)]
    assert spark.sql("SELECT SUM(vc) AS s FROM declared_sql").first().s == 30


def _drain(stream_df, mode):
    out = []
    q = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(lambda df, i: out.append((i, [tuple(r) for r in df.collect()])))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="eventide-ck-"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return out


def test_streamed_group_totals_equal_the_batch_totals(spark):
    base = sf_dir("sf0.001")
    batches = _drain(R.group_agg(read_stream_table(spark, base, "sensor_readings")), "update")
    latest = {}
    for _, rows in batches:
        for key, s, n in rows:
            latest[key] = (s, n)
    batch = {r.id: (r.vc_sum, r.readings) for r in R.group_agg(read_table(spark, base, "sensor_readings")).collect()}
    assert latest == batch


def test_streamed_page_view_count_equals_the_batch_count(spark, monkeypatch):
    base = sf_dir("sf0.001")
    monkeypatch.setattr(shop_reports, "read_table", lambda s, b, n: read_stream_table(s, b, n))
    batches = _drain(shop_reports.page_view_count(spark, base), "complete")
    assert batches[-1][1] == [tuple(r) for r in spark.read.parquet(f"{base}/user_behavior.parquet").where("behavior = 'pv'").agg(F.count(F.lit(1))).collect()]
