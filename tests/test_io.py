"""Sinks, sources, partitioning and streaming, checked by reading back what was written."""

from __future__ import annotations

import json
import os
import re
import sys
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from eventide.operators import partitioning as PT
from eventide.plans import io_jobs as J
from eventide.sinks import files, stores
from eventide.sources import topics
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, duck, sf_dir
from pyspark import cloudpickle

# The helper sinks below run on executors, which import modules by name; ship this one by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JOBS = [
    "sensor_csv_export", "sensor_json_publish", "sensor_latest_key_value", "sensor_document_index",
    "sensor_jdbc_append", "sensor_custom_sink", "src_catalog_table", "partition_by_key", "partition_random",
    "partition_rebalance", "partition_rescale", "partition_broadcast",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name):
    base = sf_dir("odd")
    assert_same_as_sql(getattr(J, name)(spark, base), getattr(J, name.upper() + "_SQL"), base)


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"eventide-{prefix}-")


def test_pipe_lines_written_exactly(spark):
    base = sf_dir("odd")
    out = J.sensor_csv_export(spark, base)
    path = os.path.join(fresh("lines"), "export")
    files.write_lines(out, path)
    written = sorted(r.value for r in spark.read.text(path).collect())
    assert written == sorted(r.line for r in out.collect())
    assert any(w.endswith("|") for w in written)  # a missing level is an empty last field


def test_json_messages_decode_back(spark):
    base = sf_dir("odd")
    published = J.sensor_json_publish(spark, base)
    decoded = topics.decode(published, "json").select("seq", "id", "ts", "vc")
    assert_same_as_sql(decoded, "SELECT seq, id, ts, vc FROM sensor_readings", base)
    assert published.where(~F.col("value").contains("\"vc\"")).count() > 0  # a missing level is left out


def test_topic_filter_needs_a_different_sink_topic(spark):
    msgs = spark.createDataFrame([(1, "ws_1,5,7")], "seq long, value string")
    with pytest.raises(ValueError):
        topics.filter_to_topic(msgs, "ws_1", "same", "same")
    out = topics.filter_to_topic(msgs, "ws_1", "in", "out").collect()
    assert out[0].value == "ws_1,5,7" and out[0].vc == 7


class FileStore:
    """A key-value and document store kept in one JSON-lines file per task, made up for the tests."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"part-{os.getpid()}-{id(self)}.jsonl")
        self.fh = open(self.path, "a")

    def set_many(self, pairs):
        for k, v in pairs:
            self.fh.write(json.dumps([time.time_ns(), k, v]) + "\n")
        self.fh.flush()

    bulk_index = set_many

    def close(self):
        self.fh.close()


def _read_store(folder):
    """Replay every write in time order; the last write of a key wins, as in the store."""
    writes = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            writes += [json.loads(line) for line in fh]
    state = {}
    for _, k, v in sorted(writes, key=lambda w: w[0]):
        state[k] = v
    return state


def test_key_value_upserts_are_idempotent(spark):
    base = sf_dir("odd")
    folder = fresh("kv")
    latest = J.sensor_latest_key_value(spark, base)
    for _ in range(2):  # a replay leaves the same entries
        stores.upsert_key_values(latest, lambda: FileStore(folder), "id", "value", batch_size=7)
    assert _read_store(folder) == {r.id: r.value for r in latest.collect()}


def test_documents_indexed_by_seq(spark):
    base = sf_dir("sf0.001")
    folder = fresh("docs")
    docs = J.sensor_document_index(spark, base)
    stores.index_documents(docs, lambda: FileStore(folder), "doc_id", "document", batch_size=100)
    stores.index_documents(docs, lambda: FileStore(folder), "doc_id", "document", batch_size=100)
    state = _read_store(folder)
    assert len(state) == docs.count() == duck(base).sql("SELECT COUNT(DISTINCT seq) FROM sensor_readings").fetchall()[0][0]


class CountingSink:
    """A user sink that records open, process and close calls in a file per task."""

    def __init__(self, folder):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        self.fh = open(os.path.join(self.folder, f"p{partition_id}-{os.getpid()}-{id(self)}"), "w")
        self.fh.write("open\n")
        return True

    def process(self, row):
        self.fh.write(json.dumps([row.seq, row.id, row.ts, row.vc]) + "\n")

    def close(self, error):
        self.fh.write("close\n")
        self.fh.close()


def test_custom_sink_receives_every_row(spark):
    base = sf_dir("odd")
    folder = fresh("sink")
    rows = J.sensor_custom_sink(spark, base).repartition(5)
    stores.deliver(rows, lambda: CountingSink(folder))
    got, opens, closes = [], 0, 0
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            lines = fh.read().splitlines()
        opens += lines[0] == "open"
        closes += lines[-1] == "close"
        got += [tuple(json.loads(x)) for x in lines[1:-1]]
    assert opens == closes == len(os.listdir(folder))
    want = duck(base).sql("SELECT seq, id, ts, vc FROM sensor_readings").fetchall()
    assert sorted(got, key=repr) == sorted([tuple(w) for w in want], key=repr)


def test_jdbc_append_survives_a_restart(spark):
    base = sf_dir("sf0.001")
    url = f"jdbc:derby:{fresh('derby')}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = J.sensor_jdbc_append(spark, base)
    half = rows.where(F.col("seq") % 2 == 0)
    stores.append_jdbc_once(half, url, "readings", props, key="seq", batch_size=50)  # stopped midway
    stores.append_jdbc_once(rows, url, "readings", props, key="seq", batch_size=50)  # restarted
    stores.append_jdbc_once(rows, url, "readings", props, key="seq", batch_size=50)  # run again
    back = spark.read.jdbc(url, "readings", properties=props)
    assert_same_as_sql(back, "SELECT seq, id, ts, vc FROM sensor_readings", base)


def test_partition_placement(spark):
    base = sf_dir("sf0.01")
    r = read_table(spark, base, "sensor_readings")
    by_key = PT.by_key(r, "id", 8).withColumn("p", F.spark_partition_id())
    assert by_key.groupBy("id").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    sizes = [x["count"] for x in PT.round_robin(r, 8).withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    copies = PT.copies(r, 4).withColumn("p", F.spark_partition_id())
    assert copies.where(F.col("p") != F.col("copy")).count() == 0
    assert PT.rescale(r.repartition(6), 3).rdd.getNumPartitions() == 3
    a = sorted(PT.at_random(r, 8, seed=7).withColumn("p", F.spark_partition_id()).select("seq", "p").collect())
    b = sorted(PT.at_random(r.repartition(3), 8, seed=7).withColumn("p", F.spark_partition_id()).select("seq", "p").collect())
    assert a == b


def test_copies_are_sent_in_a_fraction_of_their_size(spark, capsys):
    rows = spark.range(0, 40_000, 1, 2).select(
        F.col("id").alias("seq"), F.format_string("ws_%07d", F.hash("id") % 50 + 50).alias("id"),
        F.when(F.col("id") % 7 > 0, 1_700_000_000_000 + F.col("id") * 900 + F.hash("id") % 5000).alias("ts"),
        (F.hash("id") % 100).alias("vc"),
    )
    copies = PT.copies(rows, 3)
    found = copies.collect()
    expected = sorted(map(tuple, rows.collect()), key=lambda r: r[0])
    for n in range(3):
        assert sorted((tuple(r)[1:] for r in found if r.copy == n), key=lambda r: r[0]) == expected
    copies.explain("formatted")
    sizes = re.findall(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out)
    unit = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}
    assert sizes and sum(float(size) * unit[u] for size, u in sizes) < 10 * len(found)


def test_copies_keep_nested_columns_and_intervals(spark):
    rows = spark.range(0, 9, 1, 2).selectExpr(
        "id", "if(id % 3 = 0, null, named_struct('a', id, 'b', array('x', null))) AS nested", "make_dt_interval(id) AS gap"
    )
    found = PT.copies(rows, 2)
    assert found.schema[1:] == rows.schema[:]
    expected = [(n, *r) for n in range(2) for r in sorted(rows.collect())]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected


def test_catalog_table_is_not_shadowed_by_a_view(spark):
    base = sf_dir("sf0.001")
    spark.range(3).createOrReplaceTempView("readings")
    assert_same_as_sql(J.src_catalog_table(spark, base), "SELECT seq, id, ts, vc FROM sensor_readings", base)
    spark.catalog.dropTempView("readings")
    spark.catalog.setCurrentDatabase("default")


def test_topic_filter_in_sql_matches_the_dataframe_form(spark):
    msgs = spark.createDataFrame(
        [(1, "ws_1,5,7"), (2, "ws_2,6,8"), (3, "ws_1,9,")], "offset long, value string"
    )
    out = topics.filter_to_topic_sql(spark, msgs, "ws_1", "in", "out").collect()
    assert [(r.offset, r.value) for r in sorted(out)] == [(1, "ws_1,5,7"), (3, "ws_1,9,")]


def test_lines_stream_from_a_landing_folder(spark):
    from eventide.sources.lines import parse_sensor_lines, read_lines

    landing = fresh("lines-in")
    # Raw sensor lines made up for the test, in two landed files; one line is malformed.
    with open(os.path.join(landing, "a.txt"), "w") as fh:
        fh.write("ws_1,1000,5\nws_2,oops,7\n")
    with open(os.path.join(landing, "b.txt"), "w") as fh:
        fh.write("ws_1,2000,6,\n")
    stream = read_lines(spark, landing, streaming=True, max_files=1)
    valid, _ = parse_sensor_lines(stream, line="value")
    out = []
    q = (
        valid.writeStream.foreachBatch(lambda df, i: out.extend(tuple(r) for r in df.collect()))
        .option("checkpointLocation", fresh("lines-ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert sorted(out) == [("ws_1", 1000, 5), ("ws_1", 2000, 6)]


def test_streamed_jdbc_append_and_key_value_upserts(spark):
    base = sf_dir("sf0.001")
    landing = fresh("stream-sink")
    rows = read_table(spark, base, "sensor_readings")
    n = rows.agg(F.max("seq")).first()[0]
    for i in range(3):
        rows.where((F.col("seq") > i * n // 3) & (F.col("seq") <= (i + 1) * n // 3)).write.parquet(f"{landing}/p{i}")
    from eventide.sources.tables import SCHEMAS

    def stream():
        return spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/p*")

    url = f"jdbc:derby:{fresh('derby-stream')}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    ck = fresh("jdbc-ck")
    for _ in range(2):  # the second start resumes from saved progress
        stores.start_jdbc_append(stream(), url, "readings", props, "seq", ck).awaitTermination()
    back = spark.read.jdbc(url, "readings", properties=props).drop("batch_id")
    assert_same_as_sql(back, "SELECT seq, id, ts, vc FROM sensor_readings", base)

    folder = fresh("kv-stream")
    with_value = stream().withColumn("value", F.to_json(F.struct("id", "ts", "vc")))
    kv_ck = fresh("kv-ck")
    want = {r.id: r.value for r in J.sensor_latest_key_value(spark, base).collect()}
    for k in range(2):
        stores.start_key_value_upserts(with_value, lambda: FileStore(folder), "id", "seq", "value", kv_ck).awaitTermination()
        assert _read_store(folder) == want
        # The oldest rows arrive once more, after the newest ones.
        rows.where(F.col("seq") < n // 10).write.parquet(f"{landing}/p{3 + k}")


def test_jdbc_stream_keeps_copies_of_later_batches(spark):
    # Readings made up for the test; the second batch delivers the first row again.
    landing = fresh("copies")
    batches = [[(1, "ws_a", 1_000, 5), (2, "ws_a", 2_000, 6)], [(1, "ws_a", 1_000, 5), (3, "ws_b", 3_000, 7)]]
    from eventide.sources.tables import SCHEMAS

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(f"{landing}/p{i}")
    url = f"jdbc:derby:{fresh('derby-copies')}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    # Without saved progress, the second run replays both batches under the same numbers.
    for _ in range(2):
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/p*")
        stores.start_jdbc_append(stream, url, "readings", props, "seq", fresh("copies-ck")).awaitTermination()
        assert sorted(r.seq for r in spark.read.jdbc(url, "readings", properties=props).collect()) == [1, 1, 2, 3]


def test_growing_keeps_rows_in_their_own_group_of_partitions(spark):
    rows = spark.range(0, 1000, 1, 3).withColumn("old", F.spark_partition_id())
    for n in (4, 7, 9):
        placed = PT.rescale(rows, n).withColumn("new", F.spark_partition_id())
        found = placed.groupBy("new", "old").count().collect()
        assert sorted(x.new for x in found) == list(range(n))
        for old in range(3):
            sizes = [x["count"] for x in found if x.old == old]
            assert sum(sizes) in (333, 334) and max(sizes) - min(sizes) <= 1


def test_failed_task_leaves_no_file(tmp_path):
    sink = stores.FolderSink(str(tmp_path))
    sink.open(3, 0)
    sink.close(ValueError("made up for the test"))
    assert not [f for f in tmp_path.iterdir() if not f.name.startswith("_")]
