"""The streaming order audit, driven by files landing in a folder, agrees with the batch audit."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.operators import monitoring as M
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import monitors

from conftest import sf_dir


def test_streamed_audit_matches_batch_audit(spark):
    base = sf_dir("sf0.001")
    orders = read_table(spark, base, "order_events")
    landing = tempfile.mkdtemp(prefix="eventide-orders-")
    orders.write.parquet(f"{landing}/a")
    # A far-future event made up for the test moves the watermark past every timer.
    sentinel = spark.createDataFrame([(10**12, -1, "create", None, 4_000_000_000)], SCHEMAS["order_events"])
    sentinel.write.parquet(f"{landing}/b")
    stream = spark.readStream.schema(SCHEMAS["order_events"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    out = []
    q = (
        monitors.audit_orders(stream)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, i: out.extend(tuple(r) for r in df.collect()))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="eventide-ck-"))
        .trigger(processingTime="1 second")
        .start()
    )
    q.processAllAvailable()
    q.processAllAvailable()
    q.stop()
    got = sorted(r for r in out if r[0] != -1)
    want = sorted(tuple(r) for r in M.payment_audit(orders).collect())
    assert got == want


def test_streamed_payments_meet_their_receipts(spark):
    base = sf_dir("sf0.01")
    orders = read_table(spark, base, "order_events")
    receipts = read_table(spark, base, "receipts")
    landing = tempfile.mkdtemp(prefix="eventide-pay-")
    pays = M.paid_transactions(orders)
    # Land both sides in several files so that partners arrive in different micro-batches.
    for i in range(3):
        pays.where(F.col("seq") % 3 == i).write.parquet(f"{landing}/pays/p{i}")
        receipts.where(F.col("seq") % 3 == (i + 1) % 3).write.parquet(f"{landing}/receipts/r{i}")
    p = spark.readStream.schema(SCHEMAS["order_events"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/pays/*")
    r = spark.readStream.schema(SCHEMAS["receipts"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/receipts/*")
    out = []
    q = (
        monitors.reconcile_streams(p, r)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, i: out.extend(tuple(x) for x in df.collect()))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="eventide-ck-"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    batch = M.reconcile(pays, receipts).where("status = 'matched'")
    single = batch.groupBy("tx_id").count().where("count = 1").select("tx_id")
    want = sorted(tuple(x) for x in batch.join(single, "tx_id").select(*batch.columns).collect())
    got_ids = {x.tx_id for x in single.collect()}
    got = sorted(x for x in out if x[0] in got_ids)
    assert got == want and want


def test_streamed_login_alerts_match_batch_pairs(spark):
    base = sf_dir("sf0.01")
    logins = read_table(spark, base, "login_events")
    landing = tempfile.mkdtemp(prefix="eventide-logins-")
    n = logins.agg(F.max("seq")).first()[0]
    for i in range(3):  # arrival order, in three landings
        logins.where((F.col("seq") > i * n // 3) & (F.col("seq") <= (i + 1) * n // 3)).write.parquet(f"{landing}/l{i}")
    # A far-future event made up for the test moves the watermark past every waiting row.
    spark.createDataFrame([(n + 1, -1, None, "success", 4_000_000_000)], SCHEMAS["login_events"]).write.parquet(f"{landing}/z")
    stream = spark.readStream.schema(SCHEMAS["login_events"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    out = []
    q = (
        monitors.fail_pair_alerts(stream)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, i: out.extend(tuple(x) for x in df.collect()))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="eventide-ck-"))
        .trigger(processingTime="1 second")
        .start()
    )
    q.processAllAvailable()
    q.processAllAvailable()
    q.stop()
    want = {tuple(x) for x in M.fail_pairs(logins).collect()}
    assert want and want <= set(out) and len(out) == len(set(out))
    # Other alerts are pairs that an event arriving in a later landing came between.
    events = [tuple(r) for r in logins.select("user_id", "ts", "seq").distinct().collect()]
    for user, first, second, t1, t2 in set(out) - want:
        assert any(u == user and (t1, first) < (t, s) < (t2, second) and s > max(first, second) for u, t, s in events)


def _by_batch(spark, build, schema, batches):
    """The rows that a streaming job emits in each micro-batch, one landed file per batch."""
    landing = tempfile.mkdtemp(prefix="eventide-steps-")
    out = []
    stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
    q = (
        build(stream)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, i: out[-1].extend(sorted(tuple(r) for r in df.collect())))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="eventide-ck-"))
        .start()
    )
    for i, rows in enumerate(batches):
        out.append([])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/b{i}")
        q.processAllAvailable()
    q.stop()
    return out


def test_order_paid_after_the_timer_is_corrected(spark):
    # Orders made up for the test: order 1 is paid long after its timer, order 2 in time.
    got = _by_batch(spark, monitors.audit_orders, SCHEMAS["order_events"], [
        [(1, 1, "create", None, 1000), (2, 2, "create", None, 1000), (3, 2, "pay", "t2", 1100)],
        [(4, 3, "create", None, 9000)],
        [(5, 1, "pay", "t1", 9100)],
    ])
    assert [r for rows in got for r in rows if r[0] != 3] == [
        (2, "paid", 1000, 1100, 100), (1, "unpaid", 1000, None, None), (1, "paid_late", 1000, 9100, 8100)
    ]


def test_alert_comes_with_its_second_failure(spark):
    # Logins made up for the test.
    got = _by_batch(spark, monitors.fail_pair_alerts, SCHEMAS["login_events"], [
        [(1, 7, "10.0.0.1", "fail", 100)],
        [(2, 7, "10.0.0.1", "fail", 101), (2, 7, "10.0.0.1", "fail", 101)],
        [(2, 7, "10.0.0.1", "fail", 101), (3, 7, "10.0.0.1", "success", 102), (4, 7, "10.0.0.1", "fail", 103)],
    ])
    assert got == [[], [(7, 1, 2, 100, 101)], []]


def test_repeated_transaction_ids_pair_in_order(spark):
    # Payments (odd seq) and receipts (even seq) made up for the test, all with one transaction id.
    def build(rows):
        pays = rows.where("seq % 2 = 1")
        receipts = rows.where("seq % 2 = 0").select("tx_id", "seq", "ts", F.lit("card").alias("pay_channel"))
        return monitors.reconcile_streams(pays, receipts).select("pay_seq", "receipt_seq")

    row = lambda seq: (seq, 5, "pay", "t", 100 + seq)
    got = _by_batch(spark, build, SCHEMAS["order_events"], [[row(1), row(3)], [row(2), row(1)], [row(4), row(6)], [row(5)]])
    assert got == [[], [(1, 2)], [(3, 4)], [(5, 6)]]
