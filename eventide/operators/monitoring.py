"""Keyed monitors over login and order events, and payment-to-receipt reconciliation.

Every monitor de-duplicates redelivered rows (equal ``seq``), orders each key's rows by event time with
ties in arrival order, and uses the blocked scans of ``sequence`` so a very active account or order
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequence import BLOCK, DEFAULT_HOT_ROWS, keyed_blocks, neighbors, running
from eventide.operators.windows import DEFAULT_BLOCK_MS


def _seconds_blocks(df: DataFrame, key: str, ts: str, seq: str, hot_rows=DEFAULT_HOT_ROWS, block_ms=DEFAULT_BLOCK_MS):
    ms = F.col(ts) * 1000
    return keyed_blocks(df, key, F.floor(ms / F.lit(block_ms)), dedup_on=seq, hot_rows=hot_rows, order=ms)


def fail_pairs(
    logins: DataFrame,
    max_gap_s: int = 2,
    inclusive: bool = True,
    key: str = "user_id",
    seq: str = "seq",
    ts: str = "ts",
    **blocking,
) -> DataFrame:
    """Two failures of one user adjacent in event order (``ts``, then ``seq``), at most (or, with
    ``inclusive=False``, less than) ``max_gap_s`` apart. Any other event between them breaks the pair;
    three close failures give two pairs."""
    kb = _seconds_blocks(logins, key, ts, seq, **blocking)
    nxt = neighbors(kb, [F.col(ts), F.col(seq)], [seq, ts, "event_type"], k=1, direction="next", prefix="_n")
    gap = F.col("_n1")[ts] - F.col(ts)
    close = gap <= max_gap_s if inclusive else gap < max_gap_s
    return nxt.where((F.col("event_type") == "fail") & (F.col("_n1.event_type") == "fail") & close).select(
        key,
        F.col(seq).alias("first_seq"),
        F.col("_n1")[seq].alias("second_seq"),
        F.col(ts).alias("first_ts"),
        F.col("_n1")[ts].alias("second_ts"),
    )


def fail_runs(
    logins: DataFrame, within_s: int = 2, key: str = "user_id", seq: str = "seq", ts: str = "ts", **blocking
) -> DataFrame:
    """Every contiguous stretch of two or more failures of one user spanning less than ``within_s``.

    Failures between two other events form a run (gaps and islands, numbered by a running count of
    the other events). Stretches pair a start and an end of the same run; the candidates are joined on
    (user, run, time bucket), so only failures less than ``within_s`` apart meet.
    """
    kb = _seconds_blocks(logins, key, ts, seq, **blocking)
    order = [F.col(ts), F.col(seq)]
    numbered = running(
        kb,
        order,
        [("_run", "sum", (F.col("event_type") != "fail").cast("long")), ("_pos", "count", F.lit(1))],
    )
    fails = numbered.where(F.col("event_type") == "fail").select(
        key, F.col("_run"), F.col("_pos"), F.col(seq), F.col(ts), F.floor(F.col(ts) / within_s).alias("_b")
    )
    starts = fails.select(
        key, "_run", F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("_b"),
        F.col("_pos").alias("_sp"), F.col(seq).alias("first_seq"), F.col(ts).alias("first_ts"),
    )
    ends = fails.select(key, "_run", "_b", F.col("_pos").alias("_ep"), F.col(seq).alias("last_seq"), F.col(ts).alias("last_ts"))
    pairs = starts.join(ends, [key, "_run", "_b"]).where(
        (F.col("_ep") > F.col("_sp")) & (F.col("last_ts") - F.col("first_ts") < within_s)
    )
    return pairs.select(
        key, "first_seq", "last_seq", (F.col("_ep") - F.col("_sp") + 1).cast("int").alias("fails"), "first_ts", "last_ts"
    )


def success_after_failures(
    logins: DataFrame, min_fails: int, within_s: int, key: str = "user_id", seq: str = "seq", ts: str = "ts", **blocking
) -> DataFrame:
    """Successful logins with at least ``min_fails`` failures directly before them, none of those more than
    ``within_s`` earlier.

    A running count of the other events gives the failures and the event that ends them one number; every
    failure then meets that one event only.
    """
    kb = _seconds_blocks(logins, key, ts, seq, **blocking)
    other = (~F.col("event_type").eqNullSafe("fail")).cast("long")
    rows = running(kb, [F.col(ts), F.col(seq)], [("_run", "sum", other)], frame="before")
    rows = rows.withColumn("_run", F.coalesce("_run", F.lit(0)))
    ends = rows.where(F.col("event_type") == "success").select(
        key, "_run", F.col(seq).alias("login_seq"), F.col(ts).alias("login_ts"), "ip"
    )
    fails = rows.where(F.col("event_type") == "fail").select(key, "_run", F.col(ts).alias("_fail_ts"))
    close = fails.join(ends, [key, "_run"]).where(F.col("_fail_ts") >= F.col("login_ts") - within_s)
    counted = close.groupBy(key, "login_seq", "login_ts", "ip").agg(
        F.count(F.lit(1)).alias("fails"), F.min("_fail_ts").alias("first_fail_ts")
    )
    return counted.where(F.col("fails") >= min_fails)


def _type_rank(event_type: Column) -> Column:
    # A create sorts before a pay at the same second.
    return F.when(event_type == "create", 0).when(event_type == "pay", 1).otherwise(2)


def order_timeouts(
    orders: DataFrame, limit_s: int = 900, inclusive: bool = False, key: str = "order_id", seq: str = "seq",
    ts: str = "ts", **blocking
) -> DataFrame:
    """Per create event: ``paid`` when the order's very next event is a pay within ``limit_s``
    (strictly less by default), otherwise ``timeout``. A pay with no create gives nothing."""
    rows = orders.withColumn("_r", _type_rank(F.col("event_type")))
    kb = _seconds_blocks(rows, key, ts, seq, **blocking)
    nxt = neighbors(kb, [F.col(ts), F.col("_r"), F.col(seq)], [ts, "event_type"], k=1, direction="next", prefix="_n")
    delay = F.col("_n1")[ts] - F.col(ts)
    in_time = (delay <= limit_s) if inclusive else (delay < limit_s)
    paid = (F.col("_n1.event_type") == "pay") & in_time
    return nxt.where(F.col("event_type") == "create").select(
        key,
        F.col(seq).alias("create_seq"),
        F.when(paid, "paid").otherwise("timeout").alias("status"),
        F.col(ts).alias("create_ts"),
        F.when(paid, F.col("_n1")[ts]).alias("pay_ts"),
    )


def split_by_status(df: DataFrame, status: str = "status", main: str = "paid") -> tuple[DataFrame, DataFrame]:
    """The main output (``status == main``) and the side output (everything else)."""
    return df.where(F.col(status) == main), df.where(F.col(status) != main)


def payment_audit(
    orders: DataFrame, limit_s: int = 900, key: str = "order_id", seq: str = "seq", ts: str = "ts", with_tx: bool = False
) -> DataFrame:
    """One outcome per order from its earliest create and earliest pay.

    ``paid`` within ``limit_s`` inclusive, ``paid_late`` beyond it, ``unpaid`` with no pay and
    ``no_create`` with no create. Either event may arrive first. Two minima per order are all that is
    aggregated, and redelivered rows do not change them. ``with_tx`` adds ``_tx_id``, the transaction of the
    earliest pay (by ``ts``, then ``seq``).
    """
    of = lambda kind, value: F.when(F.col("event_type") == kind, value)
    parts = [F.min(of("create", F.col(ts))).alias("create_ts"), F.min(of("pay", F.col(ts))).alias("pay_ts")]
    if with_tx:
        parts.append(F.min_by("tx_id", of("pay", F.struct(ts, seq))).alias("_tx_id"))
    delay = F.col("pay_ts") - F.col("create_ts")
    outcome = (
        F.when(F.col("create_ts").isNull(), "no_create")
        .when(F.col("pay_ts").isNull(), "unpaid")
        .when(delay <= limit_s, "paid")
        .otherwise("paid_late")
    )
    known = orders.where(F.col("event_type").isin("create", "pay")).groupBy(key).agg(*parts)
    return known.select(
        key, outcome.alias("outcome"), "create_ts", "pay_ts", delay.alias("delay_s"), *(["_tx_id"] if with_tx else [])
    )


def reconcile(
    payments: DataFrame, receipts: DataFrame, key: str = "tx_id", seq: str = "seq", **blocking
) -> DataFrame:
    """Match payments to receipts on ``tx_id`` with no time bound.

    Within one id the k-th payment by ``seq`` pairs with the k-th receipt by ``seq``; extra rows on
    either side stay unmatched. The occurrence number comes from a blocked running count, and the
    full outer join is on (id, occurrence), which no single id can skew.
    """

    def numbered(df: DataFrame) -> DataFrame:
        from eventide.operators.running import arrival_blocks

        kb = arrival_blocks(df, key, seq, **blocking)
        return running(kb, [F.col(seq)], [("_k", "count", F.lit(1))]).drop(BLOCK)

    pays = numbered(payments).select(
        key, "_k", F.col(seq).alias("pay_seq"), "order_id", F.col("ts").alias("pay_ts")
    )
    recs = numbered(receipts).select(
        key, "_k", F.col(seq).alias("receipt_seq"), "pay_channel", F.col("ts").alias("receipt_ts")
    )
    both = pays.join(recs, [key, "_k"], "full_outer")
    status = (
        F.when(F.col("pay_seq").isNotNull() & F.col("receipt_seq").isNotNull(), "matched")
        .when(F.col("pay_seq").isNotNull(), "pay_only")
        .otherwise("receipt_only")
    )
    return both.select(
        key, status.alias("status"), "pay_seq", "order_id", "pay_ts", "receipt_seq", "pay_channel", "receipt_ts"
    )


def paid_transactions(orders: DataFrame) -> DataFrame:
    """Pay events that carry a transaction id (neither null nor empty)."""
    return orders.where(
        (F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    )


def utc_day(epoch_seconds: Column) -> Column:
    """Calendar day in UTC of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))
