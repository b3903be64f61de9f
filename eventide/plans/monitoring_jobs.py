"""Account and payment monitoring jobs over login, order and receipt events.

The ``*_SQL`` constants state each result for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.accumulators import UserFold
from eventide.operators import monitoring as M
from eventide.operators.windows import event_blocks
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


_LOGINS = "WITH l AS (SELECT DISTINCT seq, user_id, ip, event_type, ts FROM login_events)"
_ORDERS = "WITH o AS (SELECT DISTINCT seq, order_id, event_type, tx_id, ts FROM order_events)"


def login_fail_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Two failed logins of one user at most 2 s apart with nothing between them."""
    return M.fail_pairs(_table(spark, base, "login_events"))


LOGIN_FAIL_PAIRS_SQL = f"""{_LOGINS},
n AS (SELECT *, LEAD(seq) OVER w AS nseq, LEAD(ts) OVER w AS nts, LEAD(event_type) OVER w AS ntype
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, nseq AS second_seq, ts AS first_ts, nts AS second_ts
FROM n WHERE event_type = 'fail' AND ntype = 'fail' AND nts - ts <= 2"""


def login_fail_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every run of two or more adjacent failed logins per user spanning under 2 s."""
    return M.fail_runs(_table(spark, base, "login_events"))


LOGIN_FAIL_RUNS_SQL = f"""{_LOGINS},
n AS (SELECT *, ROW_NUMBER() OVER w AS pos,
             SUM(CASE WHEN event_type <> 'fail' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS run
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
f AS (SELECT * FROM n WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, CAST(b.pos - a.pos + 1 AS INTEGER) AS fails,
       a.ts AS first_ts, b.ts AS last_ts
FROM f a JOIN f b ON a.user_id = b.user_id AND a.run = b.run AND b.pos > a.pos AND b.ts - a.ts < 2"""


def login_fail_daily(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins and close failure pairs per user and UTC day, for account review."""
    logins = _table(spark, base, "login_events")
    fails = (
        logins.distinct()
        .where(F.col("event_type") == "fail")
        .groupBy("user_id", M.utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("fails"))
    )
    pairs = (
        M.fail_pairs(logins)
        .groupBy("user_id", M.utc_day(F.col("second_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    return fails.join(pairs, ["user_id", "day"], "left").select(
        "user_id", "day", "fails", F.coalesce(F.col("pairs"), F.lit(0)).alias("pairs")
    )


LOGIN_FAIL_DAILY_SQL = f"""{_LOGINS},
n AS (SELECT *, LEAD(ts) OVER w AS nts, LEAD(event_type) OVER w AS ntype
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
p AS (SELECT user_id, CAST(to_timestamp(nts) AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS pairs
      FROM n WHERE event_type = 'fail' AND ntype = 'fail' AND nts - ts <= 2 GROUP BY 1, 2),
f AS (SELECT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS fails
      FROM l WHERE event_type = 'fail' GROUP BY 1, 2)
SELECT f.user_id, f.day, f.fails, COALESCE(p.pairs, 0) AS pairs FROM f LEFT JOIN p USING (user_id, day)"""


def order_timeout(spark: SparkSession, base: str) -> DataFrame:
    """Per create: paid when the next event is a pay within 15 minutes, else timed out.

    ``operators.monitoring.split_by_status`` gives the paid (main) and timed-out (side) outputs.
    """
    return M.order_timeouts(_table(spark, base, "order_events"), limit_s=900)


ORDER_TIMEOUT_SQL = f"""{_ORDERS},
n AS (SELECT *, LEAD(event_type) OVER w AS ntype, LEAD(ts) OVER w AS nts
      FROM o WINDOW w AS (PARTITION BY order_id ORDER BY ts, CASE event_type WHEN 'create' THEN 0 WHEN 'pay' THEN 1 ELSE 2 END, seq))
SELECT order_id, seq AS create_seq,
       CASE WHEN ntype = 'pay' AND nts - ts < 900 THEN 'paid' ELSE 'timeout' END AS status,
       ts AS create_ts, CASE WHEN ntype = 'pay' AND nts - ts < 900 THEN nts END AS pay_ts
FROM n WHERE event_type = 'create'"""


def order_payment_audit(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per order: paid in time, paid late, unpaid, or paid with no create."""
    return M.payment_audit(_table(spark, base, "order_events"), limit_s=900)


_AUDIT = f"""{_ORDERS},
c AS (SELECT order_id, arg_min(ts, (ts, seq)) AS cts FROM o WHERE event_type = 'create' GROUP BY 1),
p AS (SELECT order_id, arg_min(ts, (ts, seq)) AS pts, arg_min(tx_id, (ts, seq)) AS ptx FROM o WHERE event_type = 'pay' GROUP BY 1),
a AS (SELECT COALESCE(c.order_id, p.order_id) AS order_id,
             CASE WHEN c.order_id IS NULL THEN 'no_create' WHEN p.order_id IS NULL THEN 'unpaid'
                  WHEN pts - cts <= 900 THEN 'paid' ELSE 'paid_late' END AS outcome,
             cts AS create_ts, pts AS pay_ts, pts - cts AS delay_s, ptx
      FROM c FULL OUTER JOIN p ON c.order_id = p.order_id)"""

ORDER_PAYMENT_AUDIT_SQL = _AUDIT + """
SELECT order_id, outcome, create_ts, pay_ts, delay_s FROM a"""


def order_receipt_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Payments matched to provider receipts by transaction id, and what is left unmatched."""
    orders = _table(spark, base, "order_events")
    receipts = _table(spark, base, "receipts")
    return M.reconcile(M.paid_transactions(orders), receipts)


ORDER_RECEIPT_RECONCILE_SQL = f"""{_ORDERS},
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY seq) AS k FROM o
      WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY seq) AS k
      FROM (SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipts))
SELECT COALESCE(p.tx_id, r.tx_id) AS tx_id,
       CASE WHEN p.seq IS NOT NULL AND r.seq IS NOT NULL THEN 'matched' WHEN p.seq IS NOT NULL THEN 'pay_only' ELSE 'receipt_only' END AS status,
       p.seq AS pay_seq, p.order_id, p.ts AS pay_ts, r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id AND p.k = r.k"""


def payment_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders per creation day and audit outcome, and how many of their payments have a receipt."""
    audit = M.payment_audit(_table(spark, base, "order_events"), limit_s=900, with_tx=True)
    receipt_ids = _table(spark, base, "receipts").select(F.col("tx_id").alias("_rid"), F.lit(0).cast("long").alias("_part")).distinct()
    day = M.utc_day(F.when(F.col("outcome") == "no_create", F.col("pay_ts")).otherwise(F.col("create_ts")))
    # Orders without a payment would all share one join key; their order ids spread them instead. A second
    # column keeps them apart from receipts, which all have 0 there.
    unpaid = F.coalesce(F.col("_tx_id"), F.lit("")) == ""
    keyed = audit.withColumn("_key", F.when(~unpaid, F.col("_tx_id")).otherwise("")).withColumn(
        "_spread", F.when(unpaid, F.xxhash64("order_id").bitwiseOR(F.lit(1))).otherwise(0)
    )
    joined = keyed.join(receipt_ids, (F.col("_key") == F.col("_rid")) & (F.col("_spread") == F.col("_part")), "left")
    return joined.groupBy(day.alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("orders"), F.count("_rid").alias("with_receipt")
    )


PAYMENT_DAILY_SUMMARY_SQL = _AUDIT + """,
rid AS (SELECT DISTINCT tx_id FROM receipts)
SELECT CAST(to_timestamp(CASE WHEN outcome = 'no_create' THEN pay_ts ELSE create_ts END) AT TIME ZONE 'UTC' AS DATE) AS day,
       outcome, COUNT(*) AS orders, COUNT(rid.tx_id) AS with_receipt
FROM a LEFT JOIN rid ON a.ptx <> '' AND a.ptx = rid.tx_id GROUP BY 1, 2"""


def receipt_lag_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Per payment channel: matched receipts, receipts that came before their payment, and the mean
    and largest receipt lag (receipt time minus payment time, seconds), from the reconciliation."""
    matched = order_receipt_reconcile(spark, base).where(F.col("status") == "matched")
    lag = F.col("receipt_ts") - F.col("pay_ts")
    return matched.groupBy("pay_channel").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(lag < 0, 1)).alias("before_pay"),
        F.avg(lag).alias("mean_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


RECEIPT_LAG_BY_CHANNEL_SQL = f"""WITH m AS ({ORDER_RECEIPT_RECONCILE_SQL})
SELECT pay_channel, COUNT(*) AS receipts, COUNT(*) FILTER (WHERE receipt_ts - pay_ts < 0) AS before_pay,
       AVG(receipt_ts - pay_ts) AS mean_lag_s, MAX(receipt_ts - pay_ts) AS max_lag_s
FROM m WHERE status = 'matched' GROUP BY pay_channel"""


def login_fail_ip_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source address: failed logins, distinct accounts tried, and the first and last failure
    time; addresses that are missing are left out."""
    fails = _table(spark, base, "login_events").distinct().where((F.col("event_type") == "fail") & F.col("ip").isNotNull())
    return fails.groupBy("ip").agg(
        F.count(F.lit(1)).alias("fails"),
        F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


LOGIN_FAIL_IP_REPORT_SQL = f"""{_LOGINS}
SELECT ip, COUNT(*) AS fails, COUNT(DISTINCT user_id) AS users, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM l WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY ip"""


#: A sign-in limit in seconds: what an attempt costs, and the most credit that an account can save up.
ATTEMPT_COST, MOST_CREDIT = 60, 180


def login_limit_refusals(spark: SparkSession, base: str, **blocking) -> DataFrame:
    """Sign-in attempts that a limit per account would have refused, with the seconds still missing.

    An account gains a second of credit each second, up to ``MOST_CREDIT``, and each attempt costs
    ``ATTEMPT_COST``. What some attempts do to the credit is an addition between two bounds. Two of these in a
    row make another, so the fold's results merge and a busy account can be cut into blocks.
    """

    def then(a: tuple, b: tuple) -> tuple:
        (add, low, high), (more, least, most) = a, b
        return add + more, min(most, max(least, low + more)), min(most, max(least, high + more))

    def credit(before: tuple | None, ts: int) -> int:
        """What an attempt at ``ts`` finds after the attempts in ``before``, which began with full credit."""
        if before is None:
            return MOST_CREDIT
        _, last, (add, low, high) = before
        return min(MOST_CREDIT, min(high, max(low, MOST_CREDIT + add)) + ts - last)

    def refuse(before: tuple | None, seq: int, ts: int, event_type: str):
        if (found := credit(before, ts)) < ATTEMPT_COST:
            yield seq, ts, event_type, ATTEMPT_COST - found

    limit = UserFold(
        lift=lambda seq, ts, event_type: (ts, ts, (-ATTEMPT_COST, 0, MOST_CREDIT - ATTEMPT_COST)),
        merge=lambda a, b: (a[0], b[1], then(then(a[2], (b[0] - a[1], 0, MOST_CREDIT)), b[2])),
        emit=refuse,
        output="seq long, ts long, event_type string, wait_s long",
    )
    logins = read_table(spark, base, "login_events").select("seq", "user_id", "event_type", "ts")
    rows = event_blocks(logins, "user_id", F.col("ts") * 1000, "seq", **blocking)
    return limit.apply(rows, ["ts", "seq"], ["seq", "ts", "event_type"]).select("seq", "user_id", "ts", "event_type", "wait_s")


LOGIN_LIMIT_REFUSALS_SQL = """
WITH RECURSIVE n AS MATERIALIZED (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn
  FROM (SELECT DISTINCT seq, user_id, ts, event_type FROM login_events)),
f AS (SELECT *, CAST(180 AS BIGINT) AS found FROM n WHERE rn = 1
      UNION ALL
      SELECT n.*, LEAST(180, GREATEST(0, f.found - 60) + n.ts - f.ts) FROM f JOIN n ON n.user_id = f.user_id AND n.rn = f.rn + 1)
SELECT seq, user_id, ts, event_type, 60 - found AS wait_s FROM f WHERE found < 60"""
