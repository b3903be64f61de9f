"""Login and order monitors match their SQL statements, also with heavy keys cut into blocks."""

from __future__ import annotations

import pytest

from eventide.operators import monitoring as M
from eventide.plans import monitoring_jobs as J
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, sf_dir

JOBS = [
    "login_fail_pairs", "login_fail_runs", "login_fail_daily", "order_timeout", "order_payment_audit",
    "order_receipt_reconcile", "payment_daily_summary", "receipt_lag_by_channel", "login_fail_ip_report",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    base = sf_dir(scale)
    assert_same_as_sql(getattr(J, name)(spark, base), getattr(J, name.upper() + "_SQL"), base)


def test_monitors_cut_into_blocks(spark):
    base = sf_dir("odd")
    logins = read_table(spark, base, "login_events")
    orders = read_table(spark, base, "order_events")
    receipts = read_table(spark, base, "receipts")
    cut = dict(hot_rows=0, block_ms=3_000)
    assert_same_as_sql(M.fail_pairs(logins, **cut), J.LOGIN_FAIL_PAIRS_SQL, base)
    assert_same_as_sql(M.fail_runs(logins, **cut), J.LOGIN_FAIL_RUNS_SQL, base)
    assert_same_as_sql(M.order_timeouts(orders, **cut), J.ORDER_TIMEOUT_SQL, base)
    rec = M.reconcile(M.paid_transactions(orders), receipts, hot_rows=0, block_rows=5)
    assert_same_as_sql(rec, J.ORDER_RECEIPT_RECONCILE_SQL, base)


def test_monitors_with_heavy_accounts(spark):
    base = sf_dir("sf0.01")
    logins = read_table(spark, base, "login_events")
    assert_same_as_sql(M.fail_pairs(logins, hot_rows=50), J.LOGIN_FAIL_PAIRS_SQL, base)
    assert_same_as_sql(M.fail_runs(logins, hot_rows=50), J.LOGIN_FAIL_RUNS_SQL, base)


def test_every_payment_and_receipt_appears_once(spark):
    base = sf_dir("odd")
    rec = J.order_receipt_reconcile(spark, base)
    pays = rec.where("pay_seq is not null").groupBy("pay_seq").count().where("count > 1").count()
    recs = rec.where("receipt_seq is not null").groupBy("receipt_seq").count().where("count > 1").count()
    assert pays == 0 and recs == 0
    assert {r.status for r in rec.select("status").distinct().collect()} == {"matched", "pay_only", "receipt_only"}


def test_timeouts_split_into_two_outputs(spark):
    paid, late = M.split_by_status(J.order_timeout(spark, sf_dir("sf0.01")))
    assert paid.where("status <> 'paid'").count() == 0
    assert late.count() > 0 and late.where("pay_ts is not null").count() == 0
