"""Pattern jobs match their SQL statements; the general matcher agrees with the native forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators.pattern_matcher import begin, match_pattern
from eventide.plans import monitoring_jobs as MJ
from eventide.plans import pattern_jobs as J
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, sf_dir

JOBS = [
    "pattern_single", "pattern_conditions", "pattern_times", "pattern_times_range", "pattern_one_or_more",
    "pattern_until", "pattern_next", "pattern_within", "pattern_consecutive", "pattern_not_next",
    "pattern_followed_by", "pattern_not_followed_by", "pattern_followed_by_any", "pattern_combinations",
    "pattern_optional", "pattern_greedy", "pattern_group",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name):
    base = sf_dir("sf0.01")
    assert_same_as_sql(getattr(J, name)(spark, base), getattr(J, name.upper() + "_SQL"), base)


CUT_JOBS = [
    "pattern_times_range", "pattern_until", "pattern_next", "pattern_not_next", "pattern_followed_by",
    "pattern_not_followed_by", "pattern_greedy", "pattern_group", "pattern_optional",
]


def test_native_forms_with_keys_cut_into_blocks(spark, monkeypatch):
    base = sf_dir("odd")
    real = J.rows
    monkeypatch.setattr(J, "rows", lambda s, b: real(s, b, hot_rows=0, block_ms=2_000))
    for name in CUT_JOBS:
        assert_same_as_sql(getattr(J, name)(spark, base), getattr(J, name.upper() + "_SQL"), base)


def test_native_forms_with_heavy_sensors(spark, monkeypatch):
    base = sf_dir("sf0.01")
    real = J.rows
    monkeypatch.setattr(J, "rows", lambda s, b: real(s, b, hot_rows=400))
    for name in ["pattern_times_range", "pattern_until", "pattern_followed_by", "pattern_group", "pattern_greedy"]:
        assert_same_as_sql(getattr(J, name)(spark, base), getattr(J, name.upper() + "_SQL"), base)


def _general(df, pattern, **kw):
    return match_pattern(df, pattern, "id", "ts", "seq", **kw).select("id", "seqs", "first_ts", "last_ts")


@pytest.mark.parametrize("cut", [dict(hot_rows=None), dict(hot_rows=0, block_ms=600_000)], ids=["whole", "cut"])
def test_general_matcher_agrees_with_native_forms(spark, cut):
    base = sf_dir("sf0.01")
    df = read_table(spark, base, "sensor_readings")
    hi, lo = J.high(), J.low()
    w = J.WITHIN_MS
    cases = [
        (begin("a", hi).times_or_more(2).within(w), J.PATTERN_ONE_OR_MORE_SQL),
        (begin("a", hi).followed_by_any("b", lo).within(w), J.PATTERN_FOLLOWED_BY_ANY_SQL),
        (begin("a", hi).times(2).allow_combinations().within(w), J.PATTERN_COMBINATIONS_SQL),
        (begin("a", hi).times(2).optional().followed_by_any("b", lo).within(w), J.PATTERN_OPTIONAL_SQL),
        (begin("a", hi).next("b", lo).within(2_000), J.PATTERN_WITHIN_SQL),
    ]
    for pattern, sql in cases:
        assert_same_as_sql(_general(df, pattern, **cut), sql, base)


def test_general_matcher_without_practical_bound_equals_unbounded_forms(spark):
    base = sf_dir("sf0.001")
    df = read_table(spark, base, "sensor_readings")
    hi, lo = J.high(), J.low()
    far = 10**13
    cases = [
        (begin("a", hi).times(2, 4).within(far), J.PATTERN_TIMES_RANGE_SQL),
        (begin("a", hi).followed_by("b", lo).within(far), J.PATTERN_FOLLOWED_BY_SQL),
        (begin("a", hi).times(2, 3).greedy().next("c", F.col("vc") == J.GREEDY_END_LEVEL).within(far), J.PATTERN_GREEDY_SQL),
        (begin("a", hi).times(2).consecutive().within(far), J.PATTERN_CONSECUTIVE_SQL),
    ]
    for pattern, sql in cases:
        assert_same_as_sql(_general(df, pattern, hot_rows=None), sql, base)


def test_general_matcher_finds_failed_login_runs(spark):
    base = sf_dir("odd")
    logins = read_table(spark, base, "login_events")
    pattern = begin("fail", F.col("event_type") == "fail").times_or_more(2).consecutive().within(2_000)
    got = match_pattern(logins, pattern, "user_id", "ts", "seq", ts_to_ms=1000, hot_rows=0, block_ms=5_000)
    got = got.select(
        "user_id", F.col("seqs")[0].alias("first_seq"), F.element_at("seqs", -1).alias("last_seq"),
        F.size("seqs").alias("fails"), "first_ts", "last_ts",
    )
    assert_same_as_sql(got, MJ.LOGIN_FAIL_RUNS_SQL, base)


def test_general_query_reads_all_three_tables(spark):
    out = J.match_pattern_general(spark, sf_dir("sf0.01"))
    sources = {r.source for r in out.select("source").distinct().collect()}
    assert sources == {"login_events", "order_events", "sensor_readings"}
