"""Account reports, episodes and window results match their SQL statements; loads can be repeated."""

from __future__ import annotations

import datetime
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.functions.udfs import TableAggregate
from eventide.operators import lateness as LT
from eventide.operators import monitoring as M
from eventide.operators.windows import event_blocks
from eventide.plans import customer_reports as CR
from eventide.plans import feed_jobs, lateness_jobs, sensor_jobs
from eventide.sinks import feed_tables
from eventide.sources.tables import SCHEMAS, read_table

from conftest import assert_same_as_sql, sf_dir, spark_rows

JOBS = {
    "account_takeover_report": CR,
    "ad_click_flood_report": CR,
    "hot_items_ranking": CR,
    "purchase_attribution": CR,
    "retention_cohorts": CR,
    "related_items": CR,
    "feed_daily_load": feed_jobs,
    "high_water_episodes": sensor_jobs,
    "rising_level_alarm": sensor_jobs,
    "window_firings": lateness_jobs,
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    base = sf_dir(scale)
    assert_same_as_sql(getattr(JOBS[name], name)(spark, base), getattr(JOBS[name], name.upper() + "_SQL"), base)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rising_level_rules_in_spark_sql(spark, scale):
    base = sf_dir(scale)
    assert_same_as_sql(sensor_jobs.rising_level_alarm_sql(spark, base), sensor_jobs.RISING_LEVEL_ALARM_SQL, base)


def test_items_that_cannot_rank_are_dropped_before_windows(spark):
    counts = [
        (1, 0, 10), (2, 0, 11), (None, 0, 12),
        (4, 0, 1), (4, 300, 8),  # At most 9 in any window, where three items have 10 or more.
        (5, 0, 1), (5, 3_300, 9),  # 10 in the window from 0: a tie, which the item id decides.
        (6, 0, 1), (6, 3_600, 50),  # No window holds both.
        (7, None, 1),
    ]
    rows = spark.createDataFrame(counts, "item_id long, step long, views long")
    left = [(x.item_id, x.step, x.views) for x in CR._contenders(rows, 3, 3_300).collect()]
    dropped = {(4, 0, 1), (6, 0, 1)}
    assert sorted(left, key=str) == sorted(set(counts) - dropped, key=str)


@pytest.mark.parametrize("skew", [0, 3])
def test_hot_items_with_even_and_uneven_popularity(spark, tmp_path, skew):
    draw = random.Random(skew)
    views = [
        (1, int(40 * draw.random() ** (skew + 1)), 1, draw.choice(["pv", "pv", "pv", "buy"]), int(draw.choice([2_000, 90_000]) * draw.random()) - 600)
        for _ in range(3_000)
    ]
    # Some rows come twice, and the last window holds one item.
    views += [*views[:200], (1, 5, 1, "pv", 200_000)]
    spark.createDataFrame(views, SCHEMAS["user_behavior"]).coalesce(1).write.parquet(f"{tmp_path}/rows")
    (part,) = tmp_path.glob("rows/*.parquet")
    part.rename(tmp_path / "user_behavior.parquet")
    assert_same_as_sql(CR.hot_items_ranking(spark, str(tmp_path)), CR.HOT_ITEMS_RANKING_SQL, str(tmp_path))


def test_flood_list(spark):
    base = sf_dir("odd")
    assert_same_as_sql(CR.ad_click_floods(read_table(spark, base, "ad_click_log")), CR.AD_CLICK_FLOODS_SQL, base)


def test_takeovers_and_episodes_do_not_depend_on_the_blocks(spark):
    base = sf_dir("odd")
    logins = read_table(spark, base, "login_events")
    whole = M.success_after_failures(logins, 3, 600)
    cut = M.success_after_failures(logins, 3, 600, hot_rows=0, block_ms=60_000)
    assert spark_rows(whole) == spark_rows(cut)
    rows = read_table(spark, base, "sensor_readings").where("vc is not null")
    high = TableAggregate(F.col("vc") >= 50, {"first": F.min("ts"), "n": F.count(F.lit(1))})
    found = [
        spark_rows(high.apply(event_blocks(rows, "id", F.col("ts"), "seq", **b), [F.col("ts"), F.col("seq")]))
        for b in ({}, {"hot_rows": 0, "block_ms": 60_000})
    ]
    assert found[0] == found[1]


def test_purchases_at_the_same_instant_and_after_a_week(spark):
    week = 7 * 86_400_000
    # Purchases and touches made up for the test (account, time in ms).
    bought = spark.createDataFrame([(1, week), (1, week), (1, week + 1), (2, 5), (None, 9)], "user_id long, t long")
    touches = spark.createDataFrame(
        [(1, 0, "ad", None), (1, 0, "marketing", "b"), (1, 0, "marketing", "a"), (2, 6, "ad", None), (None, 1, "ad", None)],
        "user_id long, t long, touch string, channel string",
    )
    got = {(r.user_id, r.t): (r.purchases, r.touch, r.channel) for r in CR.credited_purchases(bought, touches, week).collect()}
    assert got == {
        (1, week): (2, "marketing", "a"),
        (1, week + 1): (1, "none", None),
        (2, 5): (1, "none", None),
        (None, 9): (1, "none", None),
    }


def test_loading_a_day_again_replaces_its_rows(spark):
    path = tempfile.mkdtemp(prefix="eventide-feeds-")
    first, second = (datetime.datetime(2026, 5, d, 12, tzinfo=datetime.timezone.utc) for d in (4, 5))
    # Lines made up for the test, among them two that do not parse.
    day1 = [(1, "sensor", "ws_1,1000,5", first), (2, "sensor", "ws_1,,5", first), (3, "other", "x", first)]
    day2 = [(4, "behavior", "1,2,3,pv,5", second), (5, "words", "", second)]
    make = lambda rows: spark.createDataFrame(rows, SCHEMAS["feed_lines"])
    feed_tables.load_lines(make(day1 + day2), path)
    before = spark_rows(feed_tables.daily_load(spark, path))
    assert len(before[1]) == 4
    feed_tables.load_lines(make(day1), path)
    assert spark_rows(feed_tables.daily_load(spark, path)) == before
    assert feed_tables.read_loaded(spark, path, "rejected").count() == 2
    # The corrected day has no bad line left.
    feed_tables.load_lines(make([(1, "sensor", "ws_1,1000,5", first)]), path)
    assert feed_tables.read_loaded(spark, path, "rejected").count() == 0
    assert feed_tables.read_loaded(spark, path, "sensor").count() == 1
    assert feed_tables.read_loaded(spark, path, "behavior").count() == 1


def test_last_firing_holds_the_final_count(spark):
    base = sf_dir("odd")
    fired = lateness_jobs.window_firings(spark, base).groupBy("id", "window_start").agg(F.max("readings").alias("n"))
    final = LT.watermarked_counts(read_table(spark, base, "sensor_readings"), 5_000, 2_000, 2_000)
    assert spark_rows(fired) == spark_rows(final.select("id", "window_start", F.col("readings").alias("n")))


def test_items_pair_across_the_parts_of_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(CR, "BASKET_PART", 4)
    r = random.Random(5)
    baskets = {u: set(r.sample(range(40), size)) for u, size in enumerate([40, 30, 12, 9, 3, 1, 40])}
    rows = [(u, i) for u, items in baskets.items() for i in items]
    found = CR.shared_wants(spark.createDataFrame(rows, "user_id long, item_id long")).collect()
    users = lambda *items: sum(own.issuperset(items) for own in baskets.values())
    want = {(a, b): users(a, b) for a in range(40) for b in range(a + 1, 40)}
    assert {(f.x.item_id, f.y.item_id): f.shared for f in found} == want and len(found) == len(want)
    assert all(f.x.users == users(f.x.item_id) for f in found)
    assert CR.shared_wants(spark.createDataFrame([], "user_id long, item_id long")).count() == 0
