"""What accounts do over days: takeovers, ad-click floods, popular and related items, purchase credit and retention.

Rows are counted per account and instant (or item and five minutes) before anything is ordered or joined,
so a crawler account or a hot item is small by then. The ``*_SQL`` constants state each result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import monitoring as M
from eventide.operators.sequence import next_where, running
from eventide.operators.windows import event_blocks
from eventide.session import saved_table, use_utc
from eventide.sources.tables import read_table

DAY_S = 86_400


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def activity_after(incidents: DataFrame, actions: DataFrame, span_s: int = DAY_S) -> DataFrame:
    """Add ``actions`` and ``buys``: the account's rows from ``login_ts`` (inclusive) to ``span_s`` later.

    Both are differences of running totals at the two ends of the span, so an account with many incidents
    and many rows costs one ordered pass instead of a join of all with all.
    """
    counts = (
        actions.join(incidents.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id", "ts")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("behavior") == "buy", 1)).alias("b"))
        .withColumns({"login_seq": F.lit(None).cast("long"), "sign": F.lit(0)})
    )
    nothing = {"n": F.lit(0).cast("long"), "b": F.lit(0).cast("long")}
    ends = [
        incidents.select("user_id", (F.col("login_ts") + shift).alias("ts"), "login_seq", F.lit(sign).alias("sign"))
        for shift, sign in ((0, -1), (span_s, 1))
    ]
    marks = ends[0].union(ends[1]).withColumns(nothing)
    kb = event_blocks(counts.unionByName(marks), "user_id", F.col("ts") * 1000)
    # At one instant the ends come before the account's rows, which then belong to the span that starts.
    order = [F.col("ts"), F.when(F.col("sign") != 0, 0).otherwise(1)]
    totals = running(kb, order, [("_n", "sum", F.col("n")), ("_b", "sum", F.col("b"))])
    found = totals.where("sign <> 0").groupBy("login_seq").agg(
        F.sum(F.col("_n") * F.col("sign")).alias("actions"), F.sum(F.col("_b") * F.col("sign")).alias("buys")
    )
    return incidents.join(found, "login_seq", "left")


def account_takeover_report(spark: SparkSession, base: str) -> DataFrame:
    """Logins that succeed right after three or more failures within ten minutes, with the account's shop
    activity over the next day."""
    incidents = saved_table(M.success_after_failures(_table(spark, base, "login_events"), 3, 600))
    report = activity_after(incidents, _table(spark, base, "user_behavior"))
    return report.select("user_id", "login_seq", "login_ts", "ip", "fails", "first_fail_ts", "actions", "buys")


ACCOUNT_TAKEOVER_REPORT_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, ip, event_type, ts FROM login_events),
g AS (SELECT *, COALESCE(SUM(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp FROM l),
i AS (SELECT s.user_id, s.seq AS login_seq, s.ts AS login_ts, s.ip, COUNT(*) AS fails, MIN(f.ts) AS first_fail_ts
      FROM g s JOIN g f ON s.user_id = f.user_id AND s.grp = f.grp AND f.event_type = 'fail' AND f.ts >= s.ts - 600
      WHERE s.event_type = 'success' GROUP BY ALL HAVING COUNT(*) >= 3)
SELECT i.*, COUNT(b.ts) AS actions, COUNT(*) FILTER (WHERE b.behavior = 'buy') AS buys
FROM i LEFT JOIN user_behavior b ON b.user_id = i.user_id AND b.ts >= i.login_ts AND b.ts < i.login_ts + 86400
GROUP BY ALL"""


def _judged_clicks(clicks: DataFrame, limit: int) -> DataFrame:
    """Clicks counted per account, ad, day and province, each with the account's total on that ad and day."""
    counts = clicks.groupBy("user_id", "ad_id", M.utc_day(F.col("ts")).alias("day"), "province").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    total = F.sum("clicks").over(Window.partitionBy("user_id", "ad_id", "day"))
    return counts.withColumn("total", total).withColumn("flood", F.col("total") > limit)


def ad_click_floods(clicks: DataFrame, limit: int = 20) -> DataFrame:
    """Every flood: an account with more than ``limit`` clicks on one ad in one UTC day."""
    floods = _judged_clicks(clicks, limit).where("flood")
    return floods.select("user_id", "ad_id", "day", F.col("total").alias("clicks")).distinct()


def ad_click_flood_report(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    """Clicks per province and day, how many belong to no flood, and the accounts that flooded.

    ``ad_click_floods`` lists the floods themselves.
    """
    judged = _judged_clicks(_table(spark, base, "ad_click_log"), limit)
    return judged.groupBy("province", "day").agg(
        F.sum("clicks").alias("clicks"),
        F.sum(F.when(F.col("flood"), 0).otherwise(F.col("clicks"))).alias("valid_clicks"),
        F.count_distinct(F.when(F.col("flood"), F.col("user_id"))).alias("flood_users"),
    )


_FLOODS = """
WITH c AS (SELECT *, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM ad_click_log),
f AS (SELECT user_id, ad_id, day, COUNT(*) AS clicks FROM c GROUP BY ALL HAVING COUNT(*) > 20)"""

AD_CLICK_FLOODS_SQL = _FLOODS + "SELECT * FROM f"

AD_CLICK_FLOOD_REPORT_SQL = _FLOODS + """
SELECT province, day, COUNT(*) AS clicks, COUNT(*) FILTER (WHERE f.clicks IS NULL) AS valid_clicks,
       COUNT(DISTINCT CASE WHEN f.clicks IS NOT NULL THEN user_id END) AS flood_users
FROM c LEFT JOIN f USING (user_id, ad_id, day) GROUP BY province, day"""


def _contenders(counts: DataFrame, n: int, reach_s: int) -> DataFrame:
    """``counts`` without items that are not among the ``n`` most viewed in any window over the step.

    The step's own ``n``-th count is a bar that ``n`` items reach in each of these windows. An item with fewer views
    in all of them together, which begin or end at most ``reach_s`` from the step, ranks in none.
    """
    place = F.row_number().over(Window.partitionBy("step").orderBy(F.col("views").desc()))
    bars = counts.withColumn("place", place).where(F.col("place") == n).select(
        F.col("step").alias("bar_step"), F.col("views").alias("bar")
    )
    around = Window.partitionBy("item_id").orderBy("step").rangeBetween(-reach_s, reach_s)
    # Null-safe, so that no inferred filter keeps Spark from using the shuffled counts for both sides.
    same_step = F.col("step").eqNullSafe(F.col("bar_step"))
    near = counts.withColumn("near", F.sum("views").over(around)).join(bars, same_step, "left")
    return near.where(F.col("bar").isNull() | (F.col("near") >= F.col("bar"))).select("item_id", "step", "views")


def hot_items_ranking(spark: SparkSession, base: str, n: int = 3, size_s: int = 3600, step_s: int = 300) -> DataFrame:
    """The ``n`` most viewed items of the past hour, every five minutes (ties by item id).

    Views are counted per item and step first, and these counts are summed into the windows that cover
    the step. Counts of items that cannot rank in any of these windows are dropped before that. The ranking
    keeps ``n`` rows per window in every task before it shuffles.
    """
    views = _table(spark, base, "user_behavior").where(F.col("behavior") == "pv")
    step = (F.floor(F.col("ts") / step_s) * step_s).alias("step")
    counts = views.groupBy("item_id", step).agg(F.count(F.lit(1)).alias("views"))
    starts = F.sequence(F.col("step") - size_s + step_s, F.col("step"), F.lit(step_s).cast("long"))
    totals = _contenders(counts, n, size_s - step_s).select("item_id", "views", F.explode(starts).alias("start")).groupBy("start", "item_id").agg(
        F.sum("views").alias("views")
    )
    best = Window.partitionBy("start").orderBy(F.col("views").desc(), "item_id")
    ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size_s).alias("window_end"),
        "rank",
        "item_id",
        "views",
    )


HOT_ITEMS_RANKING_SQL = """
WITH w AS (SELECT item_id, (CAST(floor(ts / 300) AS BIGINT) - k) * 300 AS s
           FROM user_behavior, range(12) t(k) WHERE behavior = 'pv'),
c AS (SELECT s, item_id, COUNT(*) AS views FROM w GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY s ORDER BY views DESC, item_id) AS INTEGER) AS rank FROM c)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end, rank, item_id, views
FROM r WHERE rank <= 3"""


def credited_purchases(purchases: DataFrame, touches: DataFrame, within_ms: int) -> DataFrame:
    """Each account's purchases with its latest touch at or before them, at most ``within_ms`` earlier.

    ``purchases`` holds ``(user_id, t)`` and ``touches`` ``(user_id, t, touch, channel)``, times in ms.
    Returns ``(user_id, t, purchases, touch, channel)``, one row per account and instant. Of several
    touches at one instant, marketing beats ads and the first channel wins.
    """
    bought = purchases.groupBy("user_id", "t").agg(F.count(F.lit(1)).alias("purchases"))
    marketing = F.col("touch") == "marketing"
    # "marketing" is also the larger of the two names.
    touched = touches.where("user_id is not null").groupBy("user_id", "t").agg(
        F.max("touch").alias("touch"), F.min(F.when(marketing, F.col("channel"))).alias("channel")
    )
    both = bought.unionByName(touched, allowMissingColumns=True).withColumn("at", F.col("t"))
    kb = event_blocks(both, "user_id", F.col("t"))
    order = [F.col("t"), F.col("purchases").isNotNull()]
    is_touch = F.col("purchases").isNull()
    last = next_where(kb, order, is_touch, ["at", "touch", "channel"], name="last", direction="prev")
    recent = F.col("t") - F.col("last.at") <= within_ms
    return last.where("purchases is not null").select(
        "user_id",
        "t",
        "purchases",
        F.when(recent, F.col("last.touch")).otherwise("none").alias("touch"),
        F.when(recent, F.col("last.channel")).alias("channel"),
    )


def purchase_attribution(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Purchases and buyers per day and the marketing event or ad click that came last before them."""
    ms: Column = F.col("ts") * 1000
    bought = _table(spark, base, "user_behavior").where(F.col("behavior") == "buy").select("user_id", ms.alias("t"))
    marketing = _table(spark, base, "marketing_events").where(~F.col("behavior").eqNullSafe("uninstall"))
    ads = _table(spark, base, "ad_click_log")
    touches = marketing.select("user_id", F.col("ts").alias("t"), F.lit("marketing").alias("touch"), "channel").union(
        ads.select("user_id", ms, F.lit("ad"), F.lit(None).cast("string"))
    )
    credited = credited_purchases(bought, touches, days * DAY_S * 1000)
    return credited.groupBy(M.utc_day(F.floor(F.col("t") / 1000)).alias("day"), "touch", "channel").agg(
        F.sum("purchases").alias("purchases"), F.count_distinct("user_id").alias("buyers")
    )


PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT ROW_NUMBER() OVER () AS n, user_id, ts * 1000 AS t FROM user_behavior WHERE behavior = 'buy'),
t AS (SELECT user_id, ts AS t, 1 AS best, channel FROM marketing_events WHERE behavior IS DISTINCT FROM 'uninstall'
      UNION ALL SELECT user_id, ts * 1000, 0, NULL FROM ad_click_log),
j AS (SELECT p.n, p.user_id, p.t, t.best, t.channel,
             ROW_NUMBER() OVER (PARTITION BY p.n ORDER BY t.t DESC, t.best DESC, t.channel NULLS LAST) AS k
      FROM p LEFT JOIN t ON t.user_id = p.user_id AND t.t <= p.t AND t.t >= p.t - 7 * 86400000)
SELECT CAST(to_timestamp(t / 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE best WHEN 1 THEN 'marketing' WHEN 0 THEN 'ad' ELSE 'none' END AS touch, channel,
       COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers
FROM j WHERE k = 1 GROUP BY ALL"""


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Of the accounts first seen on each day, how many are active on each later day.

    Rows shrink to one per account and day first; cohort sizes are the active accounts of day 0.
    """
    actions = _table(spark, base, "user_behavior").where("user_id is not null")
    days = actions.groupBy("user_id", M.utc_day(F.col("ts")).alias("day")).agg(F.lit(1))
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = first.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active")
    )
    size = F.max(F.when(F.col("day_number") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return active.select(
        "cohort_day", "day_number", size.alias("cohort_size"), "active", (F.col("active") / size).alias("retention")
    )


RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM user_behavior),
f AS (SELECT user_id, MIN(day) AS cohort_day FROM d GROUP BY 1),
s AS (SELECT cohort_day, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, cohort_size, COUNT(*) AS active,
       COUNT(*) / cohort_size AS retention
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size"""


#: Wanted items that one task pairs with each other at a time, on average.
BASKET_PART = 256


def shared_wants(wants: DataFrame) -> DataFrame:
    """Pairs of items that two or more users want: ``(x, y, shared)``, each pair once.

    ``wants`` holds distinct rows ``(user_id, item_id)``. ``x`` and ``y`` are structs of ``item_id``, ``users``
    (how many want the item) and ``top``. Items that only one user wants are in no such pair and go first.
    A large basket is cut into parts, and every two parts are paired in a task of their own. The user with
    the largest basket, who may be a script that wants everything, forms no pairs: one that nobody else has
    does not count, and for the others ``top`` tells whether that user wants the item too.
    """
    baskets = wants.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    largest = baskets.agg(F.max_by("user_id", F.struct("size", "user_id")).alias("largest"))
    marked = wants.join(F.broadcast(largest)).withColumn("own", F.col("user_id") == F.col("largest"))
    items = marked.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"), F.max("own").alias("top")).where("users > 1")
    parts = F.ceil(F.col("size") / BASKET_PART)
    placed = (
        marked.where("not own")
        .join(items, "item_id")
        .join(baskets, "user_id")
        .select(
            "user_id",
            F.struct("item_id", "users", "top").alias("item"),
            F.pmod(F.xxhash64("item_id"), parts).alias("part"),
            F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"),
        )
    )
    cells = placed.groupBy("user_id", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right")).agg(
        F.collect_list(F.struct("item", "part")).alias("wanted")
    )
    ones = cells.select((F.col("left") == F.col("right")).alias("alone"), "wanted", F.explode("wanted").alias("one"))
    later = lambda w: (w["item"]["item_id"] > F.col("one.item.item_id")) & (F.col("alone") | (w["part"] != F.col("one.part")))
    pairs = ones.select(F.col("one.item").alias("x"), F.explode(F.filter("wanted", later)).alias("w"))
    counted = pairs.groupBy("x", F.col("w.item").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    shared = F.col("n") + (F.col("x.top") & F.col("y.top")).cast("long")
    return counted.select("x", "y", shared.alias("shared")).where("shared > 1")


def related_items(spark: SparkSession, base: str, best: int = 3) -> DataFrame:
    """For each item, the ``best`` items that most of the users who want it want too.

    A user wants what they put into the cart, marked or bought. The score is the share of users who want
    both items among those who want either."""
    actions = _table(spark, base, "user_behavior").where(F.col("behavior").isin("cart", "fav", "buy"))
    pairs = shared_wants(actions.select("user_id", "item_id").dropna().distinct())
    score = F.col("shared") / (F.col("x.users") + F.col("y.users") - F.col("shared"))
    sides = F.array(F.struct(F.col("x.item_id"), F.col("y.item_id").alias("related_id")), F.struct(F.col("y.item_id"), F.col("x.item_id").alias("related_id")))
    both = pairs.select(F.inline(sides), F.col("shared").alias("shared_users"), score.alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.desc("shared_users"), "related_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "related_id", "shared_users", "score")


RELATED_ITEMS_SQL = """
WITH w AS (SELECT DISTINCT user_id, item_id FROM user_behavior
           WHERE behavior IN ('cart', 'fav', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL),
c AS (SELECT item_id, COUNT(*) AS users FROM w GROUP BY 1),
p AS (SELECT a.item_id, b.item_id AS related_id, COUNT(*) AS shared_users
      FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2 HAVING COUNT(*) > 1),
s AS (SELECT p.*, shared_users / (c.users + d.users - shared_users) AS score
      FROM p JOIN c USING (item_id) JOIN c d ON d.item_id = related_id)
SELECT item_id, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, shared_users DESC, related_id) AS INTEGER) AS rank,
       related_id, shared_users, score
FROM s QUALIFY rank <= 3"""
