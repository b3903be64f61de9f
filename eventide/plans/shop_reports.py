"""Shop traffic, marketing and ad reports over activity, marketing, ad-click and page-visit logs.

All are grouped aggregates: Spark aggregates each input partition before the shuffle, so a crawler
account or a hot item costs one partial row per partition, not a hot task. The ``*_SQL`` constants
state each result for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows as W
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def page_views(df: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv``; case and spacing matter."""
    return df.where(F.col("behavior") == "pv")


def page_view_count(spark: SparkSession, base: str) -> DataFrame:
    """Total number of page views; on a stream the same aggregate runs in complete mode."""
    return page_views(_table(spark, base, "user_behavior")).agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEW_COUNT_SQL = "SELECT COUNT(*) AS pv FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users among page views.

    Spark plans the distinct as an aggregate on ``user_id`` first, so each partition sends one row per
    user, however many views the crawler account makes.
    """
    return page_views(_table(spark, base, "user_behavior")).agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_SQL = "SELECT COUNT(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers with a HyperLogLog++ sketch of fixed size per partition."""
    views = page_views(_table(spark, base, "user_behavior"))
    return views.agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("uv_estimate"))


def hourly_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact distinct viewers per clock hour (UTC, epoch-aligned)."""
    views = page_views(_table(spark, base, "user_behavior"))
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)
    return views.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )


HOURLY_TRAFFIC_REPORT_SQL = """
SELECT make_timestamp(CAST(floor(ts / 3600) AS BIGINT) * 3600 * 1000000) AS hour_start,
       COUNT(*) AS pv, COUNT(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1"""


def user_views_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Page views per user per 5 s window with the window bounds; nothing is dropped as late."""
    views = page_views(_table(spark, base, "user_behavior")).withColumn("t", F.timestamp_seconds("ts"))
    return W.time_window(views, "user_id", "t", 5_000, aggs={"views": F.count(F.lit(1))})


USER_VIEWS_PER_WINDOW_SQL = """
SELECT user_id, make_timestamp(CAST(floor(ts / 5) AS BIGINT) * 5 * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts / 5) AS BIGINT) * 5 + 5) * 1000000) AS window_end, COUNT(*) AS views
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2, 3"""


def visit_counts_on_close(spark: SparkSession, base: str) -> DataFrame:
    """Visits per user handle per 5 s window of the recorded clock.

    On a stream, a watermark on the clock and append mode emit each window once, when the clock passes
    its end; the batch result is the same set of windows.
    """
    visits = _table(spark, base, "page_visits").withColumn("t", F.timestamp_millis("ts"))
    if visits.isStreaming:
        visits = visits.withWatermark("t", "0 seconds")
    return W.time_window(visits, "user", "t", 5_000, aggs={"visits": F.count(F.lit(1))})


VISIT_COUNTS_ON_CLOSE_SQL = """
SELECT "user", make_timestamp(CAST(floor(ts / 5000) AS BIGINT) * 5000 * 1000) AS window_start,
       make_timestamp((CAST(floor(ts / 5000) AS BIGINT) * 5000 + 5000) * 1000) AS window_end, COUNT(*) AS visits
FROM page_visits GROUP BY 1, 2, 3"""


def marketing_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events per channel and behaviour."""
    return _table(spark, base, "marketing_events").groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("n"))


MARKETING_BY_CHANNEL_SQL = "SELECT channel, behavior, COUNT(*) AS n FROM marketing_events GROUP BY 1, 2"


def marketing_by_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return _table(spark, base, "marketing_events").groupBy("behavior").agg(F.count(F.lit(1)).alias("n"))


MARKETING_BY_BEHAVIOR_SQL = "SELECT behavior, COUNT(*) AS n FROM marketing_events GROUP BY 1"


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Ad clicks per province; the ad is not part of the key."""
    return _table(spark, base, "ad_click_log").groupBy("province").agg(F.count(F.lit(1)).alias("clicks"))


AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, COUNT(*) AS clicks FROM ad_click_log GROUP BY 1"


def union_all_users(spark: SparkSession, base: str) -> DataFrame:
    """User ids of ad clicks and marketing events, duplicates kept, each tagged ``user_<id>``."""
    clicks = _table(spark, base, "ad_click_log").select("user_id")
    marketing = _table(spark, base, "marketing_events").select("user_id")
    both = clicks.unionByName(marketing)
    return both.select("user_id", F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("tag"))


UNION_ALL_USERS_SQL = """
SELECT user_id, 'user_' || CAST(user_id AS VARCHAR) AS tag FROM ad_click_log
UNION ALL
SELECT user_id, 'user_' || CAST(user_id AS VARCHAR) AS tag FROM marketing_events"""


def filter_rows(spark: SparkSession, base: str, user: str = "v00000001") -> DataFrame:
    """One user's page visits, repeats included; the predicate reaches the Parquet scan."""
    return _table(spark, base, "page_visits").where(F.col("user") == user).select("user", "url", "ts")


FILTER_ROWS_SQL = """SELECT "user", url, ts FROM page_visits WHERE "user" = 'v00000001'"""


def marketing_funnel_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Per channel: downloads, installs, updates and uninstalls, and installs per download.

    One grouped aggregate with a conditional count per behaviour, so the channel skew is absorbed by
    partial aggregation.
    """
    events = _table(spark, base, "marketing_events")
    count_of = lambda b: F.count(F.when(F.col("behavior") == b, 1))
    funnel = events.groupBy("channel").agg(
        count_of("download").alias("downloads"),
        count_of("install").alias("installs"),
        count_of("update").alias("updates"),
        count_of("uninstall").alias("uninstalls"),
    )
    rate = F.when(F.col("downloads") > 0, F.col("installs") / F.col("downloads"))
    return funnel.withColumn("install_rate", rate)


MARKETING_FUNNEL_BY_CHANNEL_SQL = """
SELECT channel,
       COUNT(*) FILTER (WHERE behavior = 'download') AS downloads,
       COUNT(*) FILTER (WHERE behavior = 'install') AS installs,
       COUNT(*) FILTER (WHERE behavior = 'update') AS updates,
       COUNT(*) FILTER (WHERE behavior = 'uninstall') AS uninstalls,
       CASE WHEN COUNT(*) FILTER (WHERE behavior = 'download') > 0
            THEN COUNT(*) FILTER (WHERE behavior = 'install') / COUNT(*) FILTER (WHERE behavior = 'download') END AS install_rate
FROM marketing_events GROUP BY channel"""


def ad_top_cities(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The n cities with most ad clicks in each province (ties by city name); clicks without a city
    are left out of the ranking.

    The clicks are counted per (province, city) first; the ranking runs over that small table, and
    ``rank <= n`` is planned as a window group limit.
    """
    from pyspark.sql import Window

    counts = (
        _table(spark, base, "ad_click_log")
        .where(F.col("city").isNotNull())
        .groupBy("province", "city")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("province").orderBy(F.col("clicks").desc(), F.col("city"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


AD_TOP_CITIES_SQL = """
WITH c AS (SELECT province, city, COUNT(*) AS clicks FROM ad_click_log WHERE city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY province ORDER BY clicks DESC, city) AS INTEGER) AS rank FROM c)
SELECT province, city, clicks, rank FROM r WHERE rank <= 3"""
