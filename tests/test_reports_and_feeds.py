"""Shop reports and feed-line jobs match their SQL statements."""

from __future__ import annotations

import pytest

from eventide.plans import feed_jobs as FJ
from eventide.plans import shop_reports as SR

from conftest import assert_same_as_sql, duck, sf_dir

REPORTS = [
    "page_view_count", "unique_visitors", "hourly_traffic_report", "user_views_per_window",
    "visit_counts_on_close", "marketing_by_channel", "marketing_by_behavior", "ad_clicks_by_province",
    "union_all_users", "filter_rows", "marketing_funnel_by_channel", "ad_top_cities",
]
FEEDS = ["word_count_batch", "flat_map_words", "process_rows", "sensor_lines_to_table", "behavior_lines_to_table"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    base = sf_dir(scale)
    assert_same_as_sql(getattr(SR, name)(spark, base), getattr(SR, name.upper() + "_SQL"), base)


@pytest.mark.parametrize("name", FEEDS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_job_matches_sql(spark, name, scale):
    base = sf_dir(scale)
    assert_same_as_sql(getattr(FJ, name)(spark, base), getattr(FJ, name.upper() + "_SQL"), base)


def test_approximate_visitors_within_five_percent(spark):
    base = sf_dir("sf0.01")
    est = SR.unique_visitors_approx(spark, base).first().uv_estimate
    exact = duck(base).sql(SR.UNIQUE_VISITORS_SQL).fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("kind", ["sensor", "behavior"])
def test_valid_and_rejected_lines_cover_the_feed(spark, kind):
    base = sf_dir("odd")
    valid = getattr(FJ, f"{kind}_lines_to_table")(spark, base)
    rejected = getattr(FJ, f"{kind}_line_rejects")(spark, base)
    total = FJ.feed(spark, base, kind).count()
    assert valid.count() + rejected.count() == total
    assert rejected.count() > 0
    assert set(rejected.columns) == {"line_id", "line"}
