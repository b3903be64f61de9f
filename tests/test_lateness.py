"""Watermark and late-data jobs match their SQL statements for any bucketing of arrivals."""

from __future__ import annotations

import pytest

from eventide.operators import lateness as LT
from eventide.plans import lateness_jobs as J
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, sf_dir

JOBS = [
    "watermark_monotonic", "watermark_bounded", "sensor_window_late_data", "late_rows_output",
    "watermark_per_event", "watermark_periodic",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name):
    base = sf_dir("sf0.01")
    assert_same_as_sql(getattr(J, name)(spark, base), getattr(J, name.upper() + "_SQL"), base)


@pytest.mark.parametrize("bucket_rows", [1, 37, 4096])
def test_prefix_maximum_does_not_depend_on_buckets(spark, bucket_rows):
    base = sf_dir("odd")
    r = read_table(spark, base, "sensor_readings")
    assert_same_as_sql(LT.per_row_watermark(r, 2_000, bucket_rows=bucket_rows), J.WATERMARK_PER_EVENT_SQL, base)
    counts = LT.watermarked_counts(r, 5_000, 2_000, 2_000, bucket_rows=bucket_rows)
    assert_same_as_sql(counts, J.SENSOR_WINDOW_LATE_DATA_SQL, base)


def test_all_three_classes_occur(spark):
    base = sf_dir("sf0.01")
    judged = LT.classify(LT.prior_max(read_table(spark, base, "sensor_readings")), "ts", 5_000, 2_000, 2_000)
    classes = {r._class for r in judged.select("_class").distinct().collect()}
    assert classes == {LT.ON_TIME, LT.LATE_ACCEPTED, LT.DROPPED}
