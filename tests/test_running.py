"""Rolling aggregates match their SQL statement, however heavy keys are cut into blocks."""

from __future__ import annotations

import pytest

from eventide.operators import running as R
from eventide.plans import running_jobs as J
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, sf_dir

CUTS = [dict(hot_rows=None), dict(hot_rows=0, block_rows=997), dict(hot_rows=500, block_rows=64)]

CASES = [
    ("running_sum", R.running_sum, J.RUNNING_SUM_SQL),
    ("running_count", R.running_count, J.RUNNING_COUNT_SQL),
    ("running_avg", R.running_avg, J.RUNNING_AVG_SQL),
    ("running_max", R.running_max, J.RUNNING_MAX_SQL),
    ("running_max_by", R.running_max_by, J.RUNNING_MAX_BY_SQL),
    ("running_reduce", R.running_reduce, J.RUNNING_REDUCE_SQL),
    ("retract_changelog", R.retract_changelog, J.RETRACT_CHANGELOG_SQL),
    ("top_n_running", R.top_n_running, J.TOP_N_RUNNING_SQL),
]


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("cut", CUTS, ids=["whole", "all-cut", "hot-cut"])
def test_running_trace_matches_sql(spark, name, op, sql, cut):
    base = sf_dir("sf0.01")
    df = read_table(spark, base, "sensor_readings")
    assert_same_as_sql(op(df, **cut), sql, base)


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.running_sum, J.RUNNING_SUM_SQL),
        (J.group_agg, J.GROUP_AGG_SQL),
        (J.top_n_per_key, J.TOP_N_PER_KEY_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, job, sql, scale):
    base = sf_dir(scale)
    assert_same_as_sql(job(spark, base), sql, base)


def test_last_running_value_equals_grouped_sum(spark):
    base = sf_dir("sf0.01")
    trace = J.running_sum(spark, base)
    n = J.running_count(spark, base)
    last = (
        trace.join(n, ["seq", "id"])
        .groupBy("id")
        .agg({"n": "max"})
        .withColumnRenamed("max(n)", "readings")
    )
    grouped = J.group_agg(spark, base).select("id", "readings")
    assert sorted(last.collect()) == sorted(grouped.collect())
