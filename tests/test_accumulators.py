"""Users' own folds and aggregates give the same result however a key is cut into blocks."""

from __future__ import annotations

import pytest
from eventide.plans import sensor_jobs as SJ
from eventide.plans import monitoring_jobs as MJ

from conftest import assert_same_as_sql, sf_dir

CUTS = [dict(hot_rows=None), dict(hot_rows=0, block_rows=7), dict(hot_rows=200, block_rows=100)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("cut", [dict(), dict(hot_rows=0, block_ms=60_000), dict(hot_rows=50)])
def test_flow_volumes(spark, scale, cut):
    base = sf_dir(scale)
    assert_same_as_sql(SJ.flow_volume_daily(spark, base, **cut), SJ.FLOW_VOLUME_DAILY_SQL, base)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("cut", [dict(), dict(hot_rows=0, block_ms=3_000), dict(hot_rows=30)])
def test_refused_logins(spark, scale, cut):
    """The statement walks each account's attempts with a recursive query."""
    base = sf_dir(scale)
    assert_same_as_sql(MJ.login_limit_refusals(spark, base, **cut), MJ.LOGIN_LIMIT_REFUSALS_SQL, base)
