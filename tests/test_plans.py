"""Physical plans: one shuffle to pick newest versions, filters and column pruning at
the scan, and no Python in the metric plans."""

from __future__ import annotations

import re

from tripmart.operators import metrics
from tripmart.plans import curated, stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_is_one_shuffle_with_partial_top1(spark, small_dir):
    plan = _plan(curated.typed_trips(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(id", plan)) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "IsNotNull(id)" in plan and "IsNotNull(updated_at)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(curated.newest_versions(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"id", "updated_at", "batch_id"}


def test_metric_plans_stay_in_the_jvm(spark, small_dir):
    trips = curated.curated_trips(spark, small_dir)
    for df in (metrics.user_stats(trips), stats.user_stats(spark, small_dir),
               metrics.user_stats_joined(trips)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pair_level_is_partially_aggregated(spark, small_dir):
    plan = _plan(metrics.user_stats(curated.curated_trips(spark, small_dir)))
    assert "partial_count" in plan
    assert re.search(r"Exchange hashpartitioning\(user#\d+, driver#\d+", plan)
