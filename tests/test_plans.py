"""Plan shapes that the performance of the queries depends on."""

from __future__ import annotations

import os

import pytest

from eddy.plans import messages as M
from eddy.plans import offsets as O
from eddy.plans import tables as Tb


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_parsed_once(spark, root):
    plan = _plan(M.window_sliding_60s_10s(spark, root))
    assert plan.count("Generate inline(") == 1
    # The array-wrapped parse and the closing check, both inside the generator.
    assert plan.count("from_json(") == 2


def test_window_pipeline_uses_hash_aggregation(spark, root):
    plan = _plan(M.multi_window_fanout(spark, root))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_top_keys_limited_before_the_shuffle(spark, root):
    plan = _plan(O.hot_keys_by_topic(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_retention_filter_reaches_the_scan(spark, root):
    plan = _plan(Tb.retain_24h(spark, root))
    assert "PushedFilters: [IsNotNull(batch_time), GreaterThan(batch_time" in plan
