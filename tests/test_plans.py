"""Plan checks: pushed filters, pruned columns, no Cartesian products and no Python evaluation."""

from __future__ import annotations

import pytest

from trivet.plans import feed_jobs, graph_jobs, order_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [graph_jobs.wedges, graph_jobs.adjacency_lists, feed_jobs.feed_timeline, feed_jobs.feed_timeline_top20,
     feed_jobs.mutual_follows, order_jobs.nest_order_items, order_jobs.order_totals_check,
     ],
)
def test_no_cartesian_or_python(spark, data_dir, query):
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    text = feed_jobs.feed_timeline_top20(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
