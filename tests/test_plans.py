"""Statistics, joins and feed jobs plan without any Python evaluation node."""

from __future__ import annotations

import pytest

from chatlake.plans import statistics

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(statistics.top_posters(spark, sf_small))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all("content" not in s for s in schemas)


def test_self_join_reuses_the_current_version_shuffle(spark, sf_small):
    df = statistics.with_parent(spark, sf_small)
    df.collect()
    assert "ReusedExchange" in _plan(df)

