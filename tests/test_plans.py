"""Physical plans: cleaners and reports stay in the JVM, scans read only the
columns a job needs, and no window over raw sale rows runs in one partition."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")

JOBS = ["clean_users", "clean_cards", "clean_stores", "clean_products", "clean_orders",
        "clean_dates", "sales_by_month", "sales_share_by_store_type", "avg_time_between_sales",
        "time_between_sales", "check_foreign_keys", "conform_star_schema", "rejected_rows",
        "normalize_weights", "parse_all_dates"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_report_scans_are_pruned(spark, tiny):
    plan = _plan(jobs.sales_by_month(spark, tiny))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        columns = [c.split(":")[0] for c in schema.split(",")]
        # The fact scan needs three columns, the date scan two, the product scan up to ten
        # (every product column decides whether a product row is kept).
        assert "first_name" not in columns and "level_0" not in columns and "col_1" not in columns


def test_gap_window_is_partitioned(spark, tiny):
    plan = _plan(jobs.time_between_sales(spark, tiny))
    windows = re.findall(r"Window \[[^\n]*", plan)
    row_level = [w for w in windows if "lag(sale_time" in w]
    assert row_level and all("_fine" in w.split("],")[1] for w in row_level)


def _all_jobs():
    import inspect
    return [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and name != "build_warehouse"]


@pytest.mark.parametrize("name", _all_jobs())
def test_no_cross_or_nested_loop_joins(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
