"""Every report plans as built-in Spark operators: no Python UDF and no Cartesian product."""

from __future__ import annotations

import inspect

import pytest

from hrlens import jobs

# Jobs that run streams, fit models or write tables while they are called, or draw random samples; their
# building blocks are covered by the tests of their modules.
RUN_WHEN_CALLED = {
    "stream_employee_changes_upsert",
    "stream_exit_counts_by_month",
    "save_hr_tables",
    "merge_exports_into_tables",
    "load_exports_enforcing_keys",
    "refresh_hr_reports",
    "clean_pay_history",
    "employee_month_snapshot",
    "export_tables_as_csv",
    "stream_department_headcount",
    "report_error_ranges",
    "upsert_employees_from_exports",
    "dedupe_exit_records",
    "apply_employee_changes",
    "employee_history_intervals",
    "attrition_model_scores",
    "adjusted_pay_gap",
    "exit_feedback_topics",
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _report_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in RUN_WHEN_CALLED:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            yield name


@pytest.mark.parametrize("name", sorted(_report_jobs()))
def test_plan_uses_built_in_operators(spark, tiny, name):
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_dashboard_scans_employees_once(spark, tiny):
    plan = jobs.executive_dashboard(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
