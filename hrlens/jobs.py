"""Command entry points: one function per report or job.

Each takes a SparkSession and the folder holding the HR tables as Parquet
files (`employees.parquet`, ...), reads what it needs and returns a lazy
DataFrame. Date parameters default to REPORTING_DATE, the date the bundled
examples and tests use; pass `as_of` for any other date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from inspect import signature

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hrlens.operators import changes, hierarchy, history, keys, restatements, versions
from hrlens.plans import (
    attrition,
    dashboard,
    disclosure,
    equity,
    error_ranges,
    feedback,
    models,
    pay_ranges,
    quality,
    recommendations,
    risk,
    service,
    timing,
)
from hrlens.schemas import PRIMARY_KEYS, TYPED_TABLES
from hrlens.sources import csv_files, exports
from hrlens.sources.tables import HRTables, new_work_folder, publish, save_tables, table_path, write_snapshot
from hrlens.streaming import feeds, headcount

REPORTING_DATE = dt.date(2026, 6, 30)
TREND_START, TREND_END = "2018-01", "2026-12"

# Tables that a load writes beside the five it fills.
REFUSED_ROWS, EXPORT_REJECTS, LOAD_LOG = "refused_rows", "export_rejects", "load_log"


def overall_attrition(spark: SparkSession, folder: str) -> DataFrame:
    return attrition.overall_attrition(HRTables(spark, folder).employees)


def attrition_by_department(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return attrition.attrition_by_department(hr.employees, hr.departments)


def attrition_by_tenure(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    return attrition.attrition_by_tenure(HRTables(spark, folder).employees, as_of)


def attrition_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return attrition.attrition_by_manager(hr.employees, hr.departments, hr.performance_reviews)


def attrition_by_manager_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return attrition.attrition_by_manager_per_employee(hr.employees, hr.departments, hr.performance_reviews)


def gender_pay_gap(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return equity.gender_pay_gap(hr.salaries, hr.employees, hr.departments, as_of)


def gender_pay_gap_point_in_time(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return equity.gender_pay_gap_point_in_time(hr.salaries, hr.employees, hr.departments, as_of)


def flight_risk(spark: SparkSession, folder: str, as_of=REPORTING_DATE, limit: int | None = 20) -> DataFrame:
    hr = HRTables(spark, folder)
    return risk.flight_risk(hr.employees, hr.departments, hr.salaries, hr.performance_reviews, as_of, limit)


def flight_risk_all(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    return flight_risk(spark, folder, as_of, None)


def flight_risk_point_in_time(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return risk.flight_risk_point_in_time(hr.employees, hr.departments, hr.salaries, hr.performance_reviews, as_of)


def flight_risk_features(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return risk.flight_risk_features(hr.employees, hr.departments, hr.salaries, hr.performance_reviews, as_of)


def flight_risk_by_department(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    return risk.flight_risk_by_department(flight_risk_all(spark, folder, as_of))


def intersectionality(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return equity.intersectionality(hr.employees, hr.salaries, hr.performance_reviews, as_of)


def intersectionality_per_employee(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return equity.intersectionality_per_employee(hr.employees, hr.salaries, hr.performance_reviews, as_of)


def exit_analysis(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return attrition.exit_analysis(hr.attrition_data, hr.employees, hr.departments)


def executive_dashboard(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    return dashboard.executive_dashboard(HRTables(spark, folder).employees, as_of)


def retention_recommendations(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return recommendations.retention_recommendations(
        hr.employees, hr.departments, hr.salaries, hr.performance_reviews, hr.attrition_data, as_of
    )


def salary_as_of(spark: SparkSession, folder: str, on=REPORTING_DATE) -> DataFrame:
    return history.salary_as_of(HRTables(spark, folder).salaries, on)


def salary_history(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    return history.salary_history(HRTables(spark, folder).salaries, as_of)


def performance_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.performance_history(HRTables(spark, folder).performance_reviews)


def current_salaries(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return history.current_salaries(hr.salaries, hr.employees, hr.departments, as_of)


def employee_profile(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    return dashboard.employee_profile(HRTables(spark, folder).employees, as_of)


def attrition_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return attrition.attrition_by_location(HRTables(spark, folder).employees)


def pay_gap_by_location(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return equity.pay_gap_by_location(hr.salaries, hr.employees, as_of)


def reviewer_load(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.reviewer_load(HRTables(spark, folder).performance_reviews)


def reviewer_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.reviewer_calibration(HRTables(spark, folder).performance_reviews)


def approx_distinct_reviewees(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.approx_distinct_reviewees(HRTables(spark, folder).performance_reviews)


def review_coverage(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return dashboard.review_coverage(hr.employees, hr.departments, hr.performance_reviews, as_of)


def attrition_by_hire_cohort(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    return attrition.attrition_by_hire_cohort(HRTables(spark, folder).employees, as_of)


def headcount_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return dashboard.headcount_vs_budget(hr.employees, hr.departments)


def exit_reasons_by_department_year(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return attrition.exit_reasons_by_department_year(hr.attrition_data, hr.employees, hr.departments)


def rehire_eligibility_summary(spark: SparkSession, folder: str) -> DataFrame:
    return attrition.rehire_eligibility_summary(HRTables(spark, folder).attrition_data)


def span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.span_of_control(HRTables(spark, folder).employees)


def salary_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return equity.salary_change_events(HRTables(spark, folder).salaries)


def time_since_last_raise_at_exit(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return equity.time_since_last_raise_at_exit(hr.employees, hr.salaries)


def gender_representation_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return equity.gender_representation_by_level(HRTables(spark, folder).employees)


def early_attrition_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    return attrition.early_attrition_by_manager(HRTables(spark, folder).employees)


def satisfaction_by_reason_department(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return attrition.satisfaction_by_reason_department(hr.attrition_data, hr.employees, hr.departments)


def cross_department_reporting(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.cross_department_reporting(HRTables(spark, folder).employees)


def headcount_trend(spark: SparkSession, folder: str, start: str = TREND_START, end: str = TREND_END) -> DataFrame:
    return dashboard.headcount_trend(HRTables(spark, folder).employees, start, end)


def workforce_trends(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return dashboard.workforce_trends(hr.employees, hr.departments, hr.performance_reviews, hr.salaries)


def salary_percentiles_by_level(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return equity.salary_percentiles_by_level(hr.salaries, hr.employees, as_of)


def org_depth(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.org_depth(HRTables(spark, folder).employees)


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.management_chain(HRTables(spark, folder).employees)


def check_manager_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.manager_cycles(HRTables(spark, folder).employees)


def org_rollup_attrition(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.org_rollup_attrition(HRTables(spark, folder).employees)


#: The reports that the nightly run stores.
CLASSIC_REPORTS = (
    overall_attrition,
    attrition_by_department,
    attrition_by_tenure,
    attrition_by_manager,
    gender_pay_gap,
    flight_risk,
    intersectionality,
    exit_analysis,
    executive_dashboard,
    retention_recommendations,
)


# Load checks.


def _check_tables(hr: HRTables, names) -> dict[str, DataFrame]:
    return {name: getattr(hr, name) for name in names}


def check_primary_keys(spark: SparkSession, folder: str, gate: bool = False) -> DataFrame:
    """Repeated and NULL keys. As a `gate` of a load, raises DataQualityError if there are any."""
    found = quality.check_primary_keys(_check_tables(HRTables(spark, folder), PRIMARY_KEYS))
    if gate:
        quality.require_empty(found, "The check of primary keys")
    return found


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_check_tables(HRTables(spark, folder), TYPED_TABLES))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(_check_tables(HRTables(spark, folder), TYPED_TABLES))


def check_salary_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_salary_intervals(HRTables(spark, folder).salaries)


def exit_record_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return quality.exit_record_reconciliation(hr.employees, hr.attrition_data)


def dedupe_exit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the deduplicated exit table to a fresh folder and returns it."""
    deduped = quality.dedupe_exit_records(HRTables(spark, folder).attrition_data)
    return write_snapshot(deduped, new_work_folder(spark, "attrition_data_deduplicated"))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    tables = _check_tables(hr, PRIMARY_KEYS)
    return quality.data_quality_summary(
        tables, hierarchy.manager_cycles(hr.employees), exports.export_rejects(hr.hr_exports)
    )


# Change feed.


def dedupe_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return changes.dedupe_change_feed(HRTables(spark, folder).employee_changes)


def apply_employee_changes(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Writes the updated employees table to a fresh folder and returns it."""
    hr = HRTables(spark, folder)
    updated = changes.apply_employee_changes(hr.employees, hr.employee_changes, cutoff)
    return write_snapshot(updated, new_work_folder(spark, "employees_updated"))


def employee_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the history table to a fresh folder and returns it."""
    hr = HRTables(spark, folder)
    history_table = changes.employee_history_intervals(hr.employees, hr.employee_changes)
    return write_snapshot(history_table, new_work_folder(spark, "employee_history"))


def late_change_report(spark: SparkSession, folder: str, lateness=dt.timedelta(days=1)) -> DataFrame:
    return changes.late_changes(HRTables(spark, folder).employee_changes, lateness)


def stream_employee_changes_upsert(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Drains the change feed as a stream into the employees table; returns the newest table.

    `work` holds the checkpoint, the state and the table snapshots; passing the
    same folder again resumes from the checkpoint.
    """
    work = work or new_work_folder(spark, "employee_changes_stream")
    query = feeds.employee_changes_upsert(
        HRTables(spark, folder).employees,
        feeds.table_pattern(folder, "employee_changes"),
        f"{work}/checkpoint",
        f"{work}/state",
        f"{work}/employees",
    )
    feeds.run_to_end(query)
    return feeds.read_latest(spark, f"{work}/employees")


def stream_exit_counts_by_month(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Maintains the monthly exit counts from exit records as a stream; returns the newest counts."""
    work = work or new_work_folder(spark, "exit_counts_stream")
    queries = feeds.exit_counts_by_month(
        spark, feeds.table_pattern(folder, "attrition_data"), f"{work}/checkpoint", f"{work}/counts"
    )
    feeds.run_to_end(queries)
    return feeds.read_exit_counts(spark, f"{work}/counts")


def stream_department_headcount(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Drains the change feed as a stream into headcounts per department; returns the newest ones.

    `work` holds the checkpoint and the counts; passing the same folder again goes on from there.
    """
    work = work or new_work_folder(spark, "headcount_stream")
    feed = feeds.table_pattern(folder, "employee_changes")
    feeds.run_to_end(headcount.department_headcount(HRTables(spark, folder).employees, feed, f"{work}/checkpoint", f"{work}/counts"))
    return headcount.headcount_report(feeds.read_latest(spark, f"{work}/counts"))


def manager_change_attrition(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return timing.manager_change_attrition(hr.employees, hr.employee_changes, as_of)


def review_to_exit_lag(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    return timing.review_to_exit_lag(hr.employees, hr.performance_reviews)


def salary_band_compliance(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return pay_ranges.salary_band_compliance(hr.employees, hr.salaries, hr.pay_ranges, as_of)


def retention_curve(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return service.retention_curve(hr.employees, hr.departments, as_of)


def report_error_ranges(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return error_ranges.report_error_ranges(hr.employees, hr.departments, hr.salaries, as_of)


def headcount_restatements(spark: SparkSession, folder: str, start: str = "2024-01", end: str = "2026-06") -> DataFrame:
    """How far month-end headcounts, as first known, were off because changes arrived late."""
    hr = HRTables(spark, folder)
    return restatements.headcount_restatements(hr.employees, hr.employee_changes, start, end)


def publish_protected_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    """Headcounts with totals, safe to publish: small groups are hidden and can't be worked out."""
    return disclosure.protected_headcounts(HRTables(spark, folder).employees)


def hiring_plan(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return service.hiring_plan(hr.employees, hr.departments, as_of)


def flight_risk_backtest(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return service.flight_risk_backtest(hr.employees, hr.departments, hr.salaries, hr.performance_reviews, as_of)


def clean_pay_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the pay history to `target`, a fresh folder unless given, and returns it."""
    cleaned = history.clean_pay_history(HRTables(spark, folder).salaries)
    return write_snapshot(cleaned, target or new_work_folder(spark, "pay_history"))


def employee_month_snapshot(
    spark: SparkSession, folder: str, start: str = TREND_START, end: str = TREND_END, target: str | None = None
) -> DataFrame:
    """Writes the snapshot to `target`, a fresh folder unless given, with a subfolder for each month;
    returns it. Spark gathers small months in a task and splits large ones over several."""
    hr, path = HRTables(spark, folder), target or new_work_folder(spark, "employee_months")
    rows = service.employee_month_snapshot(hr.employees, hr.salaries, hr.performance_reviews, start, end)
    rows.hint("rebalance", F.col("month_end")).write.mode("overwrite").partitionBy("month_end").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# Spreadsheet exports.


def _ingest(spark: SparkSession, folder: str, table: str, target: str | None = None) -> DataFrame:
    """Loads one table's exports: valid rows are appended to the staging table, invalid records
    to the quarantine table, and the rows staged by this run are returned.

    `target` is the folder of both tables, a fresh one unless given. Each run writes one folder
    of its own in either table.
    """
    target, run = target or new_work_folder(spark, "exports"), f"run={uuid.uuid4().hex}"
    parsed = exports.parse_export(HRTables(spark, folder).hr_exports, table)
    parsed = write_snapshot(parsed, new_work_folder(spark, "parsed_exports"))
    write_snapshot(exports.rejected_rows(parsed), f"{target}/quarantine/{table}/{run}")
    return write_snapshot(exports.valid_rows(parsed, table), f"{target}/staging/{table}/{run}")


def ingest_departments_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "departments", target)


def ingest_employees_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "employees", target)


def ingest_salaries_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "salaries", target)


def ingest_reviews_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "performance_reviews", target)


def ingest_attrition_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "attrition_data", target)


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the rejected records of all exports to a quarantine table and returns them."""
    rejects = exports.export_rejects(HRTables(spark, folder).hr_exports)
    return write_snapshot(rejects, new_work_folder(spark, "quarantine"))


def upsert_employees_from_exports(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Writes the merged employees table to a fresh folder and returns it. With `database`, the
    table employees there is replaced by it at once."""
    hr = HRTables(spark, folder)
    winners = exports.export_winners(hr.hr_exports, "employees")
    merged = exports.upsert(hr.employees, winners, "employee_id")
    path = new_work_folder(spark, "employees_merged")
    written = write_snapshot(merged, path)
    if database:
        publish(spark, {"employees": path}, database, f"{path}_database")
    return written


def merge_exports_into_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the five merged tables and the rejects under a fresh folder; returns the counts.

    Each export is parsed once into a written snapshot, from which both its
    rejects and its winners are taken.
    """
    hr = HRTables(spark, folder)
    work = new_work_folder(spark, "merged_tables")
    counts, rejects = [], []
    for table, key in ((t, PRIMARY_KEYS[t]) for t in TYPED_TABLES):
        current = getattr(hr, table)
        parsed = write_snapshot(exports.parse_export(hr.hr_exports, table), f"{work}/_parsed/{table}")
        rejects.append(exports.rejected_rows(parsed))
        winners = write_snapshot(exports.latest_per_key(exports.valid_rows(parsed, table), key), f"{work}/_winners/{table}")
        write_snapshot(exports.upsert(current, winners, key), table_path(work, table))
        counts.append(exports.merge_counts(current, winners, key, table))
    write_snapshot(reduce(DataFrame.unionByName, rejects), f"{work}/export_rejects")
    return reduce(DataFrame.unionByName, counts)


def _load_exports(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Write the five tables after a load that enforces all keys, the refused rows, the rejected
    records and the log of the load under `work`; return the log."""
    hr = HRTables(spark, folder)
    current = _check_tables(hr, TYPED_TABLES)
    quality.require_empty(quality.check_primary_keys(current), "The check of primary keys")
    incoming, rejects = {}, []
    for table in TYPED_TABLES:
        parsed = write_snapshot(exports.parse_export(hr.hr_exports, table), f"{work}/_parsed/{table}")
        rejects.append(exports.rejected_rows(parsed))
        winners = exports.latest_per_key(exports.valid_rows(parsed, table), PRIMARY_KEYS[table])
        incoming[table] = write_snapshot(winners.select(*current[table].columns), f"{work}/_winners/{table}")
    parents = {t: write_snapshot(ids, f"{work}/_parents/{t}") for t, ids in keys.acceptable_ids(current, incoming).items()}
    log, refused = [], []
    for table, key in ((t, PRIMARY_KEYS[t]) for t in TYPED_TABLES):
        judged = keys.with_outcome(keys.with_broken_key(incoming[table], table, parents), current[table], key)
        judged = write_snapshot(judged, f"{work}/_judged/{table}")
        write_snapshot(exports.upsert(current[table], judged.where("broken_key IS NULL"), key), table_path(work, table))
        row = [F.lit(table).alias("table_name"), F.col(key).alias("row_id")]
        log.append(judged.select(*row, "outcome", "broken_key"))
        refused.append(judged.where("broken_key IS NOT NULL").select(*row, "broken_key", F.to_json(F.struct(*current[table].columns)).alias("row")))
    write_snapshot(reduce(DataFrame.unionByName, refused), f"{work}/{REFUSED_ROWS}")
    write_snapshot(reduce(DataFrame.unionByName, rejects), f"{work}/{EXPORT_REJECTS}")
    return write_snapshot(reduce(DataFrame.unionByName, log), f"{work}/{LOAD_LOG}")


def _loaded_paths(work: str) -> dict[str, str]:
    return {t: table_path(work, t) for t in TYPED_TABLES} | {t: f"{work}/{t}" for t in (REFUSED_ROWS, EXPORT_REJECTS, LOAD_LOG)}


def load_exports_enforcing_keys(spark: SparkSession, folder: str, database: str = "hr_loaded") -> DataFrame:
    """Loads the exports into the five tables of `database`, refusing rows that break a declared key;
    returns what became of each incoming row.

    The database also gets refused_rows (with the key they break), export_rejects (records that
    can't be read) and load_log. All tables are written first and then replaced. If a table
    has a repeated or NULL primary key, DataQualityError is raised and nothing is written.
    """
    work = new_work_folder(spark, "loaded_tables")
    log = _load_exports(spark, folder, work)
    publish(spark, _loaded_paths(work), database, f"{work}/_database")
    return log


def refresh_hr_reports(spark: SparkSession, folder: str, as_of=REPORTING_DATE, database: str = "hr_reports") -> DataFrame:
    """The nightly run: loads the exports as `load_exports_enforcing_keys` does, stores the ten classic
    reports on the loaded tables in `database`, replacing those of the last run, and returns how
    many rows of each are new or gone."""
    work = new_work_folder(spark, "refreshed_reports")
    _load_exports(spark, folder, work)
    paths, changes_found = _loaded_paths(work), []
    for report in CLASSIC_REPORTS:
        dated = {"as_of": as_of} if "as_of" in signature(report).parameters else {}
        name = report.__name__
        paths[name] = f"{work}/reports/{name}"
        after = write_snapshot(report(spark, work, **dated), paths[name])
        changed = versions.count_changes(report(spark, folder, **dated), after)
        changes_found.append(changed.select(F.lit(name).alias("report_name"), "*"))
    publish(spark, paths, database, f"{work}/_database")
    return write_snapshot(reduce(DataFrame.unionByName, changes_found), f"{work}/report_changes")


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    hr = HRTables(spark, folder)
    parts = []
    for table in ("salaries", "performance_reviews", "attrition_data"):
        key = PRIMARY_KEYS[table]
        parts.append(exports.assign_surrogate_ids(_ingest(spark, folder, table), getattr(hr, table), key, table))
    return reduce(DataFrame.unionByName, parts)


def save_hr_tables(spark: SparkSession, folder: str, database: str = "hr", location: str | None = None) -> DataFrame:
    """Stores the five tables under `database` (created at `location` when new)."""
    hr = HRTables(spark, folder)
    location = location or new_work_folder(spark, "warehouse")
    return save_tables(spark, {t: getattr(hr, t) for t in TYPED_TABLES}, database, location)


def export_tables_as_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the five tables as CSV files under `target`, a fresh folder unless given, reads them back
    and returns a receipt: rows, NULLs and characters of text in each table's files."""
    hr, target, receipts = HRTables(spark, folder), target or new_work_folder(spark, "csv"), []
    for table, schema in TYPED_TABLES.items():
        csv_files.write_csv(getattr(hr, table), f"{target}/{table}")
        back = csv_files.read_csv(spark, schema, f"{target}/{table}")
        texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in schema if isinstance(f.dataType, StringType)]
        nulls = [F.col(f.name).isNull().cast("long") for f in schema]
        total = lambda columns: F.coalesce(F.sum(reduce(Column.__add__, columns)), F.lit(0)).cast("long")
        receipts.append(back.agg(
            F.count(F.lit(1)).alias("row_count"), total(nulls).alias("null_values"), total(texts).alias("text_characters")
        ).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, receipts)


# Text and models.


def exit_feedback_terms(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.exit_feedback_terms(HRTables(spark, folder).attrition_data)


def exit_feedback_topics(spark: SparkSession, folder: str, topics: int = 8) -> DataFrame:
    """Each exit record with its most likely feedback theme and that theme's top terms."""
    assignments, themes = feedback.exit_feedback_topics(HRTables(spark, folder).attrition_data, topics)
    return assignments.join(F.broadcast(themes), "topic", "left").select(
        "attrition_id", "employee_id", "termination_reason", "topic", "topic_weight", "top_terms"
    )


def adjusted_pay_gap(spark: SparkSession, folder: str, as_of=REPORTING_DATE) -> DataFrame:
    hr = HRTables(spark, folder)
    return models.adjusted_pay_gap(hr.salaries, hr.employees, as_of)


def attrition_model_scores(spark: SparkSession, folder: str, as_of=REPORTING_DATE, model_path: str | None = None) -> DataFrame:
    """Trains the leaving model on the year before as_of, stores it, and scores active employees."""
    hr = HRTables(spark, folder)
    model = models.train_leaving_model(hr.employees, hr.salaries, hr.performance_reviews, as_of)
    model.write().overwrite().save(model_path or new_work_folder(spark, "leaving_model"))
    return models.score_leaving(model, hr.employees, hr.salaries, hr.performance_reviews, as_of)
