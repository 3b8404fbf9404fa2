"""Load-time checks of the HR tables: keys, references, domains and intervals.

The schema declares primary and foreign keys, text lengths and (in comments)
value ranges, but Parquet files enforce none of them. Each check here is a
batch job that returns the offending rows, so a load can be gated on an empty
result and the rows can be shown to whoever owns the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hrlens.operators.intervals import smallest_overlapping
from hrlens.schemas import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, VALUE_RANGES


class DataQualityError(Exception):
    """Raised when a gate finds violations."""


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL primary keys, one row per table and key value.

    `tables` maps table names to frames; every table named in PRIMARY_KEYS that
    is present is checked. All NULL keys of a table form one row.
    """
    found = []
    for name, key in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        counts = tables[name].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        found.append(
            counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"), F.col("key_value").cast(LongType()), "occurrences"
            )
        )
    return union_all(found)


def require_empty(violations: DataFrame, what: str) -> None:
    """Fail a load when a check found anything."""
    if not violations.isEmpty():
        sample = [row.asDict() for row in violations.limit(5).collect()]
        raise DataQualityError(f"{what} failed; first violations: {sample}")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    A manager_id equal to the employee's own id is valid, because the employee
    row exists. The anti-join sorts both sides on the key. Only departments, which
    are few, may be broadcast: Spark judges a table by its compressed files, and
    the ids of many employees would have to fit into the driver's memory.
    """
    found = []
    for fk_name, (child, column, parent, parent_key) in FOREIGN_KEYS.items():
        child_key = PRIMARY_KEYS[child]
        refs = tables[child].where(F.col(column).isNotNull()).select(
            F.col(child_key).alias("child_id"), F.col(column).alias("missing_value")
        )
        parents = tables[parent].select(F.col(parent_key).alias("missing_value"))
        if parent != "departments":
            parents = parents.hint("merge")
        found.append(
            refs.join(parents, "missing_value", "left_anti").select(
                F.lit(fk_name).alias("fk_name"), "child_id", "missing_value"
            )
        )
    return union_all(found)


def _as_text(c: Column) -> Column:
    return c.cast(StringType())


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer than the declared text length, or outside the commented ranges.

    Lengths count Unicode code points. A length breach is an 'error'; a value
    outside a range is a 'warning'. NULL never violates. Each table is read in
    one pass: its violations are gathered into an array per row and exploded.
    """
    found = []
    for name in list(MAX_LENGTHS) + [t for t in VALUE_RANGES if t not in MAX_LENGTHS]:
        if name not in tables:
            continue
        checks = []
        for column, limit in MAX_LENGTHS.get(name, {}).items():
            value = F.col(column)
            checks.append(
                F.when(
                    F.length(value) > limit,
                    F.struct(F.lit(column).alias("column_name"), F.lit("max_length").alias("rule"),
                             F.lit("error").alias("severity"), _as_text(value).alias("value")),
                )
            )
        for column, (low, high) in VALUE_RANGES.get(name, {}).items():
            value = F.col(column)
            checks.append(
                F.when(
                    (value < F.lit(low)) | (value > F.lit(high)),
                    F.struct(F.lit(column).alias("column_name"), F.lit("range").alias("rule"),
                             F.lit("warning").alias("severity"), _as_text(value).alias("value")),
                )
            )
        key = PRIMARY_KEYS[name]
        found.append(
            tables[name]
            .select(F.col(key).alias("row_id"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(name).alias("table_name"), "row_id", "v.column_name", "v.rule", "v.severity", "v.value")
        )
    return union_all(found)


def check_salary_intervals(salaries: DataFrame) -> DataFrame:
    """Pay rows that are inverted, overlap another row of the person, or repeat one.

    Intervals are [effective_date, end_date); a NULL end is open. Rows without
    a start or an employee are skipped.

    - end_before_start: end_date < effective_date.
    - overlap: another row of the same employee intersects it; other_salary_id
      is the smallest such row (operators.intervals). Only the rows of short
      histories are compared with each other.
    - duplicate: a row with a smaller salary_id has the same employee, amount,
      start and end (NULLs equal); other_salary_id is the smallest. Found with
      an aggregate per repeated value and a join back, so no group is gathered
      into one task.
    """
    rows = salaries.where(F.col("effective_date").isNotNull() & F.col("employee_id").isNotNull()).select(
        "salary_id", "employee_id", "salary_amount", "effective_date", "end_date"
    )
    inverted = rows.where(F.col("end_date") < F.col("effective_date")).select(
        "salary_id", F.lit("end_before_start").alias("issue"), "employee_id",
        F.lit(None).cast(LongType()).alias("other_salary_id"),
    )

    overlaps = smallest_overlapping(rows, "employee_id", "salary_id", "effective_date", "end_date").select(
        "salary_id", F.lit("overlap").alias("issue"), "employee_id", F.col("other_id").alias("other_salary_id")
    )

    same = ["employee_id", "salary_amount", "effective_date", "end_date"]
    firsts = (
        rows.groupBy(*same)
        .agg(F.min("salary_id").alias("first_id"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_f_{c}") for c in same], "first_id")
    )
    cond = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in same])
    duplicates = (
        rows.join(firsts.hint("merge"), cond)
        .where(F.col("salary_id") > F.col("first_id"))
        .select("salary_id", F.lit("duplicate").alias("issue"), "employee_id",
                F.col("first_id").alias("other_salary_id"))
    )
    return inverted.unionByName(overlaps).unionByName(duplicates)


def exit_record_reconciliation(employees: DataFrame, attrition: DataFrame) -> DataFrame:
    """Disagreements between exit records and the employees' termination data.

    Issues per employee id: no_exit_record, exit_record_for_active,
    unknown_employee, date_mismatch, reason_mismatch (exact comparison, NULL
    differs from a value) and repeated_record. `records` counts the id's exit
    records.
    """
    people = employees.select(
        "employee_id",
        F.col("termination_date").alias("e_date"),
        F.col("termination_reason").alias("e_reason"),
        F.lit(True).alias("_known"),
    )
    per_id = (
        attrition.where(F.col("employee_id").isNotNull())
        .select("employee_id", "termination_date", "termination_reason")
        .join(people.hint("merge"), "employee_id", "left")
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.bool_or(F.col("_known")).alias("known"),
            F.bool_or(F.col("e_date").isNull()).alias("active"),
            F.bool_or(~F.col("termination_date").eqNullSafe(F.col("e_date"))).alias("date_diff"),
            F.bool_or(~F.col("termination_reason").eqNullSafe(F.col("e_reason"))).alias("reason_diff"),
        )
    )
    known = F.coalesce(F.col("known"), F.lit(False))
    issues = F.filter(
        F.array(
            F.when(known & F.col("active"), F.lit("exit_record_for_active")),
            F.when(~known, F.lit("unknown_employee")),
            F.when(known & F.col("date_diff"), F.lit("date_mismatch")),
            F.when(known & F.col("reason_diff"), F.lit("reason_mismatch")),
            F.when(F.col("records") > 1, F.lit("repeated_record")),
        ),
        lambda x: x.isNotNull(),
    )
    with_records = per_id.select("employee_id", F.explode(issues).alias("issue"), "records")
    missing = (
        employees.where(F.col("termination_date").isNotNull() & F.col("employee_id").isNotNull())
        .select("employee_id")
        .join(attrition.select("employee_id").hint("merge"), "employee_id", "left_anti")
        .select("employee_id", F.lit("no_exit_record").alias("issue"), F.lit(0).cast(LongType()).alias("records"))
    )
    return with_records.unionByName(missing)


def dedupe_exit_records(attrition: DataFrame) -> DataFrame:
    """One exit record per employee id: the latest date (NULL last), then the highest id.

    NULL employee ids form one group. A partial max_by per id, so a large group
    is reduced map-side before the shuffle.
    """
    cols = attrition.columns
    order = F.struct(F.col("termination_date").isNotNull(), F.col("termination_date"), F.col("attrition_id"))
    return (
        attrition.groupBy("employee_id")
        .agg(F.max_by(F.struct(*cols), order).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def violation_counts(check_name: str, violations: DataFrame, table: Column) -> DataFrame:
    return violations.groupBy(table.alias("table_name")).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check_name).alias("check_name"), "table_name", "violations"
    )


def data_quality_summary(
    tables: dict[str, DataFrame], manager_cycles: DataFrame, export_rejects: DataFrame
) -> DataFrame:
    """Violation counts per check and table, for a load gate.

    Only (check, table) pairs with at least one violation appear.
    """
    fk_child = F.create_map(*[x for name, spec in FOREIGN_KEYS.items() for x in (F.lit(name), F.lit(spec[0]))])
    domains = check_domains(tables).groupBy("table_name", "severity").agg(F.count(F.lit(1)).alias("violations"))
    parts = [
        violation_counts("primary_key", check_primary_keys(tables), F.col("table_name")),
        violation_counts("foreign_key", check_foreign_keys(tables), fk_child[F.col("fk_name")]),
        domains.select(F.concat(F.lit("domain_"), "severity").alias("check_name"), "table_name", "violations"),
        violation_counts("manager_cycle", manager_cycles, F.lit("employees")),
        violation_counts("salary_interval", check_salary_intervals(tables["salaries"]), F.lit("salaries")),
        violation_counts(
            "exit_reconciliation",
            exit_record_reconciliation(tables["employees"], tables["attrition_data"]),
            F.lit("attrition_data"),
        ),
        violation_counts("export_reject", export_rejects, F.lit("hr_exports")),
    ]
    return union_all(parts)
