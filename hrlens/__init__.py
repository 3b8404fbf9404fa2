"""hrlens: workforce analytics on Apache Spark.

Loads and validates the HR tables (departments, employees, salaries,
performance reviews, exit records, an employee change feed and raw CSV
exports) and computes attrition, pay-equity, flight-risk, hierarchy and
data-quality reports as lazy Spark DataFrames built from Spark's own
expressions.
"""

__all__ = ["schemas", "jobs"]
