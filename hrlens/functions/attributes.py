"""Derived employee attributes: status, tenure, job level, names and bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrlens.functions.numeric import exact_ratio

# Tenure bands, shortest first, with the largest day count of each band.
TENURE_BANDS = ["0-6 months", "6-12 months", "1-3 years", "3-5 years", "5+ years"]

# Job levels by the first title keyword that matches, ignoring case.
EXECUTIVE, DIRECTOR, MANAGER, SENIOR, INDIVIDUAL = (
    "Executive",
    "Director",
    "Manager",
    "Senior Individual",
    "Individual Contributor",
)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    """A date literal; a Column is passed through unchanged."""
    if isinstance(value, Column):
        return value
    return F.lit(as_date(value))


def years_before(value, years: int) -> Column:
    """The calendar date `years` years earlier; 29 February becomes 28 February."""
    return F.add_months(date_lit(value), -12 * years)


def employment_status(termination_date: Column) -> Column:
    return F.when(termination_date.isNotNull(), "Terminated").otherwise("Active")


def tenure_days(hire_date: Column, termination_date: Column, as_of) -> Column:
    """Days from hire to termination, or to as_of while active."""
    return F.datediff(F.coalesce(termination_date, date_lit(as_of)), hire_date)


def tenure_bucket(days: Column) -> Column:
    """Five tenure bands; a NULL day count falls in the longest band."""
    return (
        F.when(days.isNull(), "5+ years")
        .when(days < 180, "0-6 months")
        .when(days <= 365, "6-12 months")
        .when(days <= 1095, "1-3 years")
        .when(days <= 1825, "3-5 years")
        .otherwise("5+ years")
    )


def tenure_rank(bucket: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(TENURE_BANDS))):
        rank = F.when(bucket == name, i).otherwise(rank)
    return rank


def years_at_company(hire_date: Column, as_of) -> Column:
    """Days since hire over 365, rounded half away from zero to 4 places."""
    return exact_ratio(F.datediff(date_lit(as_of), hire_date), F.lit(365), 4, 10)


def job_level(title: Column) -> Column:
    """Job level from the first matching keyword of the title, ignoring case."""
    return (
        F.when(title.ilike("%vp%") | title.ilike("%chief%"), EXECUTIVE)
        .when(title.ilike("%director%"), DIRECTOR)
        .when(title.ilike("%manager%"), MANAGER)
        .when(title.ilike("%senior%") | title.ilike("%lead%"), SENIOR)
        .otherwise(INDIVIDUAL)
    )


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)


def gender_is(gender: Column, value: str) -> Column:
    """Gender equal to value ignoring case only (no trimming or abbreviations)."""
    return F.coalesce(F.lower(gender) == value.lower(), F.lit(False))


def severity_band(value: Column, low, high, above: str, within: str, other: str) -> Column:
    """`above` when value > high, `within` when low <= value <= high, else `other`."""
    return F.when(value > high, above).when(value.between(low, high), within).otherwise(other)


def manager_risk_status(rate: Column) -> Column:
    return severity_band(rate, 15, 25, "HIGH RISK MANAGER", "MODERATE RISK", "STABLE")


def pay_gap_severity(gap: Column) -> Column:
    return severity_band(gap, 5, 10, "CRITICAL GAP", "MODERATE GAP", "WITHIN RANGE")
