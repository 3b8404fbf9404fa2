-- Headcount ever hired, leavers and attrition per location (DuckDB).
WITH g AS (
    SELECT location, count(*)::HUGEINT AS n, count(CASE WHEN termination_date IS NOT NULL THEN 1 END)::HUGEINT AS t
    FROM employees
    GROUP BY location
)
SELECT location, n::BIGINT AS total_employees, t::BIGINT AS terminated_count,
       (((20000 * t + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS attrition_rate
FROM g
