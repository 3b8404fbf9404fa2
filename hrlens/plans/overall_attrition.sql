-- Leavers as a share of everyone ever hired (DuckDB). Ratios use integer division, rounded half away from zero.
WITH c AS (
    SELECT count(DISTINCT CASE WHEN termination_date IS NOT NULL THEN employee_id END)::HUGEINT AS t,
           count(DISTINCT employee_id)::HUGEINT AS n
    FROM employees
)
SELECT t::BIGINT AS terminated_count,
       n::BIGINT AS total_employees,
       CASE WHEN n > 0 THEN (((20000 * t + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) END
           AS attrition_rate_percent
FROM c
