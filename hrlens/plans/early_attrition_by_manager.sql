-- Share of each manager's direct reports who left within their first year (DuckDB).
WITH g AS (
    SELECT manager_id, count(*)::HUGEINT AS n,
           count(CASE WHEN termination_date IS NOT NULL
                       AND date_diff('day', hire_date, termination_date) < 365 THEN 1 END)::HUGEINT AS k
    FROM employees WHERE manager_id IS NOT NULL AND hire_date IS NOT NULL
    GROUP BY manager_id
)
SELECT manager_id, n::BIGINT AS reports, k::BIGINT AS early_leavers,
       (((20000 * k + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS early_attrition_pct
FROM g
