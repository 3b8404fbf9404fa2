-- Active headcount against each department's budget (DuckDB).
WITH a AS (
    SELECT department_id, count(*)::HUGEINT AS n FROM employees
    WHERE termination_date IS NULL AND department_id IS NOT NULL GROUP BY department_id
)
SELECT d.department_id, d.department_name,
       coalesce(a.n, 0)::BIGINT AS active_employees,
       d.headcount_budget,
       CASE WHEN d.headcount_budget <> 0 THEN
           ((CASE WHEN (d.headcount_budget < 0) THEN -1 ELSE 1 END)
            * ((20000 * coalesce(a.n, 0) + abs(d.headcount_budget)) // (2 * abs(d.headcount_budget))))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(12, 2) AS utilisation_pct,
       coalesce(a.n, 0) > d.headcount_budget AS over_budget
FROM departments d LEFT JOIN a ON a.department_id = d.department_id
