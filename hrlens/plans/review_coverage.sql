-- Share of active employees per department reviewed in the year to 2026-06-30 (DuckDB).
WITH a AS (
    SELECT e.employee_id, d.department_name,
           EXISTS (SELECT 1 FROM performance_reviews r
                   WHERE r.employee_id = e.employee_id
                     AND r.review_date > DATE '2025-06-30' AND r.review_date <= DATE '2026-06-30') AS reviewed
    FROM employees e JOIN departments d ON e.department_id = d.department_id
    WHERE e.termination_date IS NULL
),
g AS (
    SELECT department_name, count(*)::HUGEINT AS n, count(CASE WHEN reviewed THEN 1 END)::HUGEINT AS k
    FROM a GROUP BY department_name
)
SELECT department_name, n::BIGINT AS active_employees, k::BIGINT AS reviewed,
       (((20000 * k + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS coverage_pct
FROM g
