-- Attrition and the distinct leaving reasons per department name (DuckDB).
WITH g AS (
    SELECT d.department_name,
           count(*)::HUGEINT AS n,
           count(CASE WHEN e.termination_date IS NOT NULL THEN 1 END)::HUGEINT AS t,
           string_agg(DISTINCT e.termination_reason, ',' ORDER BY e.termination_reason) AS reasons
    FROM employees e
    JOIN departments d ON e.department_id = d.department_id
    GROUP BY d.department_name
)
SELECT department_name,
       n::BIGINT AS total_employees,
       t::BIGINT AS terminated_employees,
       (((20000 * t + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS attrition_rate,
       reasons
FROM g
