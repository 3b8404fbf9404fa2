-- Exit records per year, department name and stated reason (DuckDB).
WITH j AS (
    SELECT year(a.termination_date)::INTEGER AS exit_year, d.department_name, a.termination_reason
    FROM attrition_data a
    JOIN employees e ON a.employee_id = e.employee_id
    JOIN departments d ON e.department_id = d.department_id
    WHERE a.termination_date IS NOT NULL
),
g AS (
    SELECT exit_year, department_name, termination_reason, count(*)::HUGEINT AS exits,
           sum(count(*)) OVER (PARTITION BY exit_year, department_name)::HUGEINT AS total
    FROM j GROUP BY exit_year, department_name, termination_reason
)
SELECT exit_year, department_name, termination_reason, exits::BIGINT AS exits,
       (((20000 * exits + total) // (2 * total))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS share_pct
FROM g
