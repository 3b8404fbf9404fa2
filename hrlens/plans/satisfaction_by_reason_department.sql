-- Mean exit satisfaction (scores 1-10 only) per department name and exit reason (DuckDB).
WITH j AS (
    SELECT d.department_name, a.termination_reason,
           CASE WHEN a.satisfaction_score BETWEEN 1 AND 10 THEN a.satisfaction_score END AS s
    FROM attrition_data a
    JOIN employees e ON a.employee_id = e.employee_id
    JOIN departments d ON e.department_id = d.department_id
),
g AS (
    SELECT department_name, termination_reason, count(*) AS records,
           count(s)::HUGEINT AS n, sum(s)::HUGEINT AS total,
           count(CASE WHEN s <= 4 THEN 1 END)::HUGEINT AS low
    FROM j GROUP BY department_name, termination_reason
)
SELECT department_name, termination_reason, records::BIGINT AS records, n::BIGINT AS scored,
       CASE WHEN n > 0 THEN (((20 * total + n) // (2 * n))::DECIMAL(38, 0) * 0.1) END::DECIMAL(4, 1) AS avg_satisfaction,
       CASE WHEN n > 0 THEN (((20000 * low + n) // (2 * n))::DECIMAL(38, 0) * 0.01) END::DECIMAL(12, 2) AS low_share_pct
FROM g
