-- Team attrition per manager with the review fan-out of a left join to all reviews (DuckDB).
WITH team AS (
    SELECT m.employee_id AS manager_id,
           m.first_name || ' ' || m.last_name AS manager_name,
           d.department_name,
           e.termination_date,
           r.rating
    FROM employees e
    JOIN employees m ON e.manager_id = m.employee_id
    JOIN departments d ON m.department_id = d.department_id
    LEFT JOIN performance_reviews r ON r.employee_id = e.employee_id
),
g AS (
    SELECT manager_id, manager_name, department_name,
           count(*)::HUGEINT AS n,
           count(CASE WHEN termination_date IS NOT NULL THEN 1 END)::HUGEINT AS t,
           (sum(rating) * 100)::HUGEINT AS rs,
           count(rating)::HUGEINT AS rn
    FROM team
    GROUP BY manager_id, manager_name, department_name
    HAVING count(*) >= 3
),
x AS (
    SELECT *, (((20000 * t + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS rate FROM g
)
SELECT manager_name,
       department_name,
       n::BIGINT AS team_size,
       t::BIGINT AS team_terminations,
       rate AS team_attrition_rate,
       CASE WHEN rn > 0 THEN
           ((CASE WHEN rs < 0 THEN -1 ELSE 1 END) * ((200 * abs(rs) + 100 * rn) // (200 * rn)))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(5, 2) AS avg_team_performance,
       CASE WHEN rate > 25 THEN 'HIGH RISK MANAGER' WHEN rate >= 15 THEN 'MODERATE RISK' ELSE 'STABLE' END AS risk_status
FROM x
