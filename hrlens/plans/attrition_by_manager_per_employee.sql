-- Team attrition per manager, each direct report once; team rating is the mean of personal means,
-- each personal mean fixed at 12 places (DuckDB).
WITH personal AS (
    SELECT employee_id,
           CASE WHEN count(rating) > 0 THEN
               (((2 * (sum(rating) * 100)::HUGEINT * 1000000000000 + 100 * count(rating)) // (200 * count(rating))))
           END AS p12
    FROM performance_reviews GROUP BY employee_id
),
g AS (
    SELECT e.manager_id, count(*)::HUGEINT AS n,
           count(CASE WHEN e.termination_date IS NOT NULL THEN 1 END)::HUGEINT AS t,
           sum(p.p12)::HUGEINT AS ps, count(p.p12)::HUGEINT AS pn
    FROM employees e LEFT JOIN personal p ON p.employee_id = e.employee_id
    WHERE e.manager_id IS NOT NULL
    GROUP BY e.manager_id
    HAVING count(*) >= 3
),
x AS (
    SELECT g.*, m.first_name || ' ' || m.last_name AS manager_name, d.department_name,
           (((20000 * t + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS rate
    FROM g
    JOIN employees m ON m.employee_id = g.manager_id
    JOIN departments d ON d.department_id = m.department_id
)
SELECT manager_id, manager_name, department_name, n::BIGINT AS team_size, t::BIGINT AS team_terminations,
       rate AS team_attrition_rate,
       CASE WHEN pn > 0 THEN
           (((200 * ps + pn * 1000000000000) // (2 * pn * 1000000000000))::DECIMAL(38, 0) * 0.01)
       END::DECIMAL(5, 2) AS avg_team_performance,
       CASE WHEN rate > 25 THEN 'HIGH RISK MANAGER' WHEN rate >= 15 THEN 'MODERATE RISK' ELSE 'STABLE' END AS risk_status
FROM x
