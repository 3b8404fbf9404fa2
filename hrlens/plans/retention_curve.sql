-- Kaplan-Meier estimate of staying, per department name and days of service.
WITH p AS (
    SELECT d.department_name,
           coalesce(e.termination_date <= DATE '2026-06-30', false) AS gone,
           date_diff('day', e.hire_date, CASE WHEN e.termination_date <= DATE '2026-06-30' THEN e.termination_date ELSE DATE '2026-06-30' END) AS days
    FROM employees e JOIN departments d USING (department_id)
    WHERE e.hire_date <= DATE '2026-06-30'
), steps AS (
    SELECT a.department_name, a.days, count(*) FILTER (b.days >= a.days) AS at_risk, count(*) FILTER (b.days = a.days AND b.gone) AS leavers
    FROM (SELECT DISTINCT department_name, days FROM p WHERE gone AND days >= 0) a
    JOIN p b ON b.department_name IS NOT DISTINCT FROM a.department_name
    GROUP BY ALL
)
SELECT department_name, days::INTEGER AS days, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY department_name ORDER BY days) AS staying_probability
FROM steps
