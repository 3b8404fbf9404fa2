-- Pay, rating, attrition and share per ethnicity and gender, over the joined salary and review rows (DuckDB).
WITH j AS (
    SELECT e.employee_id, e.ethnicity, e.gender, e.termination_date, s.salary_amount, r.rating
    FROM employees e
    LEFT JOIN salaries s ON s.employee_id = e.employee_id AND s.end_date > DATE '2026-06-30'
    LEFT JOIN performance_reviews r ON r.employee_id = e.employee_id
),
tot AS (SELECT count(DISTINCT employee_id)::HUGEINT AS everyone FROM employees),
g AS (
    SELECT ethnicity, gender,
           count(DISTINCT employee_id)::HUGEINT AS ec,
           (sum(salary_amount) * 100)::HUGEINT AS ss, count(salary_amount)::HUGEINT AS sn,
           (sum(rating) * 100)::HUGEINT AS rs, count(rating)::HUGEINT AS rn,
           count(CASE WHEN termination_date IS NOT NULL THEN 1 END)::HUGEINT AS t
    FROM j
    GROUP BY ethnicity, gender
    HAVING count(DISTINCT employee_id) >= 3
)
SELECT ethnicity, gender,
       ec::BIGINT AS employee_count,
       CASE WHEN sn > 0 THEN ((CASE WHEN ss < 0 THEN -1 ELSE 1 END) * ((2 * abs(ss) + 100 * sn) // (200 * sn))) END::DECIMAL(14, 0)
           AS avg_salary,
       CASE WHEN rn > 0 THEN
           ((CASE WHEN rs < 0 THEN -1 ELSE 1 END) * ((200 * abs(rs) + 100 * rn) // (200 * rn)))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(5, 2) AS avg_performance,
       t::BIGINT AS terminated_count,
       (((20000 * t + ec) // (2 * ec))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS attrition_rate,
       (((20000 * ec + everyone) // (2 * everyone))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS pct_of_workforce
FROM g, tot
