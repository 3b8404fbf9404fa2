-- Pay in force on 2026-06-30, rating, attrition and share per ethnicity and gender, each person once (DuckDB).
WITH pay AS (
    SELECT employee_id, salary_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, salary_id DESC) AS rk
        FROM salaries
        WHERE effective_date <= DATE '2026-06-30' AND (end_date IS NULL OR end_date > DATE '2026-06-30')
    ) WHERE rk = 1
),
personal AS (
    SELECT employee_id,
           CASE WHEN count(rating) > 0 THEN
               (((2 * (sum(rating) * 100)::HUGEINT * 1000000000000 + 100 * count(rating)) // (200 * count(rating))))
           END AS p12
    FROM performance_reviews GROUP BY employee_id
),
tot AS (SELECT count(*)::HUGEINT AS everyone FROM employees),
g AS (
    SELECT e.ethnicity, e.gender, count(*)::HUGEINT AS ec,
           (sum(pay.salary_amount) * 100)::HUGEINT AS ss, count(pay.salary_amount)::HUGEINT AS sn,
           sum(p.p12)::HUGEINT AS ps, count(p.p12)::HUGEINT AS pn,
           count(CASE WHEN e.termination_date IS NOT NULL THEN 1 END)::HUGEINT AS t
    FROM employees e
    LEFT JOIN pay ON pay.employee_id = e.employee_id
    LEFT JOIN personal p ON p.employee_id = e.employee_id
    GROUP BY e.ethnicity, e.gender
    HAVING count(*) >= 3
)
SELECT ethnicity, gender, ec::BIGINT AS employee_count,
       CASE WHEN sn > 0 THEN ((CASE WHEN ss < 0 THEN -1 ELSE 1 END) * ((2 * abs(ss) + 100 * sn) // (200 * sn))) END::DECIMAL(14, 0)
           AS avg_salary,
       CASE WHEN pn > 0 THEN
           (((200 * ps + pn * 1000000000000) // (2 * pn * 1000000000000))::DECIMAL(38, 0) * 0.01)
       END::DECIMAL(5, 2) AS avg_performance,
       t::BIGINT AS terminated_count,
       (((20000 * t + ec) // (2 * ec))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS attrition_rate,
       (((20000 * ec + everyone) // (2 * everyone))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS pct_of_workforce
FROM g, tot
