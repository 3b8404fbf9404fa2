-- Flight-risk inputs for active employees with a known department on 2026-06-30 (DuckDB).
-- Each increase is fixed at 10 places (half away from zero) before the department mean.
WITH pay AS (
    SELECT employee_id,
           (max(salary_amount) * 100)::HUGEINT AS peak,
           (max(CASE WHEN effective_date >= DATE '2024-06-30' THEN salary_amount END) * 100)::HUGEINT AS recent
    FROM salaries GROUP BY employee_id
),
rated AS (
    SELECT employee_id, (sum(rating) * 100)::HUGEINT AS rs, count(rating)::HUGEINT AS rn
    FROM performance_reviews GROUP BY employee_id
),
c AS (
    SELECT e.employee_id, e.department_id, e.hire_date,
           date_diff('day', e.hire_date, DATE '2026-06-30') AS days,
           r.rs, r.rn, p.peak, p.recent,
           100 * (p.peak - p.recent) AS gn
    FROM employees e
    JOIN departments d ON e.department_id = d.department_id
    LEFT JOIN rated r ON r.employee_id = e.employee_id
    LEFT JOIN pay p ON p.employee_id = e.employee_id
    WHERE e.termination_date IS NULL
),
inc AS (
    SELECT *,
           CASE WHEN recent <> 0 THEN
               (CASE WHEN (gn < 0) <> (recent < 0) THEN -1 ELSE 1 END)
               * ((2 * abs(gn) * 10000000000 + abs(recent)) // (2 * abs(recent)))
           END AS inc10,
           CASE WHEN recent <> 0 THEN
               ((CASE WHEN (gn < 0) <> (recent < 0) THEN -1 ELSE 1 END)
                * ((2 * abs(gn) * 100 + abs(recent)) // (2 * abs(recent))))::DECIMAL(38, 0) * 0.01
           END::DECIMAL(12, 2) AS increase2
    FROM c
),
dept AS (
    SELECT department_id, sum(inc10)::HUGEINT AS s, count(inc10)::HUGEINT AS n FROM inc GROUP BY department_id
)
SELECT i.employee_id, i.department_id,
       CASE WHEN rn > 0 THEN
           ((CASE WHEN rs < 0 THEN -1 ELSE 1 END)
            * ((2 * abs(rs) * 1000000 + 100 * rn) // (200 * rn)))::DECIMAL(38, 0) * 0.000001
       END::DECIMAL(9, 6) AS performance_rating,
       increase2 AS salary_increase_2yr_pct,
       CASE WHEN dept.n > 0 THEN
           ((CASE WHEN dept.s < 0 THEN -1 ELSE 1 END)
            * ((200 * abs(dept.s) + dept.n * 10000000000) // (2 * dept.n * 10000000000)))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(12, 2) AS dept_avg_increase_pct,
       ((CASE WHEN days < 0 THEN -1 ELSE 1 END)
        * ((20000 * abs(days) + 365) // 730))::DECIMAL(38, 0) * 0.0001 AS years_at_company,
       CASE
           WHEN days IS NULL THEN '5+ years'
           WHEN days < 180 THEN '0-6 months'
           WHEN days <= 365 THEN '6-12 months'
           WHEN days <= 1095 THEN '1-3 years'
           WHEN days <= 1825 THEN '3-5 years'
           ELSE '5+ years'
       END AS tenure_bucket
FROM inc i JOIN dept ON dept.department_id = i.department_id
