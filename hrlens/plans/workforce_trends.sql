-- Yearly mean rating and pay per department name, with the change from the year before (DuckDB).
WITH people AS (
    SELECT e.employee_id, d.department_name FROM employees e JOIN departments d ON e.department_id = d.department_id
),
r AS (
    SELECT year(v.review_date)::INTEGER AS year, p.department_name,
           (sum(v.rating) * 100)::HUGEINT AS s, count(v.rating)::HUGEINT AS n
    FROM performance_reviews v JOIN people p ON p.employee_id = v.employee_id
    WHERE v.review_date IS NOT NULL GROUP BY 1, 2
),
pay AS (
    SELECT year(x.effective_date)::INTEGER AS year, p.department_name,
           (sum(x.salary_amount) * 100)::HUGEINT AS s, count(x.salary_amount)::HUGEINT AS n
    FROM salaries x JOIN people p ON p.employee_id = x.employee_id
    WHERE x.effective_date IS NOT NULL GROUP BY 1, 2
),
k AS (SELECT year, department_name FROM r UNION SELECT year, department_name FROM pay),
y AS (
    SELECT k.year, k.department_name,
           CASE WHEN r.n > 0 THEN
               (((CASE WHEN r.s < 0 THEN -1 ELSE 1 END) * ((200 * abs(r.s) + 100 * r.n) // (200 * r.n)))::DECIMAL(38, 0) * 0.01)
           END::DECIMAL(5, 2) AS avg_rating,
           coalesce(r.n, 0)::BIGINT AS review_count,
           CASE WHEN pay.n > 0 THEN
               (((CASE WHEN pay.s < 0 THEN -1 ELSE 1 END) * ((200 * abs(pay.s) + 100 * pay.n) // (200 * pay.n)))::DECIMAL(38, 0) * 0.01)
           END::DECIMAL(14, 2) AS avg_salary,
           coalesce(pay.n, 0)::BIGINT AS salary_rows
    FROM k
    LEFT JOIN r ON r.year = k.year AND r.department_name IS NOT DISTINCT FROM k.department_name
    LEFT JOIN pay ON pay.year = k.year AND pay.department_name IS NOT DISTINCT FROM k.department_name
)
SELECT y.year, y.department_name, y.avg_rating, y.review_count,
       (y.avg_rating - b.avg_rating)::DECIMAL(6, 2) AS rating_change,
       y.avg_salary, y.salary_rows,
       (y.avg_salary - b.avg_salary)::DECIMAL(14, 2) AS salary_change
FROM y LEFT JOIN y b ON b.year = y.year - 1 AND b.department_name IS NOT DISTINCT FROM y.department_name
