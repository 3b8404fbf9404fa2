-- The pay row in force for each employee on 2026-06-30: latest start, then highest id (DuckDB).
SELECT employee_id, salary_id, salary_amount, effective_date, end_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, salary_id DESC) AS rk
    FROM salaries
    WHERE effective_date <= DATE '2026-06-30' AND (end_date IS NULL OR end_date > DATE '2026-06-30')
)
WHERE rk = 1
