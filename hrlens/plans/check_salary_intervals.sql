-- Inverted, overlapping and repeated pay intervals, found by comparing every pair of a person's rows (DuckDB).
WITH r AS (
    SELECT * FROM salaries WHERE effective_date IS NOT NULL AND employee_id IS NOT NULL
)
SELECT salary_id, 'end_before_start' AS issue, employee_id, NULL::BIGINT AS other_salary_id
FROM r WHERE end_date < effective_date
UNION ALL
SELECT a.salary_id, 'overlap', a.employee_id, min(b.salary_id)
FROM r a JOIN r b ON a.employee_id = b.employee_id AND a.salary_id <> b.salary_id
 AND (b.end_date IS NULL OR a.effective_date < b.end_date)
 AND (a.end_date IS NULL OR b.effective_date < a.end_date)
GROUP BY a.salary_id, a.employee_id
UNION ALL
SELECT a.salary_id, 'duplicate', a.employee_id, min(b.salary_id)
FROM r a JOIN r b ON a.employee_id = b.employee_id AND b.salary_id < a.salary_id
 AND a.salary_amount IS NOT DISTINCT FROM b.salary_amount
 AND a.effective_date = b.effective_date
 AND a.end_date IS NOT DISTINCT FROM b.end_date
GROUP BY a.salary_id, a.employee_id
