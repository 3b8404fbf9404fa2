-- Each pay row against the person's previous row by (effective_date, salary_id) (DuckDB).
WITH o AS (
    SELECT salary_id, employee_id, salary_amount, effective_date,
           lag(salary_id) OVER w AS previous_salary_id,
           lag(salary_amount) OVER w AS previous_amount,
           lag(effective_date) OVER w AS previous_date
    FROM salaries
    WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL
    WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, salary_id)
),
c AS (
    SELECT *, ((salary_amount - previous_amount) * 100)::HUGEINT AS dn, (previous_amount * 100)::HUGEINT AS dd FROM o
    WHERE previous_salary_id IS NOT NULL
)
SELECT salary_id, employee_id, previous_salary_id, previous_amount,
       (salary_amount - previous_amount)::DECIMAL(11, 2) AS change_amount,
       CASE WHEN dd <> 0 THEN
           ((CASE WHEN (dn < 0) <> (dd < 0) THEN -1 ELSE 1 END)
            * ((20000 * abs(dn) + abs(dd)) // (2 * abs(dd))))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(12, 2) AS change_pct,
       date_diff('day', previous_date, effective_date)::INTEGER AS days_since_previous
FROM c
