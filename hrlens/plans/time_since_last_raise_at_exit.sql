-- For each leaver, raises on or before the exit and days from the last one to the exit (DuckDB).
WITH o AS (
    SELECT employee_id, effective_date, salary_amount,
           lag(salary_id) OVER w AS previous_salary_id,
           lag(salary_amount) OVER w AS previous_amount
    FROM salaries
    WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL
    WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, salary_id)
),
raises AS (
    SELECT employee_id, effective_date FROM o
    WHERE previous_salary_id IS NOT NULL AND salary_amount - previous_amount > 0
)
SELECT e.employee_id, e.termination_date,
       count(r.effective_date)::BIGINT AS raises,
       max(r.effective_date) AS last_raise_date,
       date_diff('day', max(r.effective_date), e.termination_date)::INTEGER AS days_since_last_raise
FROM employees e
LEFT JOIN raises r ON r.employee_id = e.employee_id AND r.effective_date <= e.termination_date
WHERE e.termination_date IS NOT NULL
GROUP BY e.employee_id, e.termination_date
