-- The pay row in force on each day, as unbroken runs of days.
WITH rows AS (
    SELECT salary_id, employee_id, salary_amount, effective_date, least(coalesce(end_date, DATE '9999-12-31'), DATE '9999-12-31') AS until
    FROM salaries WHERE effective_date < coalesce(end_date, DATE '9999-12-31')
), days AS (
    SELECT DISTINCT employee_id, unnest([effective_date, until]) AS day FROM rows
), winners AS (
    SELECT d.employee_id, d.day, max(struct_pack(e := r.effective_date, s := r.salary_id)) AS w
    FROM days d LEFT JOIN rows r ON r.employee_id IS NOT DISTINCT FROM d.employee_id AND r.effective_date <= d.day AND r.until > d.day
    GROUP BY ALL
), changes AS (
    SELECT employee_id, day, w.s AS salary_id FROM winners
    QUALIFY w.s IS DISTINCT FROM lag(w.s) OVER (PARTITION BY employee_id ORDER BY day)
), runs AS (
    SELECT employee_id, salary_id, day AS valid_from, lead(day) OVER (PARTITION BY employee_id ORDER BY day) AS valid_to FROM changes
)
SELECT r.employee_id, valid_from, nullif(valid_to, DATE '9999-12-31') AS valid_to, r.salary_id, s.salary_amount
FROM runs r JOIN salaries s USING (salary_id)
