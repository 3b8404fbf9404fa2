-- Everyone employed at each month end, with pay in force and latest rating.
WITH months AS (
    SELECT last_day(m)::DATE AS month_end FROM range(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), people AS (
    SELECT month_end, employee_id, date_diff('day', hire_date, month_end)::INTEGER AS tenure_days
    FROM months JOIN employees ON hire_date <= month_end AND (termination_date IS NULL OR termination_date > month_end)
), pay AS (
    SELECT month_end, employee_id, arg_max(struct_pack(amount := salary_amount), (effective_date, salary_id)).amount AS salary_amount
    FROM months JOIN salaries ON effective_date <= month_end AND (end_date IS NULL OR end_date > month_end)
    GROUP BY ALL
), ratings AS (
    SELECT month_end, employee_id, arg_max(rating, (review_date, review_id)) AS last_rating
    FROM months JOIN performance_reviews ON review_date <= month_end AND rating IS NOT NULL
    GROUP BY ALL
)
SELECT month_end, employee_id, tenure_days, salary_amount, last_rating
FROM people LEFT JOIN pay USING (month_end, employee_id) LEFT JOIN ratings USING (month_end, employee_id)
