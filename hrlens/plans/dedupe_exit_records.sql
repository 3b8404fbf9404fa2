-- One exit record per employee id: latest date (NULL last), then highest id (DuckDB).
SELECT attrition_id, employee_id, termination_date, termination_reason, exit_interview_feedback,
       years_at_company, last_performance_rating, satisfaction_score, eligible_for_rehire
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY employee_id ORDER BY termination_date DESC NULLS LAST, attrition_id DESC) AS rk
    FROM attrition_data
)
WHERE rk = 1
