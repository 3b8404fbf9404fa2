-- Derived attributes of every employee on 2026-06-30 (DuckDB).
WITH p AS (
    SELECT employee_id, termination_date, job_title,
           date_diff('day', hire_date, coalesce(termination_date, DATE '2026-06-30'))::INTEGER AS tenure_days,
           date_diff('day', hire_date, DATE '2026-06-30') AS days_to_date
    FROM employees
)
SELECT employee_id,
       CASE WHEN termination_date IS NOT NULL THEN 'Terminated' ELSE 'Active' END AS employment_status,
       tenure_days,
       CASE
           WHEN tenure_days IS NULL THEN '5+ years'
           WHEN tenure_days < 180 THEN '0-6 months'
           WHEN tenure_days <= 365 THEN '6-12 months'
           WHEN tenure_days <= 1095 THEN '1-3 years'
           WHEN tenure_days <= 1825 THEN '3-5 years'
           ELSE '5+ years'
       END AS tenure_bucket,
       (((CASE WHEN days_to_date < 0 THEN -1 ELSE 1 END) * ((20000 * abs(days_to_date) + 365) // 730))::DECIMAL(38, 0)
        * 0.0001)::DECIMAL(10, 4) AS years_at_company,
       CASE
           WHEN job_title ILIKE '%vp%' OR job_title ILIKE '%chief%' THEN 'Executive'
           WHEN job_title ILIKE '%director%' THEN 'Director'
           WHEN job_title ILIKE '%manager%' THEN 'Manager'
           WHEN job_title ILIKE '%senior%' OR job_title ILIKE '%lead%' THEN 'Senior Individual'
           ELSE 'Individual Contributor'
       END AS job_level
FROM p
