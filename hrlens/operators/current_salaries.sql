-- Pay rows ending after 2026-06-30 with gender, job level and department name (DuckDB).
SELECT s.salary_id, s.employee_id, s.salary_amount, e.gender,
       CASE
           WHEN e.job_title ILIKE '%vp%' OR e.job_title ILIKE '%chief%' THEN 'Executive'
           WHEN e.job_title ILIKE '%director%' THEN 'Director'
           WHEN e.job_title ILIKE '%manager%' THEN 'Manager'
           WHEN e.job_title ILIKE '%senior%' OR e.job_title ILIKE '%lead%' THEN 'Senior Individual'
           ELSE 'Individual Contributor'
       END AS job_level,
       d.department_name
FROM salaries s
JOIN employees e ON s.employee_id = e.employee_id
JOIN departments d ON e.department_id = d.department_id
WHERE s.end_date > DATE '2026-06-30'
