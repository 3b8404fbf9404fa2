-- Child rows whose non-NULL reference has no parent row (DuckDB).
SELECT 'employee_department' AS fk_name, employee_id AS child_id, department_id AS missing_value
FROM employees c WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
UNION ALL
SELECT 'employee_manager', employee_id, manager_id
FROM employees c WHERE manager_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.manager_id)
UNION ALL
SELECT 'salary_employee', salary_id, employee_id
FROM salaries c WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
UNION ALL
SELECT 'review_employee', review_id, employee_id
FROM performance_reviews c WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
UNION ALL
SELECT 'review_reviewer', review_id, reviewer_id
FROM performance_reviews c WHERE reviewer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.reviewer_id)
UNION ALL
SELECT 'exit_employee', attrition_id, employee_id
FROM attrition_data c WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
