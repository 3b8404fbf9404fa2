-- Employees whose direct manager sits in another department (DuckDB).
SELECT e.employee_id, e.department_id, e.manager_id, m.department_id AS manager_department_id,
       m.termination_date IS NULL AS manager_active
FROM employees e JOIN employees m ON m.employee_id = e.manager_id
WHERE e.department_id IS NOT NULL AND m.department_id IS NOT NULL AND e.department_id <> m.department_id
