-- One event per change id, change type trimmed and lower-cased; copies are identical (DuckDB).
SELECT change_id, employee_id, changed_at, received_at, lower(trim(change_type)) AS change_type,
       new_department_id, new_manager_id, new_job_title, new_location, new_termination_date, new_termination_reason
FROM (SELECT DISTINCT ON (change_id) * FROM employee_changes)
