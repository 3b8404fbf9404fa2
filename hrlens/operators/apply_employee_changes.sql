-- Employees after every change event, the latest event per attribute winning by (changed_at, change_id) (DuckDB).
WITH ev AS (
    SELECT DISTINCT ON (change_id) *, lower(trim(change_type)) AS kind FROM employee_changes
),
tagged AS (
    SELECT *, CASE kind WHEN 'transfer' THEN 'department' WHEN 'manager' THEN 'manager' WHEN 'title' THEN 'title'
                        WHEN 'location' THEN 'location' WHEN 'terminate' THEN 'termination'
                        WHEN 'rehire' THEN 'termination' END AS attribute
    FROM ev
),
win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id, attribute ORDER BY changed_at DESC, change_id DESC) AS rk
        FROM tagged WHERE attribute IS NOT NULL
    ) WHERE rk = 1
)
SELECT e.employee_id, e.first_name, e.last_name, e.gender, e.ethnicity, e.age, e.hire_date,
       CASE WHEN t.employee_id IS NULL THEN e.termination_date
            WHEN t.kind = 'rehire' THEN NULL ELSE t.new_termination_date END AS termination_date,
       CASE WHEN t.employee_id IS NULL THEN e.termination_reason
            WHEN t.kind = 'rehire' THEN NULL ELSE t.new_termination_reason END AS termination_reason,
       CASE WHEN d.employee_id IS NULL THEN e.department_id ELSE d.new_department_id END AS department_id,
       CASE WHEN m.employee_id IS NULL THEN e.manager_id ELSE m.new_manager_id END AS manager_id,
       CASE WHEN j.employee_id IS NULL THEN e.job_title ELSE j.new_job_title END AS job_title,
       CASE WHEN l.employee_id IS NULL THEN e.location ELSE l.new_location END AS location
FROM employees e
LEFT JOIN win d ON d.employee_id = e.employee_id AND d.attribute = 'department'
LEFT JOIN win m ON m.employee_id = e.employee_id AND m.attribute = 'manager'
LEFT JOIN win j ON j.employee_id = e.employee_id AND j.attribute = 'title'
LEFT JOIN win l ON l.employee_id = e.employee_id AND l.attribute = 'location'
LEFT JOIN win t ON t.employee_id = e.employee_id AND t.attribute = 'termination'
