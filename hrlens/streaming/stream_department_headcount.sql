-- People and leavers per department after all events of the change feed.
WITH events AS (
    SELECT DISTINCT change_id, employee_id, changed_at, lower(trim(change_type)) AS kind, new_department_id, new_termination_date
    FROM employee_changes
), moved AS (
    SELECT employee_id, max(struct_pack(a := changed_at, b := change_id, v := new_department_id)) AS e
    FROM events WHERE kind = 'transfer' GROUP BY employee_id
), ended AS (
    SELECT employee_id, max(struct_pack(a := changed_at, b := change_id, v := CASE WHEN kind = 'terminate' THEN new_termination_date END)) AS e
    FROM events WHERE kind IN ('terminate', 'rehire') GROUP BY employee_id
), people AS (
    SELECT CASE WHEN m.e IS NULL THEN p.department_id ELSE m.e.v END AS department_id,
           CASE WHEN t.e IS NULL THEN p.termination_date ELSE t.e.v END IS NOT NULL AS gone
    FROM employees p LEFT JOIN moved m USING (employee_id) LEFT JOIN ended t USING (employee_id)
)
SELECT department_id, count(*) AS total_employees, count(*) FILTER (NOT gone) AS headcount, count(*) FILTER (gone) AS leavers,
       (((20000 * count(*) FILTER (gone) + count(*)) // (2 * count(*)))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS attrition_rate
FROM people GROUP BY department_id
