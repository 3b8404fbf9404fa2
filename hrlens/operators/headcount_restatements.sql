-- Headcount per month end and department, by rebuilding everyone's state for each month and view.
WITH months AS (
    SELECT last_day(CAST(first_day AS DATE)) AS month_end
    FROM range(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS t(first_day)
),
events AS (
    SELECT DISTINCT ON (change_id) *, lower(trim(change_type)) AS kind FROM employee_changes
),
views AS (
    SELECT month_end, now FROM months, (VALUES (FALSE), (TRUE)) AS v(now)
),
latest AS (
    SELECT month_end, now, employee_id,
        max({'a': changed_at, 'b': change_id, 'v': new_department_id}) FILTER (kind = 'transfer') AS moved,
        max({'a': changed_at, 'b': change_id, 'v': CASE WHEN kind = 'terminate' THEN new_termination_date END})
            FILTER (kind IN ('terminate', 'rehire')) AS gone
    FROM views JOIN events
        ON CAST(changed_at AS DATE) <= month_end AND (now OR CAST(received_at AS DATE) <= month_end)
    GROUP BY ALL
),
people AS (
    SELECT v.month_end, v.now, e.hire_date,
        CASE WHEN l.moved IS NULL THEN e.department_id ELSE l.moved.v END AS department_id,
        CASE WHEN l.gone IS NULL THEN e.termination_date ELSE l.gone.v END AS termination_date
    FROM employees e CROSS JOIN views v
    LEFT JOIN latest l ON l.employee_id = e.employee_id AND l.month_end = v.month_end AND l.now = v.now
)
SELECT month_end, department_id,
    count(*) FILTER (NOT now) AS first_known,
    count(*) FILTER (now) AS known_now,
    count(*) FILTER (now) - count(*) FILTER (NOT now) AS correction
FROM people
WHERE hire_date <= month_end AND (termination_date IS NULL OR termination_date > month_end)
GROUP BY month_end, department_id
