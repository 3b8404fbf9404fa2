-- Deduplicated change events received more than one day after they happened (DuckDB).
WITH ev AS (
    SELECT DISTINCT ON (change_id) change_id, employee_id, lower(trim(change_type)) AS change_type, changed_at, received_at
    FROM employee_changes
)
SELECT change_id, employee_id, change_type, changed_at, received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS delay_seconds
FROM ev
WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000
