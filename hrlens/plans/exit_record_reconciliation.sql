-- Disagreements between exit records and employees' termination data (DuckDB).
WITH rec AS (
    SELECT a.employee_id,
           count(*) AS records,
           bool_or(e.employee_id IS NOT NULL) AS known,
           bool_or(e.employee_id IS NOT NULL AND e.termination_date IS NULL) AS active,
           bool_or(e.employee_id IS NOT NULL AND a.termination_date IS DISTINCT FROM e.termination_date) AS date_diff,
           bool_or(e.employee_id IS NOT NULL AND a.termination_reason IS DISTINCT FROM e.termination_reason) AS reason_diff
    FROM attrition_data a LEFT JOIN employees e ON a.employee_id = e.employee_id
    WHERE a.employee_id IS NOT NULL
    GROUP BY a.employee_id
)
SELECT employee_id, 'no_exit_record' AS issue, 0::BIGINT AS records
FROM employees e
WHERE termination_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM attrition_data a WHERE a.employee_id = e.employee_id)
UNION ALL SELECT employee_id, 'exit_record_for_active', records FROM rec WHERE known AND active
UNION ALL SELECT employee_id, 'unknown_employee', records FROM rec WHERE NOT known
UNION ALL SELECT employee_id, 'date_mismatch', records FROM rec WHERE known AND date_diff
UNION ALL SELECT employee_id, 'reason_mismatch', records FROM rec WHERE known AND reason_diff
UNION ALL SELECT employee_id, 'repeated_record', records FROM rec WHERE records > 1
