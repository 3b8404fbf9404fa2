-- Direct reports per manager id, with whether that manager exists and is active (DuckDB).
WITH r AS (
    SELECT manager_id,
           count(*) AS direct_reports,
           count(CASE WHEN termination_date IS NULL THEN 1 END) AS active_reports
    FROM employees
    WHERE manager_id IS NOT NULL
    GROUP BY manager_id
),
m AS (
    SELECT employee_id, bool_or(termination_date IS NULL) AS active FROM employees GROUP BY employee_id
)
SELECT r.manager_id,
       direct_reports::BIGINT AS direct_reports,
       active_reports::BIGINT AS active_reports,
       (direct_reports - active_reports)::BIGINT AS departed_reports,
       m.employee_id IS NOT NULL AS manager_known,
       m.active AS manager_active
FROM r LEFT JOIN m ON m.employee_id = r.manager_id
