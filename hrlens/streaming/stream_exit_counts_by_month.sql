-- Exit records and distinct leavers per exit month and stated reason, over all exit records (DuckDB).
SELECT date_trunc('month', termination_date)::DATE AS exit_month, termination_reason,
       count(DISTINCT attrition_id)::BIGINT AS exits, count(DISTINCT employee_id)::BIGINT AS employees
FROM attrition_data
GROUP BY 1, 2
