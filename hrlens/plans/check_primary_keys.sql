-- Repeated or NULL primary keys of the five tables and the change feed (DuckDB).
SELECT table_name, key_value, occurrences FROM (
    SELECT 'departments' AS table_name, department_id AS key_value, count(*) AS occurrences FROM departments GROUP BY 2
    UNION ALL SELECT 'employees', employee_id, count(*) FROM employees GROUP BY 2
    UNION ALL SELECT 'salaries', salary_id, count(*) FROM salaries GROUP BY 2
    UNION ALL SELECT 'performance_reviews', review_id, count(*) FROM performance_reviews GROUP BY 2
    UNION ALL SELECT 'attrition_data', attrition_id, count(*) FROM attrition_data GROUP BY 2
    UNION ALL SELECT 'employee_changes', change_id, count(*) FROM employee_changes GROUP BY 2
)
WHERE key_value IS NULL OR occurrences > 1
