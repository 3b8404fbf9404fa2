-- Rows stored per table: every input row, repeats included (DuckDB).
SELECT 'departments' AS table_name, count(*)::BIGINT AS row_count FROM departments
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'salaries', count(*) FROM salaries
UNION ALL SELECT 'performance_reviews', count(*) FROM performance_reviews
UNION ALL SELECT 'attrition_data', count(*) FROM attrition_data
