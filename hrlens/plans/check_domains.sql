-- Values over the declared text lengths (errors) or outside the commented ranges (warnings) (DuckDB).
WITH v AS (
    SELECT 'departments' AS table_name, department_id AS row_id, 'department_name' AS column_name,
           department_name AS value, length(department_name) > 100 AS bad, 'max_length' AS rule FROM departments
    UNION ALL SELECT 'departments', department_id, 'cost_center', cost_center, length(cost_center) > 20, 'max_length' FROM departments
    UNION ALL SELECT 'employees', employee_id, 'first_name', first_name, length(first_name) > 50, 'max_length' FROM employees
    UNION ALL SELECT 'employees', employee_id, 'last_name', last_name, length(last_name) > 50, 'max_length' FROM employees
    UNION ALL SELECT 'employees', employee_id, 'gender', gender, length(gender) > 20, 'max_length' FROM employees
    UNION ALL SELECT 'employees', employee_id, 'ethnicity', ethnicity, length(ethnicity) > 50, 'max_length' FROM employees
    UNION ALL SELECT 'employees', employee_id, 'termination_reason', termination_reason,
                     length(termination_reason) > 100, 'max_length' FROM employees
    UNION ALL SELECT 'employees', employee_id, 'job_title', job_title, length(job_title) > 100, 'max_length' FROM employees
    UNION ALL SELECT 'employees', employee_id, 'location', location, length(location) > 100, 'max_length' FROM employees
    UNION ALL SELECT 'salaries', salary_id, 'change_reason', change_reason, length(change_reason) > 50, 'max_length' FROM salaries
    UNION ALL SELECT 'performance_reviews', review_id, 'review_period', review_period,
                     length(review_period) > 20, 'max_length' FROM performance_reviews
    UNION ALL SELECT 'attrition_data', attrition_id, 'termination_reason', termination_reason,
                     length(termination_reason) > 100, 'max_length' FROM attrition_data
    UNION ALL SELECT 'performance_reviews', review_id, 'rating', rating::VARCHAR,
                     rating < 1.00 OR rating > 5.00, 'range' FROM performance_reviews
    UNION ALL SELECT 'attrition_data', attrition_id, 'last_performance_rating', last_performance_rating::VARCHAR,
                     last_performance_rating < 1.00 OR last_performance_rating > 5.00, 'range' FROM attrition_data
    UNION ALL SELECT 'attrition_data', attrition_id, 'satisfaction_score', satisfaction_score::VARCHAR,
                     satisfaction_score < 1 OR satisfaction_score > 10, 'range' FROM attrition_data
)
SELECT table_name, row_id, column_name, rule,
       CASE rule WHEN 'max_length' THEN 'error' ELSE 'warning' END AS severity, value
FROM v WHERE bad
