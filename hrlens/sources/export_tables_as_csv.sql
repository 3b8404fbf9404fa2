-- What lossless files of the five tables must hold.
SELECT 'departments' AS table_name, count(*) AS row_count,
       count(*) * 4 - count(department_id) - count(department_name) - count(cost_center) - count(headcount_budget) AS null_values,
       coalesce(sum(length(coalesce(department_name, '')) + length(coalesce(cost_center, ''))), 0)::BIGINT AS text_characters
FROM departments
UNION ALL
SELECT 'employees', count(*),
       count(*) * 13 - count(employee_id) - count(first_name) - count(last_name) - count(gender) - count(ethnicity) - count(age) - count(hire_date)
           - count(termination_date) - count(termination_reason) - count(department_id) - count(manager_id) - count(job_title) - count(location),
       coalesce(sum(length(coalesce(first_name, '')) + length(coalesce(last_name, '')) + length(coalesce(gender, '')) + length(coalesce(ethnicity, ''))
           + length(coalesce(termination_reason, '')) + length(coalesce(job_title, '')) + length(coalesce(location, ''))), 0)::BIGINT
FROM employees
UNION ALL
SELECT 'salaries', count(*),
       count(*) * 6 - count(salary_id) - count(employee_id) - count(salary_amount) - count(effective_date) - count(end_date) - count(change_reason),
       coalesce(sum(length(change_reason)), 0)::BIGINT
FROM salaries
UNION ALL
SELECT 'performance_reviews', count(*),
       count(*) * 7 - count(review_id) - count(employee_id) - count(review_date) - count(review_period) - count(rating) - count(reviewer_id) - count(comments),
       coalesce(sum(length(coalesce(review_period, '')) + length(coalesce(comments, ''))), 0)::BIGINT
FROM performance_reviews
UNION ALL
SELECT 'attrition_data', count(*),
       count(*) * 9 - count(attrition_id) - count(employee_id) - count(termination_date) - count(termination_reason) - count(exit_interview_feedback)
           - count(years_at_company) - count(last_performance_rating) - count(satisfaction_score) - count(eligible_for_rehire),
       coalesce(sum(length(coalesce(termination_reason, '')) + length(coalesce(exit_interview_feedback, ''))), 0)::BIGINT
FROM attrition_data
