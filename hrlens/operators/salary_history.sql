-- Highest pay started within two years, within one year, and ever, on 2026-06-30 (DuckDB).
SELECT employee_id,
       max(CASE WHEN effective_date >= DATE '2024-06-30' THEN salary_amount END) AS salary_2y_ago,
       max(CASE WHEN effective_date >= DATE '2025-06-30' THEN salary_amount END) AS salary_1y_ago,
       max(salary_amount) AS current_salary
FROM salaries
GROUP BY employee_id
