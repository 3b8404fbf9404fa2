-- Retention of each hiring year up to 2026-06-30 (DuckDB).
WITH g AS (
    SELECT year(hire_date)::INTEGER AS hire_year,
           count(*)::HUGEINT AS hired,
           count(CASE WHEN termination_date IS NOT NULL
                       AND date_diff('day', hire_date, termination_date) < 365 THEN 1 END)::HUGEINT AS early,
           count(CASE WHEN termination_date IS NOT NULL THEN 1 END)::HUGEINT AS left_ever
    FROM employees
    WHERE hire_date IS NOT NULL AND hire_date <= DATE '2026-06-30'
    GROUP BY 1
)
SELECT hire_year, hired::BIGINT AS hired, early::BIGINT AS left_within_1y, left_ever::BIGINT AS left_ever,
       CASE WHEN hired > 0 THEN
           ((CASE WHEN hired - early < 0 THEN -1 ELSE 1 END)
            * ((20000 * abs(hired - early) + hired) // (2 * hired)))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(12, 2) AS retention_1y_pct
FROM g
