-- Male versus female mean pay of rows ending after 2026-06-30, per location (DuckDB).
WITH cur AS (
    SELECT (s.salary_amount * 100)::HUGEINT AS cents, lower(e.gender) AS g, e.location
    FROM salaries s JOIN employees e ON s.employee_id = e.employee_id
    WHERE s.end_date > DATE '2026-06-30' AND lower(e.gender) IN ('male', 'female')
),
g AS (
    SELECT location,
           sum(CASE WHEN g = 'male' THEN cents END)::HUGEINT AS sm,
           count(CASE WHEN g = 'male' THEN cents END)::HUGEINT AS nm,
           count(CASE WHEN g = 'male' THEN 1 END) AS male_count,
           sum(CASE WHEN g = 'female' THEN cents END)::HUGEINT AS sf,
           count(CASE WHEN g = 'female' THEN cents END)::HUGEINT AS nf,
           count(CASE WHEN g = 'female' THEN 1 END) AS female_count
    FROM cur GROUP BY location
    HAVING count(CASE WHEN g = 'male' THEN 1 END) >= 2 AND count(CASE WHEN g = 'female' THEN 1 END) >= 2
)
SELECT location,
       CASE WHEN nm > 0 THEN ((CASE WHEN sm < 0 THEN -1 ELSE 1 END) * ((2 * abs(sm) + 100 * nm) // (200 * nm))) END::DECIMAL(14, 0)
           AS avg_male_salary,
       male_count::BIGINT AS male_count,
       CASE WHEN nf > 0 THEN ((CASE WHEN sf < 0 THEN -1 ELSE 1 END) * ((2 * abs(sf) + 100 * nf) // (200 * nf))) END::DECIMAL(14, 0)
           AS avg_female_salary,
       female_count::BIGINT AS female_count,
       CASE WHEN nm > 0 AND nf > 0 AND sm * nf <> 0 THEN
           ((CASE WHEN (sm * nf - sf * nm < 0) <> (sm * nf < 0) THEN -1 ELSE 1 END)
            * ((2 * abs(10000 * (sm * nf - sf * nm)) + abs(sm * nf)) // (2 * abs(sm * nf))))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(12, 2) AS gap_percent
FROM g
