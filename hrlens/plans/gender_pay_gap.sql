-- Male versus female mean pay of rows ending after 2026-06-30, per job level and department (DuckDB).
WITH cur AS (
    SELECT (s.salary_amount * 100)::HUGEINT AS cents,
           lower(e.gender) AS g,
           CASE
               WHEN e.job_title ILIKE '%vp%' OR e.job_title ILIKE '%chief%' THEN 'Executive'
               WHEN e.job_title ILIKE '%director%' THEN 'Director'
               WHEN e.job_title ILIKE '%manager%' THEN 'Manager'
               WHEN e.job_title ILIKE '%senior%' OR e.job_title ILIKE '%lead%' THEN 'Senior Individual'
               ELSE 'Individual Contributor'
           END AS job_level,
           d.department_name
    FROM salaries s
    JOIN employees e ON s.employee_id = e.employee_id
    JOIN departments d ON e.department_id = d.department_id
    WHERE s.end_date > DATE '2026-06-30' AND lower(e.gender) IN ('male', 'female')
),
g AS (
    SELECT job_level, department_name,
           sum(CASE WHEN g = 'male' THEN cents END)::HUGEINT AS sm,
           count(CASE WHEN g = 'male' THEN cents END)::HUGEINT AS nm,
           count(CASE WHEN g = 'male' THEN 1 END) AS male_count,
           sum(CASE WHEN g = 'female' THEN cents END)::HUGEINT AS sf,
           count(CASE WHEN g = 'female' THEN cents END)::HUGEINT AS nf,
           count(CASE WHEN g = 'female' THEN 1 END) AS female_count
    FROM cur
    GROUP BY job_level, department_name
    HAVING count(CASE WHEN g = 'male' THEN 1 END) >= 2 AND count(CASE WHEN g = 'female' THEN 1 END) >= 2
),
x AS (
    SELECT *,
           10000 * (sm * nf - sf * nm) AS gn,
           sm * nf AS gd
    FROM g
),
y AS (
    SELECT *,
           CASE WHEN nm > 0 AND nf > 0 AND gd <> 0 THEN
               ((CASE WHEN (gn < 0) <> (gd < 0) THEN -1 ELSE 1 END)
                * ((2 * abs(gn) + abs(gd)) // (2 * abs(gd))))::DECIMAL(38, 0) * 0.01
           END::DECIMAL(12, 2) AS gap
    FROM x
)
SELECT job_level, department_name,
       CASE WHEN nm > 0 THEN ((CASE WHEN sm < 0 THEN -1 ELSE 1 END) * ((2 * abs(sm) + 100 * nm) // (200 * nm))) END::DECIMAL(14, 0)
           AS avg_male_salary,
       male_count::BIGINT AS male_count,
       CASE WHEN nf > 0 THEN ((CASE WHEN sf < 0 THEN -1 ELSE 1 END) * ((2 * abs(sf) + 100 * nf) // (200 * nf))) END::DECIMAL(14, 0)
           AS avg_female_salary,
       female_count::BIGINT AS female_count,
       gap AS gender_pay_gap_percent,
       CASE WHEN gap > 10 THEN 'CRITICAL GAP' WHEN gap >= 5 THEN 'MODERATE GAP' ELSE 'WITHIN RANGE' END AS gap_severity
FROM y
