-- Gender mix of active staff per job level (DuckDB).
WITH a AS (
    SELECT lower(gender) AS g,
           CASE
               WHEN job_title ILIKE '%vp%' OR job_title ILIKE '%chief%' THEN 'Executive'
               WHEN job_title ILIKE '%director%' THEN 'Director'
               WHEN job_title ILIKE '%manager%' THEN 'Manager'
               WHEN job_title ILIKE '%senior%' OR job_title ILIKE '%lead%' THEN 'Senior Individual'
               ELSE 'Individual Contributor'
           END AS job_level
    FROM employees WHERE termination_date IS NULL
),
c AS (
    SELECT job_level, count(*)::HUGEINT AS n,
           count(CASE WHEN g = 'female' THEN 1 END)::HUGEINT AS f,
           count(CASE WHEN g = 'male' THEN 1 END)::HUGEINT AS m
    FROM a GROUP BY job_level
)
SELECT job_level, n::BIGINT AS active, f::BIGINT AS female, m::BIGINT AS male, (n - f - m)::BIGINT AS other,
       (((20000 * f + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS female_pct
FROM c
