-- Attrition and the commonest reason per tenure band on 2026-06-30 (DuckDB).
WITH p AS (
    SELECT CASE
               WHEN days IS NULL THEN '5+ years'
               WHEN days < 180 THEN '0-6 months'
               WHEN days <= 365 THEN '6-12 months'
               WHEN days <= 1095 THEN '1-3 years'
               WHEN days <= 1825 THEN '3-5 years'
               ELSE '5+ years'
           END AS tenure_bucket,
           termination_date,
           termination_reason
    FROM (
        SELECT *, date_diff('day', hire_date, coalesce(termination_date, DATE '2026-06-30')) AS days
        FROM employees
    )
),
g AS (
    SELECT tenure_bucket,
           count(*)::HUGEINT AS n,
           count(CASE WHEN termination_date IS NOT NULL THEN 1 END)::HUGEINT AS t
    FROM p
    GROUP BY tenure_bucket
),
r AS (
    SELECT tenure_bucket, termination_reason,
           row_number() OVER (PARTITION BY tenure_bucket ORDER BY count(*) DESC, termination_reason) AS rk
    FROM p
    WHERE termination_reason IS NOT NULL
    GROUP BY tenure_bucket, termination_reason
)
SELECT g.tenure_bucket,
       n::BIGINT AS total_employees_in_bucket,
       t::BIGINT AS terminated_count,
       (((20000 * t + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS attrition_rate,
       r.termination_reason AS primary_reason
FROM g
LEFT JOIN r ON r.tenure_bucket = g.tenure_bucket AND r.rk = 1
