-- Three KPI rows on 2026-06-30; the year before starts on 2025-06-30 (DuckDB).
WITH c AS (
    SELECT count(CASE WHEN termination_date IS NULL THEN 1 END)::HUGEINT AS active,
           count(CASE WHEN hire_date >= DATE '2025-06-30' THEN 1 END)::HUGEINT AS hired,
           count(CASE WHEN termination_date >= DATE '2025-06-30' THEN 1 END)::HUGEINT AS left_12m,
           count(CASE WHEN hire_date <= DATE '2025-06-30' THEN 1 END)::HUGEINT AS base,
           count(CASE WHEN termination_date IS NULL AND lower(gender) = 'female' THEN 1 END)::HUGEINT AS women
    FROM employees
)
SELECT 'HEADCOUNT' AS metric,
       active::DECIMAL(12, 2) AS current_value,
       hired::BIGINT AS previous_year,
       CASE WHEN hired > 0 THEN
           ((CASE WHEN active < hired THEN -1 ELSE 1 END)
            * ((20000 * abs(active - hired) + hired) // (2 * hired)))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(12, 2) AS growth_pct
FROM c
UNION ALL
SELECT 'ATTRITION_RATE',
       CASE WHEN base > 0 THEN (((20000 * left_12m + base) // (2 * base))::DECIMAL(38, 0) * 0.01) END::DECIMAL(12, 2),
       NULL, NULL
FROM c
UNION ALL
SELECT 'GENDER_DIVERSITY_SCORE',
       CASE WHEN active > 0 THEN (((20000 * women + active) // (2 * active))::DECIMAL(38, 0) * 0.01) END::DECIMAL(12, 2),
       NULL, NULL
FROM c
