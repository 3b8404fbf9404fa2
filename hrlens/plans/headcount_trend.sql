-- Month-end headcount, hires, exits and twelve-month figures, 2018-01 to 2026-12, by direct counts (DuckDB).
WITH months AS (
    SELECT unnest(range(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 1 MONTH))::DATE AS m
),
me AS (
    SELECT m, last_day(m) AS month_end, last_day((m - INTERVAL 12 MONTH)::DATE) AS prev_end FROM months
),
c AS (
    SELECT month_end,
           (SELECT count(*) FROM employees
            WHERE hire_date <= me.month_end AND (termination_date IS NULL OR termination_date > me.month_end))::HUGEINT
               AS headcount,
           (SELECT count(*) FROM employees WHERE date_trunc('month', hire_date) = me.m) AS hires,
           (SELECT count(*) FROM employees WHERE date_trunc('month', termination_date) = me.m) AS exits,
           (SELECT count(*) FROM employees
            WHERE hire_date <= me.prev_end AND (termination_date IS NULL OR termination_date > me.prev_end))::HUGEINT
               AS prev,
           (SELECT count(*) FROM employees
            WHERE termination_date > me.prev_end AND termination_date <= me.month_end)::HUGEINT AS exits_12m
    FROM me
)
SELECT month_end, headcount::BIGINT AS headcount, hires::BIGINT AS hires, exits::BIGINT AS exits,
       prev::BIGINT AS headcount_prev_year,
       CASE WHEN prev > 0 THEN
           ((CASE WHEN headcount < prev THEN -1 ELSE 1 END)
            * ((20000 * abs(headcount - prev) + prev) // (2 * prev)))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(12, 2) AS yoy_growth_pct,
       exits_12m::BIGINT AS exits_12m,
       CASE WHEN prev > 0 THEN (((20000 * exits_12m + prev) // (2 * prev))::DECIMAL(38, 0) * 0.01) END::DECIMAL(12, 2)
           AS rolling_attrition_pct
FROM c
