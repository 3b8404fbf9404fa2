-- Profile of each exit reason from the exit records (DuckDB).
WITH b AS (
    SELECT termination_reason,
           count(*) AS frequency,
           (sum(years_at_company) * 100)::HUGEINT AS ys, count(years_at_company)::HUGEINT AS yn,
           (sum(last_performance_rating) * 100)::HUGEINT AS rs, count(last_performance_rating)::HUGEINT AS rn,
           sum(satisfaction_score)::HUGEINT AS ss, count(satisfaction_score)::HUGEINT AS sn
    FROM attrition_data
    GROUP BY termination_reason
),
gen AS (
    SELECT a.termination_reason, e.gender,
           row_number() OVER (PARTITION BY a.termination_reason ORDER BY count(*) DESC, e.gender ASC NULLS LAST) AS rk
    FROM attrition_data a JOIN employees e ON a.employee_id = e.employee_id
    WHERE a.termination_reason IS NOT NULL
    GROUP BY a.termination_reason, e.gender
),
dep AS (
    SELECT a.termination_reason, d.department_name,
           row_number() OVER (PARTITION BY a.termination_reason ORDER BY count(*) DESC, d.department_name ASC NULLS LAST) AS rk
    FROM attrition_data a
    JOIN employees e ON a.employee_id = e.employee_id
    JOIN departments d ON e.department_id = d.department_id
    WHERE a.termination_reason IS NOT NULL
    GROUP BY a.termination_reason, d.department_name
)
SELECT b.termination_reason,
       frequency::BIGINT AS frequency,
       CASE WHEN yn > 0 THEN
           ((CASE WHEN ys < 0 THEN -1 ELSE 1 END) * ((20 * abs(ys) + 100 * yn) // (200 * yn)))::DECIMAL(38, 0) * 0.1
       END::DECIMAL(8, 1) AS avg_tenure_years,
       CASE WHEN rn > 0 THEN
           ((CASE WHEN rs < 0 THEN -1 ELSE 1 END) * ((200 * abs(rs) + 100 * rn) // (200 * rn)))::DECIMAL(38, 0) * 0.01
       END::DECIMAL(5, 2) AS avg_perf_before_exit,
       CASE WHEN sn > 0 THEN
           ((CASE WHEN ss < 0 THEN -1 ELSE 1 END) * ((20 * abs(ss) + sn) // (2 * sn)))::DECIMAL(38, 0) * 0.1
       END::DECIMAL(8, 1) AS avg_exit_satisfaction,
       gen.gender AS predominant_gender,
       dep.department_name AS department_most_affected
FROM b
LEFT JOIN gen ON gen.termination_reason = b.termination_reason AND gen.rk = 1
LEFT JOIN dep ON dep.termination_reason = b.termination_reason AND dep.rk = 1
