-- Rehire eligibility of exit records per stated reason (DuckDB).
WITH g AS (
    SELECT termination_reason, count(*) AS records,
           count(CASE WHEN eligible_for_rehire THEN 1 END)::HUGEINT AS yes,
           count(CASE WHEN NOT eligible_for_rehire THEN 1 END)::HUGEINT AS no,
           count(CASE WHEN eligible_for_rehire IS NULL THEN 1 END) AS unknown
    FROM attrition_data GROUP BY termination_reason
)
SELECT termination_reason, records::BIGINT AS records, yes::BIGINT AS eligible, no::BIGINT AS not_eligible,
       unknown::BIGINT AS unknown,
       CASE WHEN yes + no > 0 THEN (((20000 * yes + yes + no) // (2 * (yes + no)))::DECIMAL(38, 0) * 0.01) END::DECIMAL(12, 2)
           AS eligible_pct
FROM g
