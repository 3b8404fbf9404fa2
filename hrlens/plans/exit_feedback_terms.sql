-- Records containing each feedback term, and its occurrences, per exit reason (DuckDB).
WITH t AS (
    SELECT termination_reason, row_number() OVER () AS rid,
           unnest(regexp_extract_all(coalesce(exit_interview_feedback, ''), '\p{L}+')) AS raw
    FROM attrition_data
)
SELECT termination_reason, lower(raw) AS term,
       count(DISTINCT rid)::BIGINT AS records, count(*)::BIGINT AS occurrences
FROM t GROUP BY termination_reason, lower(raw)
