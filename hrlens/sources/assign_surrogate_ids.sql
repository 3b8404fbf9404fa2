-- Final primary keys of valid export rows: kept, or the next free numbers in file, line, record order (DuckDB).
SELECT record_id, 'salaries' AS table_name,
       coalesce(salary_id, top + row_number() OVER (PARTITION BY salary_id IS NULL ORDER BY file_name, line_no, record_id))::BIGINT
           AS final_id,
       salary_id IS NULL AS assigned
FROM (
    WITH raw AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'salaries' AND line_no <> 1 AND record <> ''
    ),
    shaped AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 6 AS ok FROM raw
    ),
    texts AS (
        SELECT record_id, export_name, file_name, line_no, ok,
               nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
               nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
               nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
               nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
               nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
               nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5
        FROM shaped
    ),
    typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "salary_id",
               CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
               CASE WHEN regexp_full_match(trim(t2), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t2) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS "salary_amount",
               CASE WHEN regexp_full_match(t3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t3 AS DATE) END AS "effective_date",
               CASE WHEN regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t4 AS DATE) END AS "end_date",
               t5 AS "change_reason"
        FROM texts
    ),
    judged AS (
        SELECT *,
               CASE WHEN NOT ok THEN 'field_count'
                    WHEN (CASE WHEN t0 IS NOT NULL AND "salary_id" IS NULL THEN 'salary_id'
                    WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                    WHEN t2 IS NOT NULL AND "salary_amount" IS NULL THEN 'salary_amount'
                    WHEN t3 IS NOT NULL AND "effective_date" IS NULL THEN 'effective_date'
                    WHEN t4 IS NOT NULL AND "end_date" IS NULL THEN 'end_date'
                    WHEN t5 IS NOT NULL AND "change_reason" IS NULL THEN 'change_reason' END) IS NOT NULL THEN 'bad_value' END AS reason,
               CASE WHEN ok THEN CASE
                    WHEN t0 IS NOT NULL AND "salary_id" IS NULL THEN 'salary_id'
                    WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                    WHEN t2 IS NOT NULL AND "salary_amount" IS NULL THEN 'salary_amount'
                    WHEN t3 IS NOT NULL AND "effective_date" IS NULL THEN 'effective_date'
                    WHEN t4 IS NOT NULL AND "end_date" IS NULL THEN 'end_date'
                    WHEN t5 IS NOT NULL AND "change_reason" IS NULL THEN 'change_reason'
               END END AS bad_column
        FROM typed
    )
    SELECT record_id, file_name, line_no, "salary_id", "employee_id", "salary_amount", "effective_date", "end_date", "change_reason"
    FROM judged WHERE reason IS NULL
) v,
     (SELECT coalesce(max(k), 0) AS top FROM (
          SELECT salary_id AS k FROM salaries
          UNION ALL
          SELECT salary_id FROM (
              WITH raw AS (
                  SELECT record_id, export_name, file_name, line_no, record,
                         regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
                  FROM hr_exports
                  WHERE export_name = 'salaries' AND line_no <> 1 AND record <> ''
              ),
              shaped AS (
                  SELECT *, array_to_string(f, ',') = record AND len(f) = 6 AS ok FROM raw
              ),
              texts AS (
                  SELECT record_id, export_name, file_name, line_no, ok,
                         nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
                         nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
                         nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
                         nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
                         nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
                         nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5
                  FROM shaped
              ),
              typed AS (
                  SELECT *,
                         CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "salary_id",
                         CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
                         CASE WHEN regexp_full_match(trim(t2), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t2) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS "salary_amount",
                         CASE WHEN regexp_full_match(t3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t3 AS DATE) END AS "effective_date",
                         CASE WHEN regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t4 AS DATE) END AS "end_date",
                         t5 AS "change_reason"
                  FROM texts
              ),
              judged AS (
                  SELECT *,
                         CASE WHEN NOT ok THEN 'field_count'
                              WHEN (CASE WHEN t0 IS NOT NULL AND "salary_id" IS NULL THEN 'salary_id'
                              WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                              WHEN t2 IS NOT NULL AND "salary_amount" IS NULL THEN 'salary_amount'
                              WHEN t3 IS NOT NULL AND "effective_date" IS NULL THEN 'effective_date'
                              WHEN t4 IS NOT NULL AND "end_date" IS NULL THEN 'end_date'
                              WHEN t5 IS NOT NULL AND "change_reason" IS NULL THEN 'change_reason' END) IS NOT NULL THEN 'bad_value' END AS reason,
                         CASE WHEN ok THEN CASE
                              WHEN t0 IS NOT NULL AND "salary_id" IS NULL THEN 'salary_id'
                              WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                              WHEN t2 IS NOT NULL AND "salary_amount" IS NULL THEN 'salary_amount'
                              WHEN t3 IS NOT NULL AND "effective_date" IS NULL THEN 'effective_date'
                              WHEN t4 IS NOT NULL AND "end_date" IS NULL THEN 'end_date'
                              WHEN t5 IS NOT NULL AND "change_reason" IS NULL THEN 'change_reason'
                         END END AS bad_column
                  FROM typed
              )
              SELECT record_id, file_name, line_no, "salary_id", "employee_id", "salary_amount", "effective_date", "end_date", "change_reason"
              FROM judged WHERE reason IS NULL
          )
      )) m
UNION ALL
SELECT record_id, 'performance_reviews' AS table_name,
       coalesce(review_id, top + row_number() OVER (PARTITION BY review_id IS NULL ORDER BY file_name, line_no, record_id))::BIGINT
           AS final_id,
       review_id IS NULL AS assigned
FROM (
    WITH raw AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'performance_reviews' AND line_no <> 1 AND record <> ''
    ),
    shaped AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 7 AS ok FROM raw
    ),
    texts AS (
        SELECT record_id, export_name, file_name, line_no, ok,
               nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
               nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
               nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
               nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
               nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
               nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5,
               nullif(CASE WHEN starts_with(f[7], '"') THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END, '') AS t6
        FROM shaped
    ),
    typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "review_id",
               CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
               CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t2 AS DATE) END AS "review_date",
               t3 AS "review_period",
               CASE WHEN regexp_full_match(trim(t4), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t4) AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) END AS "rating",
               CASE WHEN regexp_full_match(trim(t5), '[+-]?[0-9]+') THEN TRY_CAST(trim(t5) AS BIGINT) END AS "reviewer_id",
               t6 AS "comments"
        FROM texts
    ),
    judged AS (
        SELECT *,
               CASE WHEN NOT ok THEN 'field_count'
                    WHEN (CASE WHEN t0 IS NOT NULL AND "review_id" IS NULL THEN 'review_id'
                    WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                    WHEN t2 IS NOT NULL AND "review_date" IS NULL THEN 'review_date'
                    WHEN t3 IS NOT NULL AND "review_period" IS NULL THEN 'review_period'
                    WHEN t4 IS NOT NULL AND "rating" IS NULL THEN 'rating'
                    WHEN t5 IS NOT NULL AND "reviewer_id" IS NULL THEN 'reviewer_id'
                    WHEN t6 IS NOT NULL AND "comments" IS NULL THEN 'comments' END) IS NOT NULL THEN 'bad_value' END AS reason,
               CASE WHEN ok THEN CASE
                    WHEN t0 IS NOT NULL AND "review_id" IS NULL THEN 'review_id'
                    WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                    WHEN t2 IS NOT NULL AND "review_date" IS NULL THEN 'review_date'
                    WHEN t3 IS NOT NULL AND "review_period" IS NULL THEN 'review_period'
                    WHEN t4 IS NOT NULL AND "rating" IS NULL THEN 'rating'
                    WHEN t5 IS NOT NULL AND "reviewer_id" IS NULL THEN 'reviewer_id'
                    WHEN t6 IS NOT NULL AND "comments" IS NULL THEN 'comments'
               END END AS bad_column
        FROM typed
    )
    SELECT record_id, file_name, line_no, "review_id", "employee_id", "review_date", "review_period", "rating", "reviewer_id", "comments"
    FROM judged WHERE reason IS NULL
) v,
     (SELECT coalesce(max(k), 0) AS top FROM (
          SELECT review_id AS k FROM performance_reviews
          UNION ALL
          SELECT review_id FROM (
              WITH raw AS (
                  SELECT record_id, export_name, file_name, line_no, record,
                         regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
                  FROM hr_exports
                  WHERE export_name = 'performance_reviews' AND line_no <> 1 AND record <> ''
              ),
              shaped AS (
                  SELECT *, array_to_string(f, ',') = record AND len(f) = 7 AS ok FROM raw
              ),
              texts AS (
                  SELECT record_id, export_name, file_name, line_no, ok,
                         nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
                         nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
                         nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
                         nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
                         nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
                         nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5,
                         nullif(CASE WHEN starts_with(f[7], '"') THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END, '') AS t6
                  FROM shaped
              ),
              typed AS (
                  SELECT *,
                         CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "review_id",
                         CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
                         CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t2 AS DATE) END AS "review_date",
                         t3 AS "review_period",
                         CASE WHEN regexp_full_match(trim(t4), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t4) AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) END AS "rating",
                         CASE WHEN regexp_full_match(trim(t5), '[+-]?[0-9]+') THEN TRY_CAST(trim(t5) AS BIGINT) END AS "reviewer_id",
                         t6 AS "comments"
                  FROM texts
              ),
              judged AS (
                  SELECT *,
                         CASE WHEN NOT ok THEN 'field_count'
                              WHEN (CASE WHEN t0 IS NOT NULL AND "review_id" IS NULL THEN 'review_id'
                              WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                              WHEN t2 IS NOT NULL AND "review_date" IS NULL THEN 'review_date'
                              WHEN t3 IS NOT NULL AND "review_period" IS NULL THEN 'review_period'
                              WHEN t4 IS NOT NULL AND "rating" IS NULL THEN 'rating'
                              WHEN t5 IS NOT NULL AND "reviewer_id" IS NULL THEN 'reviewer_id'
                              WHEN t6 IS NOT NULL AND "comments" IS NULL THEN 'comments' END) IS NOT NULL THEN 'bad_value' END AS reason,
                         CASE WHEN ok THEN CASE
                              WHEN t0 IS NOT NULL AND "review_id" IS NULL THEN 'review_id'
                              WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                              WHEN t2 IS NOT NULL AND "review_date" IS NULL THEN 'review_date'
                              WHEN t3 IS NOT NULL AND "review_period" IS NULL THEN 'review_period'
                              WHEN t4 IS NOT NULL AND "rating" IS NULL THEN 'rating'
                              WHEN t5 IS NOT NULL AND "reviewer_id" IS NULL THEN 'reviewer_id'
                              WHEN t6 IS NOT NULL AND "comments" IS NULL THEN 'comments'
                         END END AS bad_column
                  FROM typed
              )
              SELECT record_id, file_name, line_no, "review_id", "employee_id", "review_date", "review_period", "rating", "reviewer_id", "comments"
              FROM judged WHERE reason IS NULL
          )
      )) m
UNION ALL
SELECT record_id, 'attrition_data' AS table_name,
       coalesce(attrition_id, top + row_number() OVER (PARTITION BY attrition_id IS NULL ORDER BY file_name, line_no, record_id))::BIGINT
           AS final_id,
       attrition_id IS NULL AS assigned
FROM (
    WITH raw AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'attrition_data' AND line_no <> 1 AND record <> ''
    ),
    shaped AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 9 AS ok FROM raw
    ),
    texts AS (
        SELECT record_id, export_name, file_name, line_no, ok,
               nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
               nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
               nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
               nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
               nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
               nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5,
               nullif(CASE WHEN starts_with(f[7], '"') THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END, '') AS t6,
               nullif(CASE WHEN starts_with(f[8], '"') THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END, '') AS t7,
               nullif(CASE WHEN starts_with(f[9], '"') THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END, '') AS t8
        FROM shaped
    ),
    typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "attrition_id",
               CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
               CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t2 AS DATE) END AS "termination_date",
               t3 AS "termination_reason",
               t4 AS "exit_interview_feedback",
               CASE WHEN regexp_full_match(trim(t5), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t5) AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) END AS "years_at_company",
               CASE WHEN regexp_full_match(trim(t6), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t6) AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) END AS "last_performance_rating",
               CASE WHEN regexp_full_match(trim(t7), '[+-]?[0-9]+') THEN TRY_CAST(trim(t7) AS INTEGER) END AS "satisfaction_score",
               CASE WHEN lower(t8) IN ('1', 'true') THEN true WHEN lower(t8) IN ('0', 'false') THEN false END AS "eligible_for_rehire"
        FROM texts
    ),
    judged AS (
        SELECT *,
               CASE WHEN NOT ok THEN 'field_count'
                    WHEN (CASE WHEN t0 IS NOT NULL AND "attrition_id" IS NULL THEN 'attrition_id'
                    WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                    WHEN t2 IS NOT NULL AND "termination_date" IS NULL THEN 'termination_date'
                    WHEN t3 IS NOT NULL AND "termination_reason" IS NULL THEN 'termination_reason'
                    WHEN t4 IS NOT NULL AND "exit_interview_feedback" IS NULL THEN 'exit_interview_feedback'
                    WHEN t5 IS NOT NULL AND "years_at_company" IS NULL THEN 'years_at_company'
                    WHEN t6 IS NOT NULL AND "last_performance_rating" IS NULL THEN 'last_performance_rating'
                    WHEN t7 IS NOT NULL AND "satisfaction_score" IS NULL THEN 'satisfaction_score'
                    WHEN t8 IS NOT NULL AND "eligible_for_rehire" IS NULL THEN 'eligible_for_rehire' END) IS NOT NULL THEN 'bad_value' END AS reason,
               CASE WHEN ok THEN CASE
                    WHEN t0 IS NOT NULL AND "attrition_id" IS NULL THEN 'attrition_id'
                    WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                    WHEN t2 IS NOT NULL AND "termination_date" IS NULL THEN 'termination_date'
                    WHEN t3 IS NOT NULL AND "termination_reason" IS NULL THEN 'termination_reason'
                    WHEN t4 IS NOT NULL AND "exit_interview_feedback" IS NULL THEN 'exit_interview_feedback'
                    WHEN t5 IS NOT NULL AND "years_at_company" IS NULL THEN 'years_at_company'
                    WHEN t6 IS NOT NULL AND "last_performance_rating" IS NULL THEN 'last_performance_rating'
                    WHEN t7 IS NOT NULL AND "satisfaction_score" IS NULL THEN 'satisfaction_score'
                    WHEN t8 IS NOT NULL AND "eligible_for_rehire" IS NULL THEN 'eligible_for_rehire'
               END END AS bad_column
        FROM typed
    )
    SELECT record_id, file_name, line_no, "attrition_id", "employee_id", "termination_date", "termination_reason", "exit_interview_feedback", "years_at_company", "last_performance_rating", "satisfaction_score", "eligible_for_rehire"
    FROM judged WHERE reason IS NULL
) v,
     (SELECT coalesce(max(k), 0) AS top FROM (
          SELECT attrition_id AS k FROM attrition_data
          UNION ALL
          SELECT attrition_id FROM (
              WITH raw AS (
                  SELECT record_id, export_name, file_name, line_no, record,
                         regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
                  FROM hr_exports
                  WHERE export_name = 'attrition_data' AND line_no <> 1 AND record <> ''
              ),
              shaped AS (
                  SELECT *, array_to_string(f, ',') = record AND len(f) = 9 AS ok FROM raw
              ),
              texts AS (
                  SELECT record_id, export_name, file_name, line_no, ok,
                         nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
                         nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
                         nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
                         nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
                         nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
                         nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5,
                         nullif(CASE WHEN starts_with(f[7], '"') THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END, '') AS t6,
                         nullif(CASE WHEN starts_with(f[8], '"') THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END, '') AS t7,
                         nullif(CASE WHEN starts_with(f[9], '"') THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END, '') AS t8
                  FROM shaped
              ),
              typed AS (
                  SELECT *,
                         CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "attrition_id",
                         CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
                         CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t2 AS DATE) END AS "termination_date",
                         t3 AS "termination_reason",
                         t4 AS "exit_interview_feedback",
                         CASE WHEN regexp_full_match(trim(t5), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t5) AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) END AS "years_at_company",
                         CASE WHEN regexp_full_match(trim(t6), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t6) AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) END AS "last_performance_rating",
                         CASE WHEN regexp_full_match(trim(t7), '[+-]?[0-9]+') THEN TRY_CAST(trim(t7) AS INTEGER) END AS "satisfaction_score",
                         CASE WHEN lower(t8) IN ('1', 'true') THEN true WHEN lower(t8) IN ('0', 'false') THEN false END AS "eligible_for_rehire"
                  FROM texts
              ),
              judged AS (
                  SELECT *,
                         CASE WHEN NOT ok THEN 'field_count'
                              WHEN (CASE WHEN t0 IS NOT NULL AND "attrition_id" IS NULL THEN 'attrition_id'
                              WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                              WHEN t2 IS NOT NULL AND "termination_date" IS NULL THEN 'termination_date'
                              WHEN t3 IS NOT NULL AND "termination_reason" IS NULL THEN 'termination_reason'
                              WHEN t4 IS NOT NULL AND "exit_interview_feedback" IS NULL THEN 'exit_interview_feedback'
                              WHEN t5 IS NOT NULL AND "years_at_company" IS NULL THEN 'years_at_company'
                              WHEN t6 IS NOT NULL AND "last_performance_rating" IS NULL THEN 'last_performance_rating'
                              WHEN t7 IS NOT NULL AND "satisfaction_score" IS NULL THEN 'satisfaction_score'
                              WHEN t8 IS NOT NULL AND "eligible_for_rehire" IS NULL THEN 'eligible_for_rehire' END) IS NOT NULL THEN 'bad_value' END AS reason,
                         CASE WHEN ok THEN CASE
                              WHEN t0 IS NOT NULL AND "attrition_id" IS NULL THEN 'attrition_id'
                              WHEN t1 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                              WHEN t2 IS NOT NULL AND "termination_date" IS NULL THEN 'termination_date'
                              WHEN t3 IS NOT NULL AND "termination_reason" IS NULL THEN 'termination_reason'
                              WHEN t4 IS NOT NULL AND "exit_interview_feedback" IS NULL THEN 'exit_interview_feedback'
                              WHEN t5 IS NOT NULL AND "years_at_company" IS NULL THEN 'years_at_company'
                              WHEN t6 IS NOT NULL AND "last_performance_rating" IS NULL THEN 'last_performance_rating'
                              WHEN t7 IS NOT NULL AND "satisfaction_score" IS NULL THEN 'satisfaction_score'
                              WHEN t8 IS NOT NULL AND "eligible_for_rehire" IS NULL THEN 'eligible_for_rehire'
                         END END AS bad_column
                  FROM typed
              )
              SELECT record_id, file_name, line_no, "attrition_id", "employee_id", "termination_date", "termination_reason", "exit_interview_feedback", "years_at_company", "last_performance_rating", "satisfaction_score", "eligible_for_rehire"
              FROM judged WHERE reason IS NULL
          )
      )) m
