-- Export winners per table that are new, that change their row, or that equal it (DuckDB).
SELECT 'departments' AS table_name,
       count(CASE WHEN t.department_id IS NULL THEN 1 END)::BIGINT AS inserted,
       count(CASE WHEN t.department_id IS NOT NULL AND NOT (w.department_id IS NOT DISTINCT FROM t.department_id AND w.department_name IS NOT DISTINCT FROM t.department_name AND w.cost_center IS NOT DISTINCT FROM t.cost_center AND w.headcount_budget IS NOT DISTINCT FROM t.headcount_budget) THEN 1 END)::BIGINT AS updated,
       count(CASE WHEN t.department_id IS NOT NULL AND (w.department_id IS NOT DISTINCT FROM t.department_id AND w.department_name IS NOT DISTINCT FROM t.department_name AND w.cost_center IS NOT DISTINCT FROM t.cost_center AND w.headcount_budget IS NOT DISTINCT FROM t.headcount_budget) THEN 1 END)::BIGINT AS unchanged
FROM (
    SELECT department_id, department_name, cost_center, headcount_budget FROM (
        SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY file_name DESC, line_no DESC, record_id DESC) AS rk
        FROM (
            WITH raw AS (
                SELECT record_id, export_name, file_name, line_no, record,
                       regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
                FROM hr_exports
                WHERE export_name = 'departments' AND line_no <> 1 AND record <> ''
            ),
            shaped AS (
                SELECT *, array_to_string(f, ',') = record AND len(f) = 4 AS ok FROM raw
            ),
            texts AS (
                SELECT record_id, export_name, file_name, line_no, ok,
                       nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
                       nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
                       nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
                       nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3
                FROM shaped
            ),
            typed AS (
                SELECT *,
                       CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "department_id",
                       t1 AS "department_name",
                       t2 AS "cost_center",
                       CASE WHEN regexp_full_match(trim(t3), '[+-]?[0-9]+') THEN TRY_CAST(trim(t3) AS INTEGER) END AS "headcount_budget"
                FROM texts
            ),
            judged AS (
                SELECT *,
                       CASE WHEN NOT ok THEN 'field_count'
                            WHEN (CASE WHEN t0 IS NOT NULL AND "department_id" IS NULL THEN 'department_id'
                            WHEN t1 IS NOT NULL AND "department_name" IS NULL THEN 'department_name'
                            WHEN t2 IS NOT NULL AND "cost_center" IS NULL THEN 'cost_center'
                            WHEN t3 IS NOT NULL AND "headcount_budget" IS NULL THEN 'headcount_budget' END) IS NOT NULL THEN 'bad_value' END AS reason,
                       CASE WHEN ok THEN CASE
                            WHEN t0 IS NOT NULL AND "department_id" IS NULL THEN 'department_id'
                            WHEN t1 IS NOT NULL AND "department_name" IS NULL THEN 'department_name'
                            WHEN t2 IS NOT NULL AND "cost_center" IS NULL THEN 'cost_center'
                            WHEN t3 IS NOT NULL AND "headcount_budget" IS NULL THEN 'headcount_budget'
                       END END AS bad_column
                FROM typed
            )
            SELECT record_id, file_name, line_no, "department_id", "department_name", "cost_center", "headcount_budget"
            FROM judged WHERE reason IS NULL
        ) WHERE department_id IS NOT NULL
    ) WHERE rk = 1
) w LEFT JOIN departments t ON t.department_id = w.department_id
UNION ALL
SELECT 'employees' AS table_name,
       count(CASE WHEN t.employee_id IS NULL THEN 1 END)::BIGINT AS inserted,
       count(CASE WHEN t.employee_id IS NOT NULL AND NOT (w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.first_name IS NOT DISTINCT FROM t.first_name AND w.last_name IS NOT DISTINCT FROM t.last_name AND w.gender IS NOT DISTINCT FROM t.gender AND w.ethnicity IS NOT DISTINCT FROM t.ethnicity AND w.age IS NOT DISTINCT FROM t.age AND w.hire_date IS NOT DISTINCT FROM t.hire_date AND w.termination_date IS NOT DISTINCT FROM t.termination_date AND w.termination_reason IS NOT DISTINCT FROM t.termination_reason AND w.department_id IS NOT DISTINCT FROM t.department_id AND w.manager_id IS NOT DISTINCT FROM t.manager_id AND w.job_title IS NOT DISTINCT FROM t.job_title AND w.location IS NOT DISTINCT FROM t.location) THEN 1 END)::BIGINT AS updated,
       count(CASE WHEN t.employee_id IS NOT NULL AND (w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.first_name IS NOT DISTINCT FROM t.first_name AND w.last_name IS NOT DISTINCT FROM t.last_name AND w.gender IS NOT DISTINCT FROM t.gender AND w.ethnicity IS NOT DISTINCT FROM t.ethnicity AND w.age IS NOT DISTINCT FROM t.age AND w.hire_date IS NOT DISTINCT FROM t.hire_date AND w.termination_date IS NOT DISTINCT FROM t.termination_date AND w.termination_reason IS NOT DISTINCT FROM t.termination_reason AND w.department_id IS NOT DISTINCT FROM t.department_id AND w.manager_id IS NOT DISTINCT FROM t.manager_id AND w.job_title IS NOT DISTINCT FROM t.job_title AND w.location IS NOT DISTINCT FROM t.location) THEN 1 END)::BIGINT AS unchanged
FROM (
    SELECT employee_id, first_name, last_name, gender, ethnicity, age, hire_date, termination_date, termination_reason, department_id, manager_id, job_title, location FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY file_name DESC, line_no DESC, record_id DESC) AS rk
        FROM (
            WITH raw AS (
                SELECT record_id, export_name, file_name, line_no, record,
                       regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
                FROM hr_exports
                WHERE export_name = 'employees' AND line_no <> 1 AND record <> ''
            ),
            shaped AS (
                SELECT *, array_to_string(f, ',') = record AND len(f) = 13 AS ok FROM raw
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
                       nullif(CASE WHEN starts_with(f[9], '"') THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END, '') AS t8,
                       nullif(CASE WHEN starts_with(f[10], '"') THEN replace(f[10][2:-2], '""', '"') ELSE f[10] END, '') AS t9,
                       nullif(CASE WHEN starts_with(f[11], '"') THEN replace(f[11][2:-2], '""', '"') ELSE f[11] END, '') AS t10,
                       nullif(CASE WHEN starts_with(f[12], '"') THEN replace(f[12][2:-2], '""', '"') ELSE f[12] END, '') AS t11,
                       nullif(CASE WHEN starts_with(f[13], '"') THEN replace(f[13][2:-2], '""', '"') ELSE f[13] END, '') AS t12
                FROM shaped
            ),
            typed AS (
                SELECT *,
                       CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "employee_id",
                       t1 AS "first_name",
                       t2 AS "last_name",
                       t3 AS "gender",
                       t4 AS "ethnicity",
                       CASE WHEN regexp_full_match(trim(t5), '[+-]?[0-9]+') THEN TRY_CAST(trim(t5) AS INTEGER) END AS "age",
                       CASE WHEN regexp_full_match(t6, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t6 AS DATE) END AS "hire_date",
                       CASE WHEN regexp_full_match(t7, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t7 AS DATE) END AS "termination_date",
                       t8 AS "termination_reason",
                       CASE WHEN regexp_full_match(trim(t9), '[+-]?[0-9]+') THEN TRY_CAST(trim(t9) AS BIGINT) END AS "department_id",
                       CASE WHEN regexp_full_match(trim(t10), '[+-]?[0-9]+') THEN TRY_CAST(trim(t10) AS BIGINT) END AS "manager_id",
                       t11 AS "job_title",
                       t12 AS "location"
                FROM texts
            ),
            judged AS (
                SELECT *,
                       CASE WHEN NOT ok THEN 'field_count'
                            WHEN (CASE WHEN t0 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                            WHEN t1 IS NOT NULL AND "first_name" IS NULL THEN 'first_name'
                            WHEN t2 IS NOT NULL AND "last_name" IS NULL THEN 'last_name'
                            WHEN t3 IS NOT NULL AND "gender" IS NULL THEN 'gender'
                            WHEN t4 IS NOT NULL AND "ethnicity" IS NULL THEN 'ethnicity'
                            WHEN t5 IS NOT NULL AND "age" IS NULL THEN 'age'
                            WHEN t6 IS NOT NULL AND "hire_date" IS NULL THEN 'hire_date'
                            WHEN t7 IS NOT NULL AND "termination_date" IS NULL THEN 'termination_date'
                            WHEN t8 IS NOT NULL AND "termination_reason" IS NULL THEN 'termination_reason'
                            WHEN t9 IS NOT NULL AND "department_id" IS NULL THEN 'department_id'
                            WHEN t10 IS NOT NULL AND "manager_id" IS NULL THEN 'manager_id'
                            WHEN t11 IS NOT NULL AND "job_title" IS NULL THEN 'job_title'
                            WHEN t12 IS NOT NULL AND "location" IS NULL THEN 'location' END) IS NOT NULL THEN 'bad_value' END AS reason,
                       CASE WHEN ok THEN CASE
                            WHEN t0 IS NOT NULL AND "employee_id" IS NULL THEN 'employee_id'
                            WHEN t1 IS NOT NULL AND "first_name" IS NULL THEN 'first_name'
                            WHEN t2 IS NOT NULL AND "last_name" IS NULL THEN 'last_name'
                            WHEN t3 IS NOT NULL AND "gender" IS NULL THEN 'gender'
                            WHEN t4 IS NOT NULL AND "ethnicity" IS NULL THEN 'ethnicity'
                            WHEN t5 IS NOT NULL AND "age" IS NULL THEN 'age'
                            WHEN t6 IS NOT NULL AND "hire_date" IS NULL THEN 'hire_date'
                            WHEN t7 IS NOT NULL AND "termination_date" IS NULL THEN 'termination_date'
                            WHEN t8 IS NOT NULL AND "termination_reason" IS NULL THEN 'termination_reason'
                            WHEN t9 IS NOT NULL AND "department_id" IS NULL THEN 'department_id'
                            WHEN t10 IS NOT NULL AND "manager_id" IS NULL THEN 'manager_id'
                            WHEN t11 IS NOT NULL AND "job_title" IS NULL THEN 'job_title'
                            WHEN t12 IS NOT NULL AND "location" IS NULL THEN 'location'
                       END END AS bad_column
                FROM typed
            )
            SELECT record_id, file_name, line_no, "employee_id", "first_name", "last_name", "gender", "ethnicity", "age", "hire_date", "termination_date", "termination_reason", "department_id", "manager_id", "job_title", "location"
            FROM judged WHERE reason IS NULL
        ) WHERE employee_id IS NOT NULL
    ) WHERE rk = 1
) w LEFT JOIN employees t ON t.employee_id = w.employee_id
UNION ALL
SELECT 'salaries' AS table_name,
       count(CASE WHEN t.salary_id IS NULL THEN 1 END)::BIGINT AS inserted,
       count(CASE WHEN t.salary_id IS NOT NULL AND NOT (w.salary_id IS NOT DISTINCT FROM t.salary_id AND w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.salary_amount IS NOT DISTINCT FROM t.salary_amount AND w.effective_date IS NOT DISTINCT FROM t.effective_date AND w.end_date IS NOT DISTINCT FROM t.end_date AND w.change_reason IS NOT DISTINCT FROM t.change_reason) THEN 1 END)::BIGINT AS updated,
       count(CASE WHEN t.salary_id IS NOT NULL AND (w.salary_id IS NOT DISTINCT FROM t.salary_id AND w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.salary_amount IS NOT DISTINCT FROM t.salary_amount AND w.effective_date IS NOT DISTINCT FROM t.effective_date AND w.end_date IS NOT DISTINCT FROM t.end_date AND w.change_reason IS NOT DISTINCT FROM t.change_reason) THEN 1 END)::BIGINT AS unchanged
FROM (
    SELECT salary_id, employee_id, salary_amount, effective_date, end_date, change_reason FROM (
        SELECT *, row_number() OVER (PARTITION BY salary_id ORDER BY file_name DESC, line_no DESC, record_id DESC) AS rk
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
        ) WHERE salary_id IS NOT NULL
    ) WHERE rk = 1
) w LEFT JOIN salaries t ON t.salary_id = w.salary_id
UNION ALL
SELECT 'performance_reviews' AS table_name,
       count(CASE WHEN t.review_id IS NULL THEN 1 END)::BIGINT AS inserted,
       count(CASE WHEN t.review_id IS NOT NULL AND NOT (w.review_id IS NOT DISTINCT FROM t.review_id AND w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.review_date IS NOT DISTINCT FROM t.review_date AND w.review_period IS NOT DISTINCT FROM t.review_period AND w.rating IS NOT DISTINCT FROM t.rating AND w.reviewer_id IS NOT DISTINCT FROM t.reviewer_id AND w.comments IS NOT DISTINCT FROM t.comments) THEN 1 END)::BIGINT AS updated,
       count(CASE WHEN t.review_id IS NOT NULL AND (w.review_id IS NOT DISTINCT FROM t.review_id AND w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.review_date IS NOT DISTINCT FROM t.review_date AND w.review_period IS NOT DISTINCT FROM t.review_period AND w.rating IS NOT DISTINCT FROM t.rating AND w.reviewer_id IS NOT DISTINCT FROM t.reviewer_id AND w.comments IS NOT DISTINCT FROM t.comments) THEN 1 END)::BIGINT AS unchanged
FROM (
    SELECT review_id, employee_id, review_date, review_period, rating, reviewer_id, comments FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY file_name DESC, line_no DESC, record_id DESC) AS rk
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
        ) WHERE review_id IS NOT NULL
    ) WHERE rk = 1
) w LEFT JOIN performance_reviews t ON t.review_id = w.review_id
UNION ALL
SELECT 'attrition_data' AS table_name,
       count(CASE WHEN t.attrition_id IS NULL THEN 1 END)::BIGINT AS inserted,
       count(CASE WHEN t.attrition_id IS NOT NULL AND NOT (w.attrition_id IS NOT DISTINCT FROM t.attrition_id AND w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.termination_date IS NOT DISTINCT FROM t.termination_date AND w.termination_reason IS NOT DISTINCT FROM t.termination_reason AND w.exit_interview_feedback IS NOT DISTINCT FROM t.exit_interview_feedback AND w.years_at_company IS NOT DISTINCT FROM t.years_at_company AND w.last_performance_rating IS NOT DISTINCT FROM t.last_performance_rating AND w.satisfaction_score IS NOT DISTINCT FROM t.satisfaction_score AND w.eligible_for_rehire IS NOT DISTINCT FROM t.eligible_for_rehire) THEN 1 END)::BIGINT AS updated,
       count(CASE WHEN t.attrition_id IS NOT NULL AND (w.attrition_id IS NOT DISTINCT FROM t.attrition_id AND w.employee_id IS NOT DISTINCT FROM t.employee_id AND w.termination_date IS NOT DISTINCT FROM t.termination_date AND w.termination_reason IS NOT DISTINCT FROM t.termination_reason AND w.exit_interview_feedback IS NOT DISTINCT FROM t.exit_interview_feedback AND w.years_at_company IS NOT DISTINCT FROM t.years_at_company AND w.last_performance_rating IS NOT DISTINCT FROM t.last_performance_rating AND w.satisfaction_score IS NOT DISTINCT FROM t.satisfaction_score AND w.eligible_for_rehire IS NOT DISTINCT FROM t.eligible_for_rehire) THEN 1 END)::BIGINT AS unchanged
FROM (
    SELECT attrition_id, employee_id, termination_date, termination_reason, exit_interview_feedback, years_at_company, last_performance_rating, satisfaction_score, eligible_for_rehire FROM (
        SELECT *, row_number() OVER (PARTITION BY attrition_id ORDER BY file_name DESC, line_no DESC, record_id DESC) AS rk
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
        ) WHERE attrition_id IS NOT NULL
    ) WHERE rk = 1
) w LEFT JOIN attrition_data t ON t.attrition_id = w.attrition_id
