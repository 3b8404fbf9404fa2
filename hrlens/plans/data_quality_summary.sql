-- Violation counts per check and table, from the checks' own definitions (DuckDB).
SELECT 'primary_key' AS check_name, table_name AS table_name, count(*)::BIGINT AS violations
FROM (
    SELECT table_name, key_value, occurrences FROM (
        SELECT 'departments' AS table_name, department_id AS key_value, count(*) AS occurrences FROM departments GROUP BY 2
        UNION ALL SELECT 'employees', employee_id, count(*) FROM employees GROUP BY 2
        UNION ALL SELECT 'salaries', salary_id, count(*) FROM salaries GROUP BY 2
        UNION ALL SELECT 'performance_reviews', review_id, count(*) FROM performance_reviews GROUP BY 2
        UNION ALL SELECT 'attrition_data', attrition_id, count(*) FROM attrition_data GROUP BY 2
        UNION ALL SELECT 'employee_changes', change_id, count(*) FROM employee_changes GROUP BY 2
    )
    WHERE key_value IS NULL OR occurrences > 1
) 
GROUP BY 2
UNION ALL
SELECT 'foreign_key' AS check_name, CASE fk_name WHEN 'employee_department' THEN 'employees' WHEN 'employee_manager' THEN 'employees' WHEN 'salary_employee' THEN 'salaries' WHEN 'review_employee' THEN 'performance_reviews' WHEN 'review_reviewer' THEN 'performance_reviews' WHEN 'exit_employee' THEN 'attrition_data' END AS table_name, count(*)::BIGINT AS violations
FROM (
    SELECT 'employee_department' AS fk_name, employee_id AS child_id, department_id AS missing_value
    FROM employees c WHERE department_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
    UNION ALL
    SELECT 'employee_manager', employee_id, manager_id
    FROM employees c WHERE manager_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.manager_id)
    UNION ALL
    SELECT 'salary_employee', salary_id, employee_id
    FROM salaries c WHERE employee_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
    UNION ALL
    SELECT 'review_employee', review_id, employee_id
    FROM performance_reviews c WHERE employee_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
    UNION ALL
    SELECT 'review_reviewer', review_id, reviewer_id
    FROM performance_reviews c WHERE reviewer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.reviewer_id)
    UNION ALL
    SELECT 'exit_employee', attrition_id, employee_id
    FROM attrition_data c WHERE employee_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
) 
GROUP BY 2
UNION ALL
SELECT 'domain_error' AS check_name, table_name AS table_name, count(*)::BIGINT AS violations
FROM (
    WITH v AS (
        SELECT 'departments' AS table_name, department_id AS row_id, 'department_name' AS column_name,
               department_name AS value, length(department_name) > 100 AS bad, 'max_length' AS rule FROM departments
        UNION ALL SELECT 'departments', department_id, 'cost_center', cost_center, length(cost_center) > 20, 'max_length' FROM departments
        UNION ALL SELECT 'employees', employee_id, 'first_name', first_name, length(first_name) > 50, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'last_name', last_name, length(last_name) > 50, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'gender', gender, length(gender) > 20, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'ethnicity', ethnicity, length(ethnicity) > 50, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'termination_reason', termination_reason,
                         length(termination_reason) > 100, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'job_title', job_title, length(job_title) > 100, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'location', location, length(location) > 100, 'max_length' FROM employees
        UNION ALL SELECT 'salaries', salary_id, 'change_reason', change_reason, length(change_reason) > 50, 'max_length' FROM salaries
        UNION ALL SELECT 'performance_reviews', review_id, 'review_period', review_period,
                         length(review_period) > 20, 'max_length' FROM performance_reviews
        UNION ALL SELECT 'attrition_data', attrition_id, 'termination_reason', termination_reason,
                         length(termination_reason) > 100, 'max_length' FROM attrition_data
        UNION ALL SELECT 'performance_reviews', review_id, 'rating', rating::VARCHAR,
                         rating < 1.00 OR rating > 5.00, 'range' FROM performance_reviews
        UNION ALL SELECT 'attrition_data', attrition_id, 'last_performance_rating', last_performance_rating::VARCHAR,
                         last_performance_rating < 1.00 OR last_performance_rating > 5.00, 'range' FROM attrition_data
        UNION ALL SELECT 'attrition_data', attrition_id, 'satisfaction_score', satisfaction_score::VARCHAR,
                         satisfaction_score < 1 OR satisfaction_score > 10, 'range' FROM attrition_data
    )
    SELECT table_name, row_id, column_name, rule,
           CASE rule WHEN 'max_length' THEN 'error' ELSE 'warning' END AS severity, value
    FROM v WHERE bad
) WHERE severity = 'error'
GROUP BY 2
UNION ALL
SELECT 'domain_warning' AS check_name, table_name AS table_name, count(*)::BIGINT AS violations
FROM (
    WITH v AS (
        SELECT 'departments' AS table_name, department_id AS row_id, 'department_name' AS column_name,
               department_name AS value, length(department_name) > 100 AS bad, 'max_length' AS rule FROM departments
        UNION ALL SELECT 'departments', department_id, 'cost_center', cost_center, length(cost_center) > 20, 'max_length' FROM departments
        UNION ALL SELECT 'employees', employee_id, 'first_name', first_name, length(first_name) > 50, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'last_name', last_name, length(last_name) > 50, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'gender', gender, length(gender) > 20, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'ethnicity', ethnicity, length(ethnicity) > 50, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'termination_reason', termination_reason,
                         length(termination_reason) > 100, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'job_title', job_title, length(job_title) > 100, 'max_length' FROM employees
        UNION ALL SELECT 'employees', employee_id, 'location', location, length(location) > 100, 'max_length' FROM employees
        UNION ALL SELECT 'salaries', salary_id, 'change_reason', change_reason, length(change_reason) > 50, 'max_length' FROM salaries
        UNION ALL SELECT 'performance_reviews', review_id, 'review_period', review_period,
                         length(review_period) > 20, 'max_length' FROM performance_reviews
        UNION ALL SELECT 'attrition_data', attrition_id, 'termination_reason', termination_reason,
                         length(termination_reason) > 100, 'max_length' FROM attrition_data
        UNION ALL SELECT 'performance_reviews', review_id, 'rating', rating::VARCHAR,
                         rating < 1.00 OR rating > 5.00, 'range' FROM performance_reviews
        UNION ALL SELECT 'attrition_data', attrition_id, 'last_performance_rating', last_performance_rating::VARCHAR,
                         last_performance_rating < 1.00 OR last_performance_rating > 5.00, 'range' FROM attrition_data
        UNION ALL SELECT 'attrition_data', attrition_id, 'satisfaction_score', satisfaction_score::VARCHAR,
                         satisfaction_score < 1 OR satisfaction_score > 10, 'range' FROM attrition_data
    )
    SELECT table_name, row_id, column_name, rule,
           CASE rule WHEN 'max_length' THEN 'error' ELSE 'warning' END AS severity, value
    FROM v WHERE bad
) WHERE severity = 'warning'
GROUP BY 2
UNION ALL
SELECT 'manager_cycle' AS check_name, 'employees' AS table_name, count(*)::BIGINT AS violations
FROM (
    WITH RECURSIVE ids AS (
        SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL
    ),
    link AS (
        SELECT e.employee_id, CASE WHEN i.employee_id IS NOT NULL THEN e.manager_id END AS nxt
        FROM employees e LEFT JOIN ids i ON i.employee_id = e.manager_id
        WHERE e.employee_id IS NOT NULL
    ),
    walk AS (
        SELECT employee_id AS start, nxt AS cur, []::BIGINT[] AS chain, 0 AS step FROM link
        UNION ALL
        SELECT w.start, l.nxt, list_append(w.chain, w.cur), w.step + 1
        FROM walk w JOIN link l ON l.employee_id = w.cur
        WHERE w.cur <> w.start AND NOT list_contains(w.chain, w.cur)
    ),
    last AS (
        SELECT start, chain, cur FROM (
            SELECT *, row_number() OVER (PARTITION BY start ORDER BY step DESC) AS rk FROM walk
        ) WHERE rk = 1
    )
    SELECT start AS employee_id,
           (len(chain) + 1)::BIGINT AS cycle_length,
           least(start, coalesce(list_min(chain), start)) AS cycle_id
    FROM last
    WHERE cur = start
) 
GROUP BY 2
UNION ALL
SELECT 'salary_interval' AS check_name, 'salaries' AS table_name, count(*)::BIGINT AS violations
FROM (
    WITH r AS (
        SELECT * FROM salaries WHERE effective_date IS NOT NULL AND employee_id IS NOT NULL
    )
    SELECT salary_id, 'end_before_start' AS issue, employee_id, NULL::BIGINT AS other_salary_id
    FROM r WHERE end_date < effective_date
    UNION ALL
    SELECT a.salary_id, 'overlap', a.employee_id, min(b.salary_id)
    FROM r a JOIN r b ON a.employee_id = b.employee_id AND a.salary_id <> b.salary_id
     AND (b.end_date IS NULL OR a.effective_date < b.end_date)
     AND (a.end_date IS NULL OR b.effective_date < a.end_date)
    GROUP BY a.salary_id, a.employee_id
    UNION ALL
    SELECT a.salary_id, 'duplicate', a.employee_id, min(b.salary_id)
    FROM r a JOIN r b ON a.employee_id = b.employee_id AND b.salary_id < a.salary_id
     AND a.salary_amount IS NOT DISTINCT FROM b.salary_amount
     AND a.effective_date = b.effective_date
     AND a.end_date IS NOT DISTINCT FROM b.end_date
    GROUP BY a.salary_id, a.employee_id
) 
GROUP BY 2
UNION ALL
SELECT 'exit_reconciliation' AS check_name, 'attrition_data' AS table_name, count(*)::BIGINT AS violations
FROM (
    WITH rec AS (
        SELECT a.employee_id,
               count(*) AS records,
               bool_or(e.employee_id IS NOT NULL) AS known,
               bool_or(e.employee_id IS NOT NULL AND e.termination_date IS NULL) AS active,
               bool_or(e.employee_id IS NOT NULL AND a.termination_date IS DISTINCT FROM e.termination_date) AS date_diff,
               bool_or(e.employee_id IS NOT NULL AND a.termination_reason IS DISTINCT FROM e.termination_reason) AS reason_diff
        FROM attrition_data a LEFT JOIN employees e ON a.employee_id = e.employee_id
        WHERE a.employee_id IS NOT NULL
        GROUP BY a.employee_id
    )
    SELECT employee_id, 'no_exit_record' AS issue, 0::BIGINT AS records
    FROM employees e
    WHERE termination_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM attrition_data a WHERE a.employee_id = e.employee_id)
    UNION ALL SELECT employee_id, 'exit_record_for_active', records FROM rec WHERE known AND active
    UNION ALL SELECT employee_id, 'unknown_employee', records FROM rec WHERE NOT known
    UNION ALL SELECT employee_id, 'date_mismatch', records FROM rec WHERE known AND date_diff
    UNION ALL SELECT employee_id, 'reason_mismatch', records FROM rec WHERE known AND reason_diff
    UNION ALL SELECT employee_id, 'repeated_record', records FROM rec WHERE records > 1
) 
GROUP BY 2
UNION ALL
SELECT 'export_reject' AS check_name, 'hr_exports' AS table_name, count(*)::BIGINT AS violations
FROM (
    WITH raw0 AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'departments' AND line_no <> 1 AND record <> ''
    ),
    shaped0 AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 4 AS ok FROM raw0
    ),
    texts0 AS (
        SELECT record_id, export_name, file_name, line_no, ok,
               nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
               nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
               nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
               nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3
        FROM shaped0
    ),
    typed0 AS (
        SELECT *,
               CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "department_id",
               t1 AS "department_name",
               t2 AS "cost_center",
               CASE WHEN regexp_full_match(trim(t3), '[+-]?[0-9]+') THEN TRY_CAST(trim(t3) AS INTEGER) END AS "headcount_budget"
        FROM texts0
    ),
    judged0 AS (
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
        FROM typed0
    ),
    raw1 AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'employees' AND line_no <> 1 AND record <> ''
    ),
    shaped1 AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 13 AS ok FROM raw1
    ),
    texts1 AS (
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
        FROM shaped1
    ),
    typed1 AS (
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
        FROM texts1
    ),
    judged1 AS (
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
        FROM typed1
    ),
    raw2 AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'salaries' AND line_no <> 1 AND record <> ''
    ),
    shaped2 AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 6 AS ok FROM raw2
    ),
    texts2 AS (
        SELECT record_id, export_name, file_name, line_no, ok,
               nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
               nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
               nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
               nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
               nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
               nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5
        FROM shaped2
    ),
    typed2 AS (
        SELECT *,
               CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "salary_id",
               CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
               CASE WHEN regexp_full_match(trim(t2), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t2) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS "salary_amount",
               CASE WHEN regexp_full_match(t3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t3 AS DATE) END AS "effective_date",
               CASE WHEN regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t4 AS DATE) END AS "end_date",
               t5 AS "change_reason"
        FROM texts2
    ),
    judged2 AS (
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
        FROM typed2
    ),
    raw3 AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'performance_reviews' AND line_no <> 1 AND record <> ''
    ),
    shaped3 AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 7 AS ok FROM raw3
    ),
    texts3 AS (
        SELECT record_id, export_name, file_name, line_no, ok,
               nullif(CASE WHEN starts_with(f[1], '"') THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS t0,
               nullif(CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS t1,
               nullif(CASE WHEN starts_with(f[3], '"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS t2,
               nullif(CASE WHEN starts_with(f[4], '"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS t3,
               nullif(CASE WHEN starts_with(f[5], '"') THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS t4,
               nullif(CASE WHEN starts_with(f[6], '"') THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS t5,
               nullif(CASE WHEN starts_with(f[7], '"') THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END, '') AS t6
        FROM shaped3
    ),
    typed3 AS (
        SELECT *,
               CASE WHEN regexp_full_match(trim(t0), '[+-]?[0-9]+') THEN TRY_CAST(trim(t0) AS BIGINT) END AS "review_id",
               CASE WHEN regexp_full_match(trim(t1), '[+-]?[0-9]+') THEN TRY_CAST(trim(t1) AS BIGINT) END AS "employee_id",
               CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t2 AS DATE) END AS "review_date",
               t3 AS "review_period",
               CASE WHEN regexp_full_match(trim(t4), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(round(TRY_CAST(trim(t4) AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) END AS "rating",
               CASE WHEN regexp_full_match(trim(t5), '[+-]?[0-9]+') THEN TRY_CAST(trim(t5) AS BIGINT) END AS "reviewer_id",
               t6 AS "comments"
        FROM texts3
    ),
    judged3 AS (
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
        FROM typed3
    ),
    raw4 AS (
        SELECT record_id, export_name, file_name, line_no, record,
               regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
        FROM hr_exports
        WHERE export_name = 'attrition_data' AND line_no <> 1 AND record <> ''
    ),
    shaped4 AS (
        SELECT *, array_to_string(f, ',') = record AND len(f) = 9 AS ok FROM raw4
    ),
    texts4 AS (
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
        FROM shaped4
    ),
    typed4 AS (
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
        FROM texts4
    ),
    judged4 AS (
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
        FROM typed4
    )
    SELECT record_id, export_name, file_name, line_no, reason, bad_column FROM judged0 WHERE reason IS NOT NULL
    UNION ALL
    SELECT record_id, export_name, file_name, line_no, reason, bad_column FROM judged1 WHERE reason IS NOT NULL
    UNION ALL
    SELECT record_id, export_name, file_name, line_no, reason, bad_column FROM judged2 WHERE reason IS NOT NULL
    UNION ALL
    SELECT record_id, export_name, file_name, line_no, reason, bad_column FROM judged3 WHERE reason IS NOT NULL
    UNION ALL
    SELECT record_id, export_name, file_name, line_no, reason, bad_column FROM judged4 WHERE reason IS NOT NULL
) 
GROUP BY 2
