-- Valid data records of the employees export as typed rows, parsed with the export's CSV rules (DuckDB).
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
