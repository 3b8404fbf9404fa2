-- Valid data records of the departments export as typed rows, parsed with the export's CSV rules (DuckDB).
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
