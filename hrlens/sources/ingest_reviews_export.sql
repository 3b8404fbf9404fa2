-- Valid data records of the performance_reviews export as typed rows, parsed with the export's CSV rules (DuckDB).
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
