-- Employees on a loop of manager links, with the loop's size and smallest id (DuckDB).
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
