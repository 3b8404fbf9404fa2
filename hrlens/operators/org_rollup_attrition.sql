-- Headcount and leavers of everyone below each manager, at every depth (DuckDB).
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
, below AS (
    SELECT unnest(l.chain) AS manager_id, l.start AS employee_id FROM last l
),
g AS (
    SELECT b.manager_id, count(*)::HUGEINT AS n,
           count(CASE WHEN e.termination_date IS NULL THEN 1 END)::HUGEINT AS active
    FROM below b JOIN employees e ON e.employee_id = b.employee_id
    GROUP BY b.manager_id
),
direct AS (
    SELECT manager_id, count(*) AS k FROM employees
    WHERE manager_id IS NOT NULL AND employee_id IS DISTINCT FROM manager_id GROUP BY manager_id
)
SELECT g.manager_id AS employee_id, coalesce(direct.k, 0)::BIGINT AS direct_reports,
       n::BIGINT AS people_below, active::BIGINT AS active_below, (n - active)::BIGINT AS leavers_below,
       (((20000 * (n - active) + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS attrition_pct
FROM g LEFT JOIN direct ON direct.manager_id = g.manager_id
