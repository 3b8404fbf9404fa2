-- Each reviewer's mean rating against the company mean, over rated reviews with a reviewer (DuckDB).
WITH r AS (
    SELECT reviewer_id, (rating * 100)::HUGEINT AS c FROM performance_reviews
    WHERE rating IS NOT NULL AND reviewer_id IS NOT NULL
),
tot AS (SELECT sum(c)::HUGEINT AS s_all, count(*)::HUGEINT AS n_all FROM r),
g AS (
    SELECT reviewer_id, sum(c)::HUGEINT AS s, count(*)::HUGEINT AS n,
           count(CASE WHEN c >= 450 THEN 1 END)::HUGEINT AS top
    FROM r GROUP BY reviewer_id
),
x AS (
    SELECT g.*, s * n_all - s_all * n AS dn, 100 * n * n_all AS dd FROM g, tot
)
SELECT reviewer_id, n::BIGINT AS rated_reviews,
       (((CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((200 * abs(s) + 100 * n) // (200 * n)))::DECIMAL(38, 0) * 0.01)::DECIMAL(5, 2)
           AS avg_rating,
       (((CASE WHEN dn < 0 THEN -1 ELSE 1 END) * ((200 * abs(dn) + dd) // (2 * dd)))::DECIMAL(38, 0) * 0.01)::DECIMAL(5, 2)
           AS deviation,
       (((20000 * top + n) // (2 * n))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS share_top
FROM x
