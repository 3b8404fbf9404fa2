-- Reviews written per reviewer, people reviewed, self-reviews and share of all reviews (DuckDB).
WITH tot AS (SELECT count(*)::HUGEINT AS everything FROM performance_reviews),
g AS (
    SELECT reviewer_id,
           count(*)::HUGEINT AS reviews,
           count(DISTINCT employee_id) AS employees_reviewed,
           count(CASE WHEN reviewer_id = employee_id THEN 1 END) AS self_reviews
    FROM performance_reviews
    GROUP BY reviewer_id
)
SELECT reviewer_id, reviews::BIGINT AS reviews, employees_reviewed::BIGINT AS employees_reviewed,
       self_reviews::BIGINT AS self_reviews,
       (((20000 * reviews + everything) // (2 * everything))::DECIMAL(38, 0) * 0.01)::DECIMAL(12, 2) AS share_pct
FROM g, tot
