-- Mean rating to 6 places, review rows and latest review per employee (DuckDB).
WITH g AS (
    SELECT employee_id, (sum(rating) * 100)::HUGEINT AS rs, count(rating)::HUGEINT AS rn,
           count(*) AS review_count, max(review_date) AS last_review
    FROM performance_reviews
    GROUP BY employee_id
)
SELECT employee_id,
       CASE WHEN rn > 0 THEN
           ((CASE WHEN rs < 0 THEN -1 ELSE 1 END)
            * ((2 * abs(rs) * 1000000 + 100 * rn) // (200 * rn)))::DECIMAL(38, 0) * 0.000001
       END::DECIMAL(9, 6) AS avg_rating,
       review_count::BIGINT AS review_count,
       last_review
FROM g
