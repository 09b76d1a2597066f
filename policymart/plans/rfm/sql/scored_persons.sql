-- Each person's metrics with the standard scores and segment.
-- uses: person_metrics, segment_by_score
SELECT *
FROM (
    SELECT
        *,
        (ntile(5) OVER (ORDER BY recency DESC NULLS FIRST, customer_id))::INT AS r_score,
        (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
        (ntile(5) OVER (ORDER BY cents NULLS FIRST, customer_id))::INT AS m_score
    FROM person_metrics
)
JOIN segment_by_score ON score = r_score + 2 * f_score + 3 * m_score
