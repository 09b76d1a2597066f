-- uses: scored_persons, segment_by_score
SELECT * EXCLUDE (standard_segment), standard_segment
FROM (
    SELECT
        customer_id, text_recency AS recency, frequency, monetary,
        (ntile(5) OVER (ORDER BY text_recency DESC NULLS FIRST, customer_id))::INT AS r_score,
        f_score, m_score, rfm_segment AS standard_segment
    FROM scored_persons
)
JOIN segment_by_score ON score = r_score + 2 * f_score + 3 * m_score
