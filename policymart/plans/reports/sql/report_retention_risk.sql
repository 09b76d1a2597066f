-- uses: scored_persons
SELECT customer_id, recency, frequency, monetary, r_score, m_score, rfm_segment, last_month
FROM scored_persons
WHERE m_score >= 4 AND r_score <= 2
