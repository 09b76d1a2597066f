-- uses: scored_persons
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, score, rfm_segment
FROM scored_persons
