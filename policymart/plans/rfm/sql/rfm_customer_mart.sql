-- uses: scored_persons, customer_measures
SELECT customer_id, recency, frequency, monetary, rfm_segment, measures.* EXCLUDE (customer_id)
FROM scored_persons
JOIN customer_measures measures USING (customer_id)
