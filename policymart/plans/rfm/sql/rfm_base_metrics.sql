-- uses: person_metrics
SELECT customer_id, recency, frequency, monetary FROM person_metrics
