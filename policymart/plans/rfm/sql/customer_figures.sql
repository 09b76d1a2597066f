-- What is published about each customer of the fact.
-- uses: fact_in_soles, scored_persons
SELECT customer_id, count(*) AS fact_rows, sum(premium) AS premium, rfm_segment
FROM fact_in_soles
LEFT JOIN scored_persons USING (customer_id)
GROUP BY ALL
