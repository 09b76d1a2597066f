-- uses: build_fact
SELECT *
FROM build_fact
SEMI JOIN customer_feed USING (customer_id, snapshot_month)
WHERE snapshot_month < '201011'
