-- uses: build_fact, latest_months
SELECT * FROM build_fact SEMI JOIN latest_months USING (customer_id, snapshot_month)
