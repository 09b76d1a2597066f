-- uses: fact, latest_months, code_members
SELECT customer_id, channel_code, label AS channel
FROM (
    SELECT DISTINCT ON (customer_id) customer_id, channel_code
    FROM fact
    SEMI JOIN latest_months USING (customer_id, snapshot_month)
    ORDER BY customer_id, currency IS DISTINCT FROM 'PEN', channel_code NULLS LAST
)
JOIN code_members ON dimension_name = 'channel' AND code = channel_code
