-- uses: fact, code_members
SELECT
    channel_code, label AS channel, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers, count(*) / sum(count(*)) OVER () AS transaction_share
FROM fact
LEFT JOIN code_members ON dimension_name = 'channel' AND code = channel_code
GROUP BY channel_code, label
