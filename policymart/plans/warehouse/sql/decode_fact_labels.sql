-- uses: described_fact, code_members
SELECT
    customer_id, snapshot_month, product_code, department, province, district, status,
    label AS channel, age_band, income_band, currency, total_premium::DOUBLE AS total_premium,
    (described_fact.total_premium * rate)::DOUBLE AS premium_pen
FROM described_fact
JOIN code_members ON dimension_name = 'channel' AND code = channel_code
