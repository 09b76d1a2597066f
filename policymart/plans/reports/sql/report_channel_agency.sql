-- uses: fact_in_soles
SELECT
    channel_code, agency_code, agency_name, sum(premium)::DOUBLE AS premium,
    count(DISTINCT customer_id) AS customers,
    sum(premium)::DOUBLE / nullif(sum(sum(premium)) OVER (PARTITION BY channel_code), 0)::DOUBLE
        AS channel_share,
    (row_number() OVER (PARTITION BY channel_code ORDER BY sum(premium) DESC, agency_code))::INT
        AS agency_rank
FROM fact_in_soles
LEFT JOIN agency_master USING (agency_code)
WHERE channel_code IS NOT NULL AND agency_code IS NOT NULL
GROUP BY channel_code, agency_code, agency_name
QUALIFY agency_rank <= 10
