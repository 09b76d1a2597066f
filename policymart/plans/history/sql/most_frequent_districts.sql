SELECT
    geo_code,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS row_share,
    (row_number() OVER (ORDER BY count(*) DESC, geo_code))::INT AS count_rank
FROM customer_history
WHERE snapshot_month < '201011' AND trim(geo_code, ' ') <> ''
GROUP BY geo_code
QUALIFY count_rank <= 10
