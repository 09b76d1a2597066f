-- uses: rfm_customer_mart
WITH traits AS (
    SELECT DISTINCT customer_id, rfm_segment, trait, coalesce(value, '') AS trait_value
    FROM rfm_customer_mart
    UNPIVOT INCLUDE NULLS (
        value FOR trait IN (generation, age_band, income_band, sex, department, channel)
    )
)
SELECT
    rfm_segment, trait, trait_value, customers, customers / in_segment AS segment_share,
    segment_share / (with_value / (SELECT count(DISTINCT customer_id) FROM traits)) AS lift
FROM (SELECT rfm_segment, trait, trait_value, count(*) AS customers FROM traits GROUP BY ALL)
JOIN (
    SELECT rfm_segment, count(DISTINCT customer_id) AS in_segment FROM traits GROUP BY ALL
) USING (rfm_segment)
JOIN (
    SELECT trait, trait_value, count(DISTINCT customer_id) AS with_value FROM traits GROUP BY ALL
) USING (trait, trait_value)
