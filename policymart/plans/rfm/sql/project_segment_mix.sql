-- uses: rfm_monthly_segments, rfm_segment_migration, segment_by_score
WITH RECURSIVE observed AS (
    SELECT
        from_segment AS rfm_segment, to_segment,
        sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_segment) AS chance
    FROM rfm_segment_migration
    GROUP BY from_segment, to_segment
),
segments AS (SELECT DISTINCT rfm_segment FROM segment_by_score),
chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT rfm_segment, rfm_segment, (rfm_segment NOT IN (SELECT rfm_segment FROM observed))::INT
    FROM segments
),
mix (months_ahead, rfm_segment, expected_customers) AS (
    SELECT 0, rfm_segment, count(customer_id)::DOUBLE
    FROM segments
    LEFT JOIN (FROM rfm_monthly_segments WHERE as_of_month = '201012') USING (rfm_segment)
    GROUP BY rfm_segment
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * chance)
    FROM mix
    JOIN chances USING (rfm_segment)
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_segment
)
SELECT (201100 + months_ahead)::VARCHAR AS forecast_month, rfm_segment, expected_customers
FROM mix
WHERE months_ahead > 0
