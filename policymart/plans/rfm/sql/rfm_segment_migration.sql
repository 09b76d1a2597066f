-- uses: rfm_monthly_segments
WITH moves AS (
    SELECT
        later.as_of_month, coalesce(earlier.rfm_segment, 'new') AS from_segment,
        later.rfm_segment AS to_segment, count(*) AS customers
    FROM rfm_monthly_segments later
    LEFT JOIN rfm_monthly_segments earlier
        ON earlier.customer_id = later.customer_id
        AND earlier.as_of_month::INT = later.as_of_month::INT - 1
    WHERE later.as_of_month >= '201002'
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY as_of_month, from_segment) AS from_share
FROM moves
