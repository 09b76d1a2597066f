-- uses: fact_in_soles, closed_months
WITH RECURSIVE sums AS (
    SELECT agency_code, product_code, month_no, sum(premium)::DOUBLE AS amount
    FROM fact_in_soles
    JOIN closed_months USING (snapshot_month)
    WHERE agency_code IS NOT NULL AND product_code IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT agency_code, product_code, list(coalesce(amount, 0) ORDER BY month_no) AS y
    FROM (SELECT DISTINCT agency_code, product_code, unnest(range(1, 13)) AS month_no FROM sums)
    LEFT JOIN sums USING (agency_code, product_code, month_no)
    GROUP BY agency_code, product_code
),
smoothed (agency_code, product_code, y, month_no, level, trend) AS (
    SELECT agency_code, product_code, y, 1, y[1], 0::DOUBLE FROM series
    UNION ALL
    SELECT
        agency_code, product_code, y, month_no + 1,
        0.5 * y[month_no + 1] + 0.5 * (level + trend) AS new_level,
        0.3 * (new_level - level) + 0.7 * trend
    FROM smoothed
    WHERE month_no < 12
)
SELECT
    agency_code, product_code, (201100 + h)::VARCHAR AS forecast_month,
    level + h * trend AS forecast_premium
FROM (SELECT *, unnest([1, 2, 3]) AS h FROM smoothed WHERE month_no = 12)
