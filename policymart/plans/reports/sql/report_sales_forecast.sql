-- uses: fact_in_soles, closed_months
WITH sums AS (
    SELECT series_kind, series_code, month_no, sum(premium)::DOUBLE AS y
    FROM (
        SELECT
            unnest(['total', 'product', 'channel', 'agency']) AS series_kind,
            unnest(['', product_code, channel_code, agency_code]) AS series_code, month_no, premium
        FROM fact_in_soles
        JOIN closed_months USING (snapshot_month)
    )
    WHERE series_code IS NOT NULL
    GROUP BY ALL
),
series AS (SELECT series_kind, series_code FROM sums UNION SELECT 'total', ''),
lines AS (
    SELECT
        series_kind, series_code, regr_slope(coalesce(y, 0), month_no) AS slope,
        regr_intercept(coalesce(y, 0), month_no) AS intercept
    FROM (SELECT *, unnest(range(1, 13)) AS month_no FROM series)
    LEFT JOIN sums USING (series_kind, series_code, month_no)
    GROUP BY series_kind, series_code
)
SELECT
    series_kind, series_code, (201100 + x - 12)::VARCHAR AS forecast_month,
    intercept + slope * x AS forecast_premium, slope, intercept
FROM (SELECT *, unnest(range(13, 25)) AS x FROM lines)
