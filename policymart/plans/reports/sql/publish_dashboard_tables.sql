-- uses: report_channel_share, report_product_share, report_monthly_growth, report_sales_forecast
-- uses: report_geo_premium, report_channel_agency, report_vip_customers, report_employment
-- uses: report_cross_sell, report_retention_risk
SELECT table_name, row_count, coalesce(premium_sum, 0)::DOUBLE AS premium_sum
FROM (
    SELECT 'report_product_share', count(*), sum(premium::DECIMAL(28, 4)) FROM report_product_share
    UNION ALL
    SELECT 'report_monthly_growth', count(*), sum(premium::DECIMAL(28, 4))
    FROM report_monthly_growth
    UNION ALL
    SELECT 'report_geo_premium', count(*), sum(premium::DECIMAL(28, 4)) FROM report_geo_premium
    UNION ALL
    SELECT 'report_channel_agency', count(*), sum(premium::DECIMAL(28, 4))
    FROM report_channel_agency
    UNION ALL
    SELECT 'report_vip_customers', count(*), sum(total_premium::DECIMAL(28, 4))
    FROM report_vip_customers
    UNION ALL
    SELECT 'report_employment', count(*), sum(total_premium::DECIMAL(28, 4)) FROM report_employment
    UNION ALL
    SELECT 'report_channel_share', count(*), 0 FROM report_channel_share
    UNION ALL
    SELECT 'report_sales_forecast', count(*), 0 FROM report_sales_forecast
    UNION ALL
    SELECT 'report_cross_sell', count(*), sum(total_premium::DECIMAL(28, 4)) FROM report_cross_sell
    UNION ALL
    SELECT 'report_retention_risk', count(*), 0 FROM report_retention_risk
) totals (table_name, row_count, premium_sum)
