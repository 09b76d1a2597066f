-- uses: checked_fact_values
SELECT
    column_name, coalesce(sum(copies), 0)::BIGINT AS orphan_rows,
    count(DISTINCT value) AS orphan_codes, min(value) AS lowest_orphan
FROM unnest([
    'agency_code', 'segment_code', 'snapshot_month', 'sex', 'geo_code', 'status_code',
    'age_band_id', 'income_band_id', 'product_code', 'channel_code'
]) coded (column_name)
LEFT JOIN (FROM checked_fact_values WHERE is_orphan) USING (column_name)
GROUP BY column_name
