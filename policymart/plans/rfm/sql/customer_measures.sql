-- uses: customer_profile, customer_latest_totals, preferred_channel
SELECT
    customer_id, age, age_band, generation, sex, geo_code, department, province, district, status,
    income, income_band, channel, agency_code, segment_code, COLUMNS('^total_'), COLUMNS('^flag_')
FROM customer_profile
JOIN customer_latest_totals USING (customer_id)
JOIN preferred_channel USING (customer_id)
