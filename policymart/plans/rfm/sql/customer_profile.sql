-- uses: described_fact, latest_months
SELECT DISTINCT
    customer_id, age, age_band,
    ['0. Desconocida', '6. Z', '5. Millennial', '4. X', '3. Baby Boomers', '2. Silenciosa',
        '1. G.I.'][1 + len([b FOR b IN [12, 28, 44, 60, 79, 97] IF age >= b])] AS generation,
    sex, geo_code, department, province, district, status, income::DOUBLE AS income, income_band,
    agency_code, segment_code, COLUMNS('^flag_')
FROM described_fact
SEMI JOIN latest_months USING (customer_id, snapshot_month)
