-- The fact rows of a known district and status, with the labels of their customer's codes.
-- uses: fact_in_soles, districts, code_members
SELECT *
FROM fact_in_soles
JOIN districts USING (geo_code)
JOIN (
    SELECT code AS status_code, label AS status FROM code_members WHERE dimension_name = 'status'
) USING (status_code)
JOIN (
    SELECT try_cast(code AS INT) AS age_band_id, label AS age_band
    FROM code_members WHERE dimension_name = 'age_band'
) USING (age_band_id)
JOIN (
    SELECT try_cast(code AS INT) AS income_band_id, label AS income_band
    FROM code_members WHERE dimension_name = 'income_band'
) USING (income_band_id)
