-- The fact rows of persons, with their dates read and their premium in ten-thousandths of a sol.
-- uses: fact_in_soles, readable_dates
SELECT
    fact_in_soles.*, signup.day AS signed_up_on, start.day AS started_on,
    (total_premium * rate * 10000)::HUGEINT AS premium_units
FROM fact_in_soles
LEFT JOIN readable_dates signup ON signup.text = signup_date
LEFT JOIN readable_dates start ON start.text = start_date
WHERE sex IN ('M', 'F')
