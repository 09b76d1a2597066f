-- The distinct policies that have a product and readable dates in the right order.
-- uses: readable_dates
SELECT DISTINCT customer_id, product_code, start.day AS starts_on, expiry.day AS expires_on
FROM policy_history
JOIN readable_dates start ON start.text = trim(start_date, ' ')
JOIN readable_dates expiry ON expiry.text = trim(expiry_date, ' ')
WHERE product_code IS NOT NULL AND expiry.day > start.day
